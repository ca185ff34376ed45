"""The four screening rules and record-level screening.

Names repeat heavily, so the rules run once per distinct lower-cased value
(``norm``) and the hits are joined back to the records.

* Each distinct value gets a compact id in a stored table. Its words are
  exploded carrying only that id, so a long text is never copied into every
  one of its words' rows.
* All word lookups go through one broadcast join with a lexicon index. Pattern
  anchors are probed with ASCII word runs: in a whole-word pattern every word
  run of its literal text is a maximal word run of any text it matches, so
  this finds every candidate pattern. Disguised and leet spellings are probed
  with tokens (and the squashed form). Candidates whose anchor does not settle
  the match are confirmed with their regular expression, fetching the text by
  id for those few only.
* Wildcards around literal text are substring tests, and the few live regular
  expressions that cannot be indexed are tried on every value.

Nothing here collects records; only the short list of patterns that cannot be
indexed is turned into a literal expression. Tables that are joined back to
larger ones are stored, measured and broadcast only within fixed bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscreen.functions import text as T
from lexiscreen.functions.rules import DEFAULT_RULES, RuleSettings
from lexiscreen.operators import expand as X
from lexiscreen.storage import sized_broadcast, store

RULE_NO = {T.ONLY_SYMBOLS: 1, T.REGEXP: 2, T.OBFUSCATION: 3, T.LEET: 4}

def _rule_label(no: Column) -> Column:
    expr = F.when(no == 1, F.lit(T.ONLY_SYMBOLS))
    for label, n in list(RULE_NO.items())[1:]:
        expr = expr.when(no == n, F.lit(label))
    return expr


materialize = store


@dataclass
class Matcher:
    """The expanded lexicon of one term list, ready for joins.

    ``index`` maps a probe kind and a key to what a value holding that key
    may hit: 'A' keys are pattern anchors (matched against word runs), 'O'
    keys are disguised spellings (matched against tokens and the squashed
    form) and 'L' keys are leet spellings (matched against tokens).
    """

    index: DataFrame          # probe, key, rule_no, term, pattern, java, exact
    scan: list[tuple]         # (term, pattern, form, literal, java) tried on every value
    rules: RuleSettings = DEFAULT_RULES

    def unpersist(self) -> None:
        self.index.unpersist()


def build_matcher(terms: DataFrame, rules: RuleSettings = DEFAULT_RULES, expansion: DataFrame | None = None) -> Matcher:
    """Expand ``terms`` (column ``term``) into the tables the rules join with.

    ``rules`` are the values to expand and screen with. ``expansion`` may pass
    the stored :func:`~lexiscreen.operators.expand.expanded_lexicon` of the
    terms under these rules, which saves expanding them again.
    """
    expansion = expansion if expansion is not None else X.expanded_lexicon(X.classify_terms(terms), rules)
    rows = expansion.filter("kind = 'pattern'").select("term", F.col("value").alias("pattern"), "form", "literal")
    rows = rows.withColumn("java", T.java_regex(F.col("pattern")))
    rows = rows.filter(T.regex_is_valid(F.col("java")))

    literal = F.col("literal")
    runs = T.word_runs(literal)
    indexed = F.col("form").isin("word", "gated") & literal.isNotNull() & (F.size(runs) > 0)

    first, last = F.element_at(runs, 1), F.element_at(runs, -1)
    pure = literal == first
    at_start = (F.size(runs) == 1) & literal.rlike(r"\A[A-Za-z0-9_]")
    ctx = F.array(*[F.lit(c) for c in rules.context_words])
    with_ctx = F.concat(
        F.array(F.struct(last.alias("anchor"), F.lit(False).alias("exact"))),
        F.transform(ctx, lambda c: F.struct(F.concat(c, last).alias("anchor"), pure.alias("exact"))),
    )
    anchor_list = (
        F.when(F.col("form") == "word", F.array(F.struct(first.alias("anchor"), pure.alias("exact"))))
        .when(at_start, with_ctx)
        .otherwise(F.array(F.struct(last.alias("anchor"), F.lit(False).alias("exact"))))
    )
    anchors = (
        rows.filter(indexed)
        .select("term", "pattern", "java", F.inline(anchor_list))
        .groupBy("anchor", "term", "pattern", "java")
        .agg(F.max("exact").alias("exact"))
        .select(
            F.lit("A").alias("probe"), F.col("anchor").alias("key"), F.lit(2).alias("rule_no"),
            "term", "pattern", "java", "exact",
        )
    )
    scan_rows = rows.filter(~indexed).select("term", "pattern", "form", "literal", "java")
    scan = [tuple(r) for r in scan_rows.orderBy("pattern", "term").collect()]

    def spellings(kind: str, probe: str, rule_no: int) -> DataFrame:
        # A spelling holding whitespace can never equal a token or a squashed value.
        return expansion.filter((F.col("kind") == kind) & ~F.col("value").rlike(r"\s")).select(
            F.lit(probe).alias("probe"), F.col("value").alias("key"), F.lit(rule_no).alias("rule_no"), "term",
            F.lit(None).cast("string").alias("pattern"), F.lit(None).cast("string").alias("java"),
            F.lit(True).alias("exact"),
        )

    index = (
        anchors.unionByName(spellings("obfuscation", "O", 3))
        .unionByName(spellings("leet", "L", 4))
        .distinct()
        .cache()
    )
    return Matcher(sized_broadcast(index), scan, rules)


# --- Field preparation ------------------------------------------------------


def norm_of(c: Column) -> Column:
    """Lower-cased value, NULL for a NULL or empty field (which is skipped)."""
    return F.when(c.isNotNull() & (c != ""), T.lower(c))


def prepare_fields(records: DataFrame, fields: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """One row per non-empty field in screening order with its three forms."""
    items = F.array(
        *[
            F.struct(F.lit(label).alias("field"), F.lit(i + 1).alias("field_pos"), F.col(col).alias("value"))
            for i, (label, col) in enumerate(fields)
        ]
    )
    out = records.select(*keep, F.inline(items)).filter(
        F.col("value").isNotNull() & (F.col("value") != "")
    )
    norm = T.lower(F.col("value"))
    return out.select(
        *keep, "field", "field_pos", "value", norm.alias("norm"),
        T.squash(norm).alias("squashed"), T.tokens(norm).alias("tokens"),
    )


def distinct_values(records: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-empty lower-cased values over several columns (one ``norm`` column)."""
    parts = [records.select(norm_of(F.col(c)).alias("norm")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("norm").isNotNull()).distinct()


# --- Rules on distinct values ----------------------------------------------


def _scan_expr(scan: list[tuple], text: Column) -> Column:
    """array<struct<pattern, term>> of the non-indexed patterns matching ``text``."""
    typ = "array<struct<pattern:string,term:string>>"
    if not scan:
        return F.lit(None).cast(typ)
    items = []
    for term, pattern, form, literal, java in scan:
        cond = text.contains(F.lit(literal)) if form == "contains" else text.rlike(java)
        items.append(F.when(cond, F.struct(F.lit(pattern).alias("pattern"), F.lit(term).alias("term"))))
    return F.array_compact(F.array(*items))


def spread_values(values: DataFrame) -> DataFrame:
    """Hash-partition distinct values over every core before the per-value rule work.

    The rules are CPU work on a table that is small in bytes; left alone,
    adaptive execution would coalesce it into a handful of tasks.
    """
    n = max(values.sparkSession.sparkContext.defaultParallelism * 2, 1)
    return values.repartition(n, "norm")


def value_ids(values: DataFrame) -> DataFrame:
    """Distinct values (column ``norm``) with a compact id ``vid``, stored so the ids stay fixed.

    Exploded words and lexicon joins carry only the id, never the value: a
    long text exploded into thousands of words would otherwise be copied into
    every one of those rows.
    """
    return materialize(spread_values(values.select("norm")).withColumn("vid", F.monotonically_increasing_id()))


_PROBE = "array<struct<probe:string,src:int,key:string>>"


def _probes(vals: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """(vid, probe, src, key): the words of each value that the lexicon index is probed with.

    'A': ASCII word runs of the lower-cased value (src 0) and of its squashed
    form (src 1); 'O': tokens and the squashed form; 'L': tokens. The last two
    need values of a least length.
    """
    norm = F.col("norm")
    squashed = T.squash(norm)
    toks = T.tokens(norm)

    def tag(arr: Column, probe: str, src: int) -> Column:
        return F.transform(
            F.array_distinct(arr),
            lambda k: F.struct(F.lit(probe).alias("probe"), F.lit(src).alias("src"), k.alias("key")),
        )

    empty = F.array().cast(_PROBE)
    probes = F.concat(
        tag(T.word_runs(norm), "A", 0),
        tag(T.word_runs(squashed), "A", 1),
        F.when(F.length(norm) >= rules.obfuscation_min_len, tag(F.array_append(toks, squashed), "O", 0)).otherwise(empty),
        F.when(F.length(norm) >= rules.leet_min_field, tag(toks, "L", 0)).otherwise(empty),
    )
    # A value of plain letters and digits is its only word in every form.
    plain = F.array(
        *[
            F.struct(F.lit(probe).alias("probe"), F.lit(src).alias("src"), F.when(F.length(norm) >= least, norm).alias("key"))
            for probe, src, least in [("A", 0, 0), ("A", 1, 0), ("O", 0, rules.obfuscation_min_len), ("L", 0, rules.leet_min_field)]
        ]
    ).cast(_PROBE)
    return vals.select("vid", F.inline(F.when(norm.rlike(r"\A[a-z0-9]+\z"), plain).otherwise(probes))).filter("key IS NOT NULL")


def value_hits(vals: DataFrame, m: Matcher) -> DataFrame:
    """Every hit of every rule on ``vals`` (from :func:`value_ids`): (vid, rule_no, src, term, detail).

    ``detail`` is the pattern for the pattern rule and the equal word for the
    spelling rules; ``src`` is 0 for the lower-cased value, 1 for the squashed
    form. Index candidates that are not exact are confirmed with their regular
    expression against the value's text, fetched by id for those few only.
    """
    # One probe pass; its candidates are stored and both uses below read them.
    cand = materialize(
        _probes(vals, m.rules).join(m.index, ["probe", "key"]).select(
            "vid", "rule_no", "src", "term", "exact", "java",
            F.when(F.col("rule_no") == 2, F.col("pattern")).otherwise(F.col("key")).alias("detail"),
        )
    )
    direct = cand.filter(F.col("exact")).select("vid", "rule_no", "src", "term", "detail")
    pending = sized_broadcast(
        cand.filter(~F.col("exact")).select("vid", "src", "term", F.col("detail").alias("pattern"), "java").distinct()
    )
    text = F.when(F.col("src") == 0, F.col("norm")).otherwise(T.squash(F.col("norm")))
    confirmed = (
        vals.join(pending, "vid")
        .withColumn("text", text)
        .filter(F.expr("regexp_like(text, java)"))
        .select("vid", F.lit(2).alias("rule_no"), "src", "term", F.col("pattern").alias("detail"))
    )
    scanned = (
        vals.select(
            "vid",
            F.inline(
                F.array(
                    F.struct(F.lit(0).alias("src"), _scan_expr(m.scan, F.col("norm")).alias("hits")),
                    F.struct(F.lit(1).alias("src"), _scan_expr(m.scan, T.squash(F.col("norm"))).alias("hits")),
                )
            ),
        )
        .select("vid", "src", F.explode("hits").alias("h"))
        .select("vid", F.lit(2).alias("rule_no"), "src", F.col("h.term").alias("term"), F.col("h.pattern").alias("detail"))
    )
    symbols = vals.filter(T.symbols_only(F.col("norm"), m.rules.symbols_only_min_len)).select(
        "vid", F.lit(1).alias("rule_no"), F.lit(0).alias("src"),
        F.lit(None).cast("string").alias("term"), F.lit(None).cast("string").alias("detail"),
    )
    return direct.unionByName(confirmed).unionByName(scanned).unionByName(symbols)


def _with_norm(vals: DataFrame, per_vid: DataFrame) -> DataFrame:
    """Attach the value to per-id rows; the rows are stored, measured and broadcast when small."""
    return vals.select("vid", "norm").join(sized_broadcast(materialize(per_vid)), "vid").drop("vid")


def pattern_hits(values: DataFrame, m: Matcher) -> DataFrame:
    """Every (norm, src, term, pattern) where a pattern matches the value or its squashed form."""
    vals = value_ids(values)
    hits = value_hits(vals, m).filter(F.col("rule_no") == 2).select(
        "vid", "src", "term", F.col("detail").alias("pattern")
    ).distinct()
    return _with_norm(vals, hits)


def obfuscation_hits(values: DataFrame, m: Matcher) -> DataFrame:
    """(norm, term, matched): a token or the squashed form equals a disguised spelling."""
    vals = value_ids(values)
    hits = value_hits(vals, m).filter(F.col("rule_no") == 3).select("vid", "term", F.col("detail").alias("matched"))
    return _with_norm(vals, hits.distinct())


def leet_hits(values: DataFrame, m: Matcher) -> DataFrame:
    """(norm, term, matched): a token equals a leet spelling; the value has five or more characters."""
    vals = value_ids(values)
    hits = value_hits(vals, m).filter(F.col("rule_no") == 4).select("vid", "term", F.col("detail").alias("matched"))
    return _with_norm(vals, hits.distinct())


def term_hits(values: DataFrame, m: Matcher) -> DataFrame:
    """(norm, term) for every term one of whose expansions hits the value (spelling rules and patterns)."""
    vals = value_ids(values)
    hits = value_hits(vals, m).filter(F.col("rule_no") >= 2).select("vid", "term").distinct()
    return _with_norm(vals, hits)


def symbols_only_hits(values: DataFrame) -> DataFrame:
    return values.filter(T.symbols_only(F.col("norm"))).select("norm")


def screen_values(values: DataFrame, m: Matcher) -> DataFrame:
    """Per distinct hit value: the winning rule, its pattern and every rule that hits.

    Columns: norm, reason, pattern, matched_on, matched, rules (sorted rule numbers).
    Values no rule hits are absent.
    """
    vals = value_ids(values)
    return _with_norm(vals, winning_hits(vals, m))


def winning_hits(vals: DataFrame, m: Matcher) -> DataFrame:
    """What :func:`screen_values` tells of each hit value, by ``vid``; rows of ``vals`` that share a ``vid`` hold equal values."""
    agg = value_hits(vals, m).groupBy("vid").agg(
        F.min(F.struct("rule_no", "src", "detail")).alias("w"),
        F.array_sort(F.collect_set("rule_no")).alias("rules"),
    )
    rule_no = F.col("w.rule_no")
    return agg.select(
        "vid",
        _rule_label(rule_no).alias("reason"),
        F.when(rule_no == 2, F.col("w.detail")).alias("pattern"),
        F.when(rule_no == 2, F.when(F.col("w.src") == 0, F.lit("norm")).otherwise(F.lit("squashed"))).alias("matched_on"),
        F.when(rule_no >= 3, F.col("w.detail")).alias("matched"),
        "rules",
    )


# --- Records ----------------------------------------------------------------


def screen_fields(
    records: DataFrame,
    fields: list[tuple[str, str]],
    m: Matcher,
    verdict_cache: DataFrame | None = None,
) -> DataFrame:
    """Add flag, field, value, reason and pattern to each record.

    Fields are tried in order; the first field with any hit wins, and within a
    field the first rule. Every record keeps exactly one row, duplicate keys
    included. ``verdict_cache`` may supply the per-value results of
    :func:`screen_values` (for example a stored cache); otherwise they are
    computed from the distinct values of these records.
    """
    cols = [c for _, c in fields]
    cache = verdict_cache if verdict_cache is not None else screen_values(distinct_values(records, cols), m)
    # Only flagged distinct names: computed once, measured, and broadcast when
    # small, so the records are joined without being shuffled.
    hits = sized_broadcast(materialize(cache.select("norm", "reason", "pattern")))
    out = records
    for i, (_, col) in enumerate(fields):
        h = hits.select(
            F.col("norm").alias(f"_n{i}"), F.col("reason").alias(f"_r{i}"), F.col("pattern").alias(f"_p{i}")
        )
        out = out.join(h, norm_of(F.col(col)) == F.col(f"_n{i}"), "left")
    field = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    reason = F.lit(None).cast("string")
    pattern = F.lit(None).cast("string")
    for i, (label, _) in reversed(list(enumerate(fields))):
        hit = F.col(f"_r{i}").isNotNull()
        field = F.when(hit, F.lit(label)).otherwise(field)
        value = F.when(hit, F.col(f"_n{i}")).otherwise(value)
        reason = F.when(hit, F.col(f"_r{i}")).otherwise(reason)
        pattern = F.when(hit, F.col(f"_p{i}")).otherwise(pattern)
    helper = [c for i in range(len(fields)) for c in (f"_n{i}", f"_r{i}", f"_p{i}")]
    return out.select(
        *[c for c in records.columns],
        reason.isNotNull().cast("int").alias("flag"),
        field.alias("field"),
        value.alias("value"),
        reason.alias("reason"),
        pattern.alias("pattern"),
    ).drop(*[c for c in helper if c in records.columns])


def message(value: Column, reason: Column, pattern: Column) -> Column:
    """The explanation text of a flagged record."""
    tail = (
        F.when(reason == T.ONLY_SYMBOLS, F.concat(F.lit(": "), value))
        .when(reason == T.REGEXP, F.concat(F.lit(":"), pattern))
        .otherwise(F.lit(""))
    )
    return F.concat(value, F.lit(" contains profanity ( "), reason, F.lit(" )"), tail)
