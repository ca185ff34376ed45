"""Expand a term list into patterns and disguised spellings.

Every function takes a small term table and returns a table; the work runs as
Spark jobs (explode over sequences, overlay, translate, distinct) so the same
code sizes a ten-term list or a list made from a large table's words. Results
depend only on the set of terms, never on their order or partitioning.

Input tables carry at least a ``term`` column of lower-cased terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscreen.functions import text as T
from lexiscreen.functions.rules import DEFAULT_RULES, RuleSettings


def _keep_version(df: DataFrame) -> list[str]:
    return ["list_version"] if "list_version" in df.columns else []


def classify_terms(terms: DataFrame) -> DataFrame:
    """Label each term 'plain', 'wildcard' or 'punctuated' and derive its stem.

    A term is a wildcard when it starts or ends with '.*'; a '.*' only in the
    middle does not count. Plain terms hold no ASCII punctuation (spaces,
    digits and non-ASCII letters are allowed).
    """
    term = F.col("term")
    term_class = (
        F.when(T.is_wildcard(term), F.lit("wildcard"))
        .when(~T.has_ascii_punct(term), F.lit("plain"))
        .otherwise(F.lit("punctuated"))
    )
    # Hash-partitioning by term once lets every later per-term de-duplication
    # and count reuse this partitioning instead of shuffling again.
    n = max(terms.sparkSession.sparkContext.defaultParallelism, 1)
    return terms.repartition(n, "term").select(
        *_keep_version(terms), "term", T.strip_wildcards(term).alias("stem"), term_class.alias("term_class")
    )


def _wildcard_core(term: Column) -> Column:
    """The term without its leading and trailing '.*' runs."""
    return F.regexp_replace(term, r"\A(\.\*)+|(\.\*)+\z", "")


def base_patterns(lexicon: DataFrame) -> DataFrame:
    """Whole-word pattern of each plain or punctuated term; the raw term for wildcards."""
    return _base_pattern_rows(lexicon).select("term", "term_class", "pattern")


def _base_pattern_rows(lexicon: DataFrame) -> DataFrame:
    term, cls = F.col("term"), F.col("term_class")
    pattern = (
        F.when(cls == "plain", F.concat(F.lit(r"\b"), term, F.lit(r"\b")))
        .when(cls == "punctuated", F.concat(F.lit(r"\b"), T.esc(term), F.lit(r"\b")))
        .otherwise(term)
    )
    core = _wildcard_core(term)
    literal = F.when(cls != "wildcard", term).when(~core.rlike(T.REGEX_META), core)
    form = (
        F.when(cls != "wildcard", F.lit("word"))
        .when(~core.rlike(T.REGEX_META), F.lit("contains"))
        .otherwise(F.lit("raw"))
    )
    return lexicon.select(
        *_keep_version(lexicon), "term", "term_class", pattern.alias("pattern"),
        F.lit("base").alias("kind"), form.alias("form"), literal.alias("literal"),
    )


def drop_one_vowel(terms: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """For each vowel a term contains, the term with that vowel's first occurrence deleted."""
    vowels = F.array(*[F.lit(v) for v in rules.vowels])
    exploded = terms.select(*_keep_version(terms), "term", F.explode(vowels).alias("vowel"))
    return (
        exploded.filter(F.instr(F.col("term"), F.col("vowel")) > 0)
        .withColumn("body", T.delete_first(F.col("term"), F.col("vowel")))
        .filter(F.col("body") != "")
        .select(*_keep_version(terms), "term", "vowel", "body")
        .distinct()
    )


def drop_all_vowels(terms: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """The term with every vowel deleted."""
    body = F.translate(F.col("term"), "".join(rules.vowels), "")
    return (
        terms.select(*_keep_version(terms), "term", body.alias("body"))
        .filter(F.col("body") != "")
        .distinct()
    )


def _context_alternation(rules: RuleSettings) -> str:
    return "|".join(rules.context_words)


def _gate_rows(terms: DataFrame, rules: RuleSettings) -> DataFrame:
    one = drop_one_vowel(terms, rules).select("term", F.lit("drop_one").alias("source"), "body")
    every = drop_all_vowels(terms, rules).select("term", F.lit("drop_all").alias("source"), "body")
    bodies = one.unionByName(every).distinct()

    body = F.col("body")
    punct = T.has_ascii_punct(body)
    wild = T.is_wildcard(body)
    stripped = T.strip_wildcards(body)
    w = F.when(~punct, body).when(wild, stripped).otherwise(T.esc(body))
    plain_text = F.when(punct & wild, stripped).otherwise(body)
    n = F.length(plain_text)
    gated = n <= rules.gate_max_len
    pattern = F.when(
        gated,
        F.concat(F.lit(r"\b(" + _context_alternation(rules) + r")\s*"), w, F.lit(r"\b")),
    ).otherwise(F.concat(F.lit(r"\b"), w, F.lit(r"\b")))
    # A wildcard body keeps any regular-expression syntax it had, unescaped.
    literal = F.when(~(punct & wild), body).when(~stripped.rlike(T.REGEX_META), stripped)
    form = F.when(literal.isNull(), F.lit("raw")).when(gated, F.lit("gated")).otherwise(F.lit("word"))
    return bodies.select(
        "term", "source", "body", gated.alias("gated"), pattern.alias("pattern"),
        form.alias("form"), literal.alias("literal"),
    )


def gate_short_variants(terms: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Patterns of the dropped-vowel bodies; short bodies need a family context word first."""
    return _gate_rows(terms, rules).select("term", "source", "body", "gated", "pattern")


def pattern_rows(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Every pattern of the pattern rule with what the matcher needs to index it.

    ``form`` is 'word' (``\\bliteral\\b``), 'gated' (context word first),
    'contains' (a wildcard around literal text) or 'raw' (a live regular
    expression). ``literal`` is the text a match must contain, NULL for 'raw'.
    """
    base = _base_pattern_rows(lexicon).select("term", "pattern", "kind", "form", "literal")
    vowel = _gate_rows(lexicon, rules).select(
        "term", "pattern", F.lit("vowel").alias("kind"), "form", "literal"
    )
    both = base.unionByName(vowel)
    return both.groupBy("term", "pattern").agg(
        F.min("kind").alias("kind"), F.min("form").alias("form"), F.min("literal").alias("literal")
    )


def pattern_set(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Distinct (term, pattern) of the pattern rule; 'base' wins over 'vowel'."""
    return pattern_rows(lexicon, rules).select("term", "kind", "pattern")


# --- Disguised spellings (matched by equality) -----------------------------


def _letters_only(lexicon: DataFrame, rules: RuleSettings) -> DataFrame:
    stem = F.col("stem")
    return lexicon.filter(stem.rlike(r"\A[a-zA-Z]+\z") & (F.length(stem) >= rules.symbol_min_letters))


def _edit_eligible(lexicon: DataFrame, rules: RuleSettings) -> DataFrame:
    return lexicon.filter(
        (F.col("term_class") != "wildcard") & (F.length(F.col("term")) >= rules.edit_min_len)
    )


def _swaps(variants: DataFrame, last_offset: int) -> DataFrame:
    """swap(v, i) for i = 1 .. len(v) - last_offset (duplicates kept)."""
    n = F.length(F.col("v"))
    upper = n - F.lit(last_offset)
    return (
        variants.filter(upper >= 1)
        .select("term", "v", F.explode(F.sequence(F.lit(1), upper)).alias("i"))
        .select("term", T.swap(F.col("v"), F.col("i")).alias("variant"))
    )


def _symbol_raw(lexicon: DataFrame, rules: RuleSettings) -> DataFrame:
    letters = F.array_distinct(F.split(F.col("stem"), ""))
    symbols = F.array(*[F.lit(s) for s in rules.symbols])
    return (
        _letters_only(lexicon, rules)
        .select("term", "stem", F.explode(letters).alias("c"))
        .select("term", "stem", "c", F.explode(symbols).alias("s"))
        .select("term", T.replace_first(F.col("stem"), F.col("c"), F.col("s")).alias("variant"))
    )


def _mask_raw(lexicon: DataFrame, rules: RuleSettings) -> DataFrame:
    n = F.length(F.col("term"))
    masks = F.array(*[F.lit(m) for m in rules.masks])
    return (
        _edit_eligible(lexicon, rules)
        .filter(n >= 3)
        .select("term", F.explode(F.sequence(F.lit(1), n - 2)).alias("i"))
        .select("term", "i", F.explode(masks).alias("m"))
        .select("term", F.overlay(F.col("term"), F.col("m"), F.col("i") + 1, F.lit(2)).alias("variant"))
    )


def _lookalike_raw(lexicon: DataFrame, rules: RuleSettings) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(k).alias("letter"), F.lit(v).alias("symbol")) for k, v in rules.lookalikes]
    )
    return (
        _edit_eligible(lexicon, rules)
        .select("term", F.explode(pairs).alias("p"))
        .filter(F.col("term").contains(F.col("p.letter")))
        .select("term", F.replace(F.col("term"), F.col("p.letter"), F.col("p.symbol")).alias("variant"))
    )


def _obfuscation_parts(lexicon: DataFrame, rules: RuleSettings) -> list[tuple[str, DataFrame]]:
    """Each disguise operator's rows, duplicates kept, with its count column name."""
    symbol = _symbol_raw(lexicon, rules)
    look = _lookalike_raw(lexicon, rules)
    return [
        ("n_symbol", symbol),
        ("n_symbol_swap", _swaps(symbol.withColumnRenamed("variant", "v"), 2)),
        ("n_swap", _swaps(_edit_eligible(lexicon, rules).select("term", F.col("term").alias("v")), 4)),
        ("n_mask", _mask_raw(lexicon, rules)),
        ("n_lookalike", look),
        ("n_lookalike_swap", _swaps(look.withColumnRenamed("variant", "v"), 2)),
    ]


def symbol_variants(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """The stem with the first occurrence of one letter masked by one symbol."""
    return _symbol_raw(lexicon, rules).distinct()


def symbol_swap_variants(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Symbol-masked spellings with two neighbouring characters swapped."""
    return _swaps(_symbol_raw(lexicon, rules).withColumnRenamed("variant", "v"), 2).distinct()


def swap_variants(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Two inner neighbouring characters swapped; the first and last two stay."""
    return _swaps(_edit_eligible(lexicon, rules).select("term", F.col("term").alias("v")), 4).distinct()


def mask_variants(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Two neighbouring characters overwritten by a doubled mask symbol."""
    return _mask_raw(lexicon, rules).distinct()


def lookalike_variants(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """One look-alike letter replaced everywhere by its symbol."""
    return _lookalike_raw(lexicon, rules).distinct()


def lookalike_swap_variants(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Look-alike spellings with two neighbouring characters swapped."""
    return _swaps(_lookalike_raw(lexicon, rules).withColumnRenamed("variant", "v"), 2).distinct()


def obfuscation_set(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Every disguised spelling of the obfuscation rule, duplicates removed (one shuffle)."""
    parts = [df for _, df in _obfuscation_parts(lexicon, rules)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def leet_variants(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """The single leet spelling of each stem of three or more characters."""
    return lexicon.filter(F.length(F.col("stem")) >= rules.leet_min_stem).select(
        "term", T.leet(F.col("stem"), rules.lookalikes).alias("variant")
    )


COUNT_COLUMNS = [
    "n_one_vowel", "n_all_vowels", "n_symbol", "n_symbol_swap", "n_swap", "n_mask",
    "n_lookalike", "n_lookalike_swap", "n_obfuscation", "n_patterns",
]


def expansion_counts(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Per term, how many distinct rows each expansion makes, and its leet spelling.

    All expansions are tagged and unioned, so the distinct counts of every
    operator come from one de-duplication and one aggregation.
    """
    tagged = [
        drop_one_vowel(lexicon, rules).select("term", F.lit("n_one_vowel").alias("op"), F.col("body").alias("value")),
        drop_all_vowels(lexicon, rules).select("term", F.lit("n_all_vowels").alias("op"), F.col("body").alias("value")),
        pattern_rows(lexicon, rules).select("term", F.lit("n_patterns").alias("op"), F.col("pattern").alias("value")),
    ]
    for name, df in _obfuscation_parts(lexicon, rules):
        tagged.append(df.select("term", F.lit(name).alias("op"), F.col("variant").alias("value")))
        tagged.append(df.select("term", F.lit("n_obfuscation").alias("op"), F.col("variant").alias("value")))
    rows = tagged[0]
    for t in tagged[1:]:
        rows = rows.unionByName(t)
    # De-duplicate once, then count each operator with a conditional sum; this
    # avoids the row expansion that several distinct aggregates would need.
    per_op = rows.distinct().groupBy("term").agg(
        *[F.sum(F.when(F.col("op") == c, 1).otherwise(0)).alias(c) for c in COUNT_COLUMNS]
    )
    out = lexicon.select("term", "term_class").join(per_op, "term", "left")
    out = out.join(leet_variants(lexicon, rules).withColumnRenamed("variant", "leet"), "term", "left")
    return out.select(
        "term", "term_class", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS], "leet"
    )


def expanded_lexicon(lexicon: DataFrame, rules: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """The whole expansion as (term, kind, value), with the form and literal text of each pattern."""
    patterns = pattern_rows(lexicon, rules).select("term", F.lit("pattern").alias("kind"), F.col("pattern").alias("value"), "form", "literal")
    spellings = [("obfuscation", obfuscation_set(lexicon, rules)), ("leet", leet_variants(lexicon, rules))]
    for kind, rows in spellings:
        rows = rows.select("term", F.lit(kind).alias("kind"), F.col("variant").alias("value")).distinct()
        patterns = patterns.unionByName(rows, allowMissingColumns=True)
    return patterns


def words_as_terms(df: DataFrame, column: str) -> DataFrame:
    """The distinct lower-cased whitespace-separated words of a text column, as terms."""
    words = F.explode(F.split(F.lower(F.col(column)), r"\s+")).alias("term")
    return df.select(words).filter(F.col("term") != "").distinct()
