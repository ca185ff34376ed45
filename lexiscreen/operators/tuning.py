"""What a change to the term list or to the rules would do, before it goes live.

All jobs work on distinct names first and join only the few names that matter
back to the record lines. No names are compared pair by pair: near spellings,
shared letter runs and names that contain them are found by equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscreen.functions import text as T
from lexiscreen.operators import detect as D
from lexiscreen.sources import records as R

# --- Near misses ------------------------------------------------------------

#: Shorter stems have too many harmless neighbours.
NEAR_MIN_STEM = 5


def _with_hole(word: Column) -> Column:
    """For each character: its place (from 0) and the word without it."""
    return F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.struct((i - 1).alias("hole"), F.overlay(word, F.lit(""), i, F.lit(1)).alias("rest")),
    )


def _whole(word: Column) -> Column:
    return F.struct(F.lit(-1).alias("hole"), word.alias("rest"))


def stem_keys(lexicon: DataFrame, min_stem: int = NEAR_MIN_STEM) -> DataFrame:
    """(hole, rest, term): what a word at most one edit from a term's stem has for a key, of those in :func:`word_keys`.

    A whole word may equal the stem, the stem with two neighbours swapped, or
    the stem without a character. A word without its character at some place
    may equal the stem (one character too many) or the stem without its
    character at the same place (one character replaced).
    """
    stem, n = F.col("stem"), F.length("stem")
    swapped = F.transform(F.sequence(F.lit(0), n - 2), lambda i: _whole(T.swap(stem, i)))
    shorter = F.transform(_with_hole(stem), lambda h: _whole(h["rest"]))
    longer = F.transform(F.sequence(F.lit(0), n), lambda i: F.struct(i.alias("hole"), stem.alias("rest")))
    keys = F.concat(F.array(_whole(stem)), swapped, shorter, longer, _with_hole(stem))
    return lexicon.filter(n >= max(min_stem, 2)).select("term", F.inline(F.array_distinct(keys)))


def word_keys(word: Column) -> Column:
    """The word itself, and the word without each of its characters."""
    return F.concat(F.array(_whole(word)), _with_hole(word))


def near_miss_names(verdicts: DataFrame, lexicon: DataFrame, min_stem: int = NEAR_MIN_STEM) -> DataFrame:
    """Clean names that hold a word, or are as a whole without blanks and signs, at most one edit from a term.

    ``verdicts`` has ``norm``, ``reason`` and ``n_fields`` (how often the name
    occurs); ``lexicon`` has ``term`` and ``stem``. An edit inserts, deletes or
    replaces one character or swaps two neighbours. One row for each name and
    term. The number of keys grows with the words' lengths, so words that are
    too long for any stem are left out first.
    """
    keys = D.materialize(stem_keys(lexicon, min_stem))
    least, most = keys.agg(F.min(F.length("rest")), F.max(F.length("rest"))).first()
    clean = verdicts.filter("reason is null").select("norm", "n_fields")
    names = D.materialize(D.spread_values(clean).withColumn("vid", F.monotonically_increasing_id()))
    words = names.select("vid", F.explode(F.array_distinct(F.array_append(T.tokens(F.col("norm")), T.squash(F.col("norm"))))).alias("word"))
    words = words.filter(F.length("word").between(F.lit(least), F.lit(most) + 1))
    near = words.select("vid", F.inline(word_keys(F.col("word")))).join(D.sized_broadcast(keys), ["hole", "rest"])
    near = D.materialize(near.select("vid", "term").distinct())
    return names.join(D.sized_broadcast(near), "vid").select("norm", "term", "n_fields")


# --- Dropping a term --------------------------------------------------------


def value_terms(values: DataFrame, m: D.Matcher) -> DataFrame:
    """norm, least_term, greatest_term and symbols of every value that any rule hits.

    A value depends on a single term if the least and the greatest term that
    hit it are the same and it isn't made of symbols only. Two terms are enough
    to tell, however many hit.
    """
    vals = D.value_ids(values)
    hits = D.value_hits(vals, m).groupBy("vid").agg(
        F.min("term").alias("least_term"), F.max("term").alias("greatest_term"), (F.min("rule_no") == 1).alias("symbols")
    )
    return vals.join(D.sized_broadcast(D.materialize(hits)), "vid").drop("vid")


def only_term(hits: list[str]) -> Column:
    """The one term behind all of the ``value_terms`` structs in these columns; NULL if there are several or none."""
    least = F.array_min(F.array(*[F.col(h)["least_term"] for h in hits]))
    greatest = F.array_max(F.array(*[F.col(h)["greatest_term"] for h in hits]))
    symbols = F.exists(F.array(*[F.coalesce(F.col(h)["symbols"], F.lit(False)) for h in hits]), lambda s: s)
    return F.when((least == greatest) & ~symbols, least)


def term_removal_impact(records: DataFrame, consensus: DataFrame, terms: DataFrame, m: D.Matcher) -> DataFrame:
    """For every term, the lines and the reviewed names that only it gets flagged.

    They would turn clean if the term were dropped with all its patterns and
    spellings; a spelling that another term gives too stays. ``n_acceptable``
    and ``n_offensive`` count reviewed names by their label.
    """
    columns = [c for _, c in R.NAME_FIELDS]
    reviewed = consensus.filter("label is not null and norm != ''").select("norm", "label")
    values = D.distinct_values(records, columns).unionByName(reviewed.select("norm")).distinct()
    found = D.materialize(value_terms(values, m).select("norm", F.struct("least_term", "greatest_term", "symbols").alias("hit")))
    hits = D.sized_broadcast(found)
    for column in columns:
        hit = hits.select(F.col("norm").alias(f"{column}_norm"), F.col("hit").alias(f"{column}_hit"))
        records = records.join(hit, D.norm_of(F.col(column)) == F.col(f"{column}_norm"), "left")
    lines = records.select(only_term([f"{c}_hit" for c in columns]).alias("term"), F.lit(None).cast("int").alias("label"))
    names = reviewed.join(hits, "norm").select(only_term(["hit"]).alias("term"), "label")
    counts = lines.unionByName(names).filter("term is not null").groupBy("term").agg(
        F.count_if(F.col("label").isNull()).alias("n_lines"),
        F.count_if(F.col("label") == 0).alias("n_acceptable"),
        F.count_if(F.col("label") == 1).alias("n_offensive"),
    )
    return terms.select("term").distinct().join(counts, "term", "left").fillna(0, ["n_lines", "n_acceptable", "n_offensive"])


# --- Ranking terms by what they add -------------------------------------------


def caught_together(fields: DataFrame, hits: DataFrame) -> DataFrame:
    """(terms, n): the sets of terms that catch a line between them, and how many distinct lines each set has.

    ``fields`` has one row for each name field; ``hits`` has ``norm`` and ``term``.
    Lines are grouped among those with a hit only, and a value's terms travel as one row.
    """
    by_value = D.sized_broadcast(D.materialize(hits.groupBy("norm").agg(F.collect_set("term").alias("terms"))))
    caught = fields.select("src_file", "line_no", "norm").join(by_value, "norm")
    lines = caught.groupBy("src_file", "line_no").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("terms")))).alias("terms"))
    return lines.groupBy("terms").agg(F.count(F.lit(1)).alias("n"))


def rank_by_added_lines(sets: DataFrame) -> DataFrame:
    """Terms in the order in which each adds most lines to those before it, ties by the smaller term.

    ``sets`` is a :func:`caught_together` table. A term that catches more of
    the lines left than every term it shares lines with comes before all of
    those, whatever happens elsewhere in the list. So all such terms are taken
    at once and their lines leave; a list needs few passes, not one for each
    term. The last step orders one row for each term.
    """
    left, taken = D.materialize(sets), None
    while not left.isEmpty():
        counts = left.select(F.explode("terms").alias("term"), "n").groupBy("term").agg(F.sum("n").alias("n_added"))
        counts = D.materialize(counts)
        rows = D.materialize(left.withColumn("id", F.monotonically_increasing_id()))
        members = D.materialize(rows.select("id", F.explode("terms").alias("term")).join(D.sized_broadcast(counts), "term"))
        order = F.struct((-F.col("n_added")).alias("less"), "term")
        # A term that another one beats in any of its sets has to wait.
        best = members.groupBy("id").agg(F.min(order).alias("best"))
        beaten = members.join(best, "id").filter(order != F.col("best")).select("term").distinct()
        first = D.materialize(counts.join(beaten, "term", "left_anti"))
        gone = members.join(D.sized_broadcast(first.select("term")), "term", "left_semi").select("id").distinct()
        left = D.materialize(rows.join(gone, "id", "left_anti").drop("id"))
        taken = first if taken is None else taken.unionByName(first)
    if taken is None:
        taken = sets.select(F.lit("").alias("term"), F.col("n").alias("n_added"))
    by_rank = Window.orderBy(F.desc("n_added"), "term")
    ranked = taken.select(F.row_number().over(by_rank).alias("rank"), "term", "n_added", F.sum("n_added").over(by_rank).alias("n_covered"))
    return ranked.withColumn("share", F.col("n_covered") / F.max("n_covered").over(Window.partitionBy()))


# --- Editing the rules ------------------------------------------------------


def compare_verdicts(records: DataFrame, old: D.Matcher, new: D.Matcher) -> DataFrame:
    """Record lines whose winning field or rule differs between two matchers, each line once.

    Both screenings are joined to the same pass over the records, by name.
    """
    records = records.select("src_file", "line_no", "rec_key", "first_name", "last_name").dropDuplicates(["src_file", "line_no"])
    for side, m in ("old", old), ("new", new):
        screened = D.screen_fields(records, R.NAME_FIELDS, m).drop("flag", "value", "pattern")
        records = screened.withColumnsRenamed({"field": f"{side}_field", "reason": f"{side}_reason"})
    same = F.col("old_field").eqNullSafe(F.col("new_field")) & F.col("old_reason").eqNullSafe(F.col("new_reason"))
    return records.filter(~same).select("src_file", "line_no", "rec_key", "old_field", "old_reason", "new_field", "new_reason")


# --- Proposing terms --------------------------------------------------------

#: Letters that a proposed piece has at least.
PIECE_MIN_LEN = 4


def _letter_runs(*texts: Column) -> Column:
    return F.array_distinct(F.flatten(F.array(*[F.regexp_extract_all(t, F.lit(r"\p{L}+"), F.lit(0)) for t in texts])))


def letter_pieces(names: DataFrame, least: int = PIECE_MIN_LEN) -> DataFrame:
    """The different pieces of letters only, of ``least`` characters or more, that each ``norm`` contains."""
    runs = names.select("norm", F.explode(_letter_runs(F.col("norm"))).alias("run")).filter(F.length("run") >= least)
    starts = runs.select("norm", "run", F.explode(F.sequence(F.lit(1), F.length("run") - least + 1)).alias("at"))
    lengths = F.explode(F.sequence(F.lit(least), F.length("run") - F.col("at") + 1))
    return starts.select("norm", "run", "at", lengths.alias("n")).select("norm", F.substring("run", F.col("at"), F.col("n")).alias("piece")).distinct()


def candidate_pieces(missed: DataFrame, acceptable: DataFrame, min_names: int) -> DataFrame:
    """Pieces that at least ``min_names`` missed names and no acceptable name contain: piece and n_missed.

    A piece goes if a longer one does for just as many names. It is enough to
    look at pieces one letter longer: what lies between two such pieces is in
    as many missed names as both, and in no acceptable one either.
    """
    shared = letter_pieces(missed).groupBy("piece").agg(F.count(F.lit(1)).alias("n_missed")).filter(F.col("n_missed") >= min_names)
    shared = D.materialize(shared.join(letter_pieces(acceptable), "piece", "left_anti"))
    n = F.length("piece")
    inner = F.explode(F.array(F.substring("piece", F.lit(1), n - 1), F.substring("piece", F.lit(2), n - 1))).alias("piece")
    return shared.join(shared.select(inner, "n_missed"), ["piece", "n_missed"], "left_anti")


def propose_wildcard_terms(records: DataFrame, missed: DataFrame, acceptable: DataFrame, m: D.Matcher, min_names: int = 3) -> DataFrame:
    """New 'contains' terms, with the missed names and the so far clean record lines that hold each.

    ``missed`` and ``acceptable`` are tables of different ``norm`` values.
    """
    pieces = D.materialize(candidate_pieces(missed, acceptable, min_names))
    lengths = [r[0] for r in pieces.select(F.length("piece")).distinct().collect()]
    columns = [c for _, c in R.NAME_FIELDS]
    screened = D.materialize(D.screen_fields(records, R.NAME_FIELDS, m).filter("flag = 0").select(*columns))
    names = D.value_ids(D.distinct_values(screened, columns))
    runs = names.select("vid", F.explode(_letter_runs(F.col("norm"), T.squash(F.col("norm")))).alias("run"))
    runs = runs.select("vid", "run", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("n")).filter(F.length("run") >= F.col("n"))
    parts = runs.select("vid", "run", "n", F.explode(F.sequence(F.lit(1), F.length("run") - F.col("n") + 1)).alias("at"))
    parts = parts.select("vid", F.substring("run", F.col("at"), F.col("n")).alias("piece"))
    held = parts.join(D.sized_broadcast(pieces.select("piece")), "piece").groupBy("vid").agg(F.collect_set("piece").alias("pieces"))
    hits = D.sized_broadcast(D.materialize(names.join(held, "vid").select("norm", "pieces")))
    for column in columns:
        hit = hits.select(F.col("norm").alias(f"{column}_norm"), F.col("pieces").alias(f"{column}_pieces"))
        screened = screened.join(hit, D.norm_of(F.col(column)) == F.col(f"{column}_norm"), "left")
    none = F.array().cast("array<string>")
    either = F.array_union(*[F.coalesce(f"{c}_pieces", none) for c in columns])
    lines = screened.select(F.explode(either).alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n_new_lines"))
    return pieces.join(lines, "piece", "left").select("piece", "n_missed", F.coalesce("n_new_lines", F.lit(0)).alias("n_new_lines"))
