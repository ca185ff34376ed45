"""Quality rules as a short-circuit cascade: the rule that rejects most for its cost comes first.

Each rule's cost and the share it rejects are measured on a bounded sample. The
rules then form one CASE expression in that order, so a document is tested only
until a rule rejects it. The order changes the work, never the verdict. All of
it is Spark SQL expressions on the whole text.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscreen.storage import store

#: Rows on which the rules are measured.
SAMPLE_ROWS = 2000

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def word_chars(words: Column) -> Column:
    return F.char_length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")


def line_count(text: Column) -> Column:
    """Lines that hold a word."""
    return F.size(_lines(text)).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words in windows of eight that occur twice or more in the text, the first occurrence included."""

    def windows(hashes: Column) -> Column:
        """A hash of every window; a word's neighbours are named one by one, which copies no arrays."""
        starts = F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    def covered(found: Column) -> Column:
        """Sum over the repeated windows of the words that the one before doesn't cover."""
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda e, other: F.coalesce(F.get(s, other)["h"] == e["h"], F.lit(False))
            marked = F.transform(s, lambda e, k: F.when(same(e, k - 1) | same(e, k + 1), e["i"]))
            return F.sort_array(F.array_compact(marked))

        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"))
        return F.aggregate(bind(pairs, repeated), start, step)["n"]

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))

    def of_words(hashes: Column) -> Column:
        return F.when(F.size(hashes) <= WINDOW, 0).otherwise(bind(windows(hashes), count))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), of_words).cast("long")


def doubled_words(words: Column) -> Column:
    """Words that equal the word before them."""
    return bind(words, lambda own: F.size(F.filter(own, lambda w, i: w == F.get(own, i - 1)))).cast("long")


def text_counts(text: Column, words: Column) -> dict[str, Column]:
    """What the rules count, by column name."""
    return {
        "n_words": F.size(words).cast("long"),
        "n_symbols": symbol_count(text),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(words),
        "n_doubled_words": doubled_words(words),
    }


def rejection_rules(text: Column, counts: dict[str, Column] | None = None) -> dict[str, Column]:
    """What makes a text unfit for training, by name; a null text is empty.

    Too few words; nearly a third of the words in repeated passages; more than
    a fifth of the words said again at once; symbols that mark up tables and
    code in place of prose; lines repeated over and over; mostly capitals.
    ``counts`` may hold ``text_counts`` where they are known already.
    """
    text = F.coalesce(text, F.lit(""))
    n = counts or text_counts(text, split_words(text))
    return {
        "few_words": n["n_words"] < 20,
        "repeated_words": 100 * n["n_repeat_words"] > 30 * n["n_words"],
        "doubled_words": 5 * n["n_doubled_words"] > n["n_words"],
        "symbols": 10 * n["n_symbols"] > n["n_words"],
        "repeated_lines": 5 * n["n_dup_lines"] > 2 * line_count(text),
        "capitals": 10 * F.regexp_count(text, F.lit(r"\p{Lu}")) > 3 * F.char_length(text),
    }


def measure(docs: DataFrame, rules: dict[str, Column]) -> dict[str, tuple[float, float]]:
    """Seconds and share of rows rejected, by rule, on about SAMPLE_ROWS rows of ``docs``."""
    rows = docs.count()
    if not rows:
        return {name: (0.0, 0.0) for name in rules}
    sample = store(docs.sample(min(1.0, SAMPLE_ROWS / rows), seed=11).limit(2 * SAMPLE_ROWS))
    found = {}
    for name, rule in rules.items():
        took = []
        for _ in range(2):  # the first run also compiles
            began = time.perf_counter()
            share = sample.agg(F.avg(F.coalesce(rule, F.lit(False)).cast("int"))).first()[0]
            took.append(time.perf_counter() - began)
        found[name] = min(took), share or 0.0
    return found


def rule_order(docs: DataFrame, rules: dict[str, Column]) -> list[str]:
    """The rules' names, the one that rejects most rows of ``docs`` for its cost first."""
    found = measure(docs, rules)
    return sorted(rules, key=lambda name: -found[name][1] / max(found[name][0], 1e-9))


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in this order that rejects a row, or null; the rules after it aren't tested."""
    out = F.when(rules[order[0]], F.lit(order[0]))
    for name in order[1:]:
        out = out.when(rules[name], F.lit(name))
    return out


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, every column as it is, whose text no rule rejects; null and empty texts go."""
    rules = rejection_rules(F.col(text))
    return docs.filter(cascade(rules, rule_order(docs, rules)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, the texts' counts, base_failed, kept and rejected_by for every document.

    A null text counts as empty. ``base_failed`` says that the text is too
    short or too repetitive. ``rejected_by`` names one rule that rejects the
    document; where several do, it depends on the measured order. The counts
    are asked for in any case, so the cascade reads them instead of the text.
    """
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", split_words(F.col("text")))
    counts = text_counts(F.col("text"), F.col("words"))
    counted = split.select("doc_id", "text", word_chars(F.col("words")).alias("word_chars"), *(c.alias(n) for n, c in counts.items()))
    known = rejection_rules(F.col("text"), {name: F.col(name) for name in counts})
    return counted.select(
        "doc_id",
        "word_chars",
        *counts,
        (known["few_words"] | known["repeated_words"]).alias("base_failed"),
        cascade(known, rule_order(docs, rejection_rules(F.col("text")))).alias("rejected_by"),
    ).drop("n_doubled_words").withColumn("kept", F.col("rejected_by").isNull())
