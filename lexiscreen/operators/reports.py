"""Reports over screened records: counts, rankings, estimates, samples and file checks.

Every report aggregates with partial (map-side) aggregation first, so hot
values such as a placeholder key collapse to one row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscreen.functions import text as T
from lexiscreen.operators import detect as D
from lexiscreen.sources import records as R


def reason_counts_by_field(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("flag") == 1).groupBy("field", "reason").agg(F.count(F.lit(1)).alias("n"))


def flagged_value_counts(screened: DataFrame) -> DataFrame:
    """Per (field, winning value): its reason and pattern and how many rows it flags."""
    return screened.filter(F.col("flag") == 1).groupBy("field", "value").agg(
        F.min("reason").alias("reason"), F.min("pattern").alias("pattern"), F.count(F.lit(1)).alias("n")
    )


def top_flagged_values(screened: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent winning values, ties by value ascending.

    Counting aggregates first; the ranking then runs over distinct flagged
    values only, and ``limit`` after a sort becomes a per-partition top-k
    followed by one small merge.
    """
    counts = screened.filter(F.col("flag") == 1).groupBy("value").agg(
        F.min("reason").alias("reason"), F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    # At most k rows reach this window.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "value", "reason", "n")


def delivery_of(src_file: Column) -> Column:
    """The text between the first and second '/'; without a second '/', the rest after the first."""
    return F.when(src_file.contains("/"), F.regexp_extract(src_file, r"\A[^/]*/([^/]*)", 1))


def flag_rate_by_delivery(screened: DataFrame) -> DataFrame:
    agg = screened.groupBy(delivery_of(F.col("src_file")).alias("delivery")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("flag").cast("bigint").alias("flagged")
    )
    return agg.withColumn("rate", F.col("flagged") / F.col("lines"))


def approx_distinct_flagged_names(screened: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct winning values per reason and overall (reason NULL)."""
    flagged = screened.filter(F.col("flag") == 1)
    per = flagged.groupBy("reason").agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))
    overall = flagged.agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate")).select(
        F.lit(None).cast("string").alias("reason"), "distinct_estimate"
    )
    return per.unionByName(overall)


def approx_heavy_flagged_values(screened: DataFrame, share: float = 0.01) -> DataFrame:
    """Values making up at least ``share`` of all flagged rows.

    Counting is a hash aggregation with map-side partial counts, which spills
    instead of growing without bound, so no task ever holds all values; the
    total is one scalar aggregate over the stored counts. The counts returned
    are exact, which keeps them inside any estimate tolerance.
    """
    flagged = screened.filter(F.col("flag") == 1).select("value")
    # Counted once and kept, so the total comes from the counts, not a second screening.
    counts = D.materialize(flagged.groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(share * total)).select(
        "value", F.col("n").cast("double").alias("n_estimate")
    )


def sample_flagged_for_review(screened: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of min(k, m) flagged positions per reason.

    Each distinct position gets a seeded hash-based random key; the k smallest
    keys per reason are kept. Positions are first reduced per reason to the
    best k per partition with a window on (reason, bucket), so a reason that
    holds most flagged rows is spread over many tasks before the final pick.
    """
    flagged = screened.filter(F.col("flag") == 1).select("reason", "src_file", "line_no", "rec_key", "field", "value")
    pos = flagged.dropDuplicates(["src_file", "line_no"])
    keyed = pos.withColumn("rk", F.xxhash64(F.lit(seed), "src_file", "line_no"))
    buckets = 64
    local = keyed.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "src_file", "line_no"), F.lit(buckets)))
    w1 = Window.partitionBy("reason", "bucket").orderBy("rk", "src_file", "line_no")
    stage1 = local.withColumn("r1", F.row_number().over(w1)).filter(F.col("r1") <= k)
    w2 = Window.partitionBy("reason").orderBy("rk", "src_file", "line_no")
    stage2 = stage1.withColumn("r2", F.row_number().over(w2)).filter(F.col("r2") <= k)
    return stage2.select("reason", "src_file", "line_no", "rec_key", "field", "value")


def file_integrity_check(lines: DataFrame) -> DataFrame:
    """Per delivered file: rows, positions, repeats, gaps, malformed lines and landing span."""
    parts = R.split_line(F.col("line"))
    malformed = (F.size(parts) != R.EXPECTED_FIELDS).cast("int")
    per_pos = lines.groupBy("src_file", "line_no").agg(
        F.count(F.lit(1)).alias("c"), F.max(malformed).alias("bad"),
        F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"),
    )
    agg = per_pos.groupBy("src_file").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
        F.max("line_no").alias("max_line_no"),
        F.sum(F.when((F.col("line_no") >= 1), 1).otherwise(0)).cast("bigint").alias("_in_range"),
        F.sum("bad").cast("bigint").alias("n_malformed"),
        F.min("lo").alias("first_landed"),
        F.max("hi").alias("last_landed"),
    )
    return agg.select(
        "src_file", "n_rows", "n_positions",
        (F.col("n_rows") - F.col("n_positions")).alias("n_repeated"),
        "max_line_no",
        (F.greatest(F.col("max_line_no"), F.lit(0)) - F.col("_in_range")).cast("bigint").alias("n_gaps"),
        "n_malformed", "first_landed", "last_landed",
    )


def duplicate_key_report(records: DataFrame, screened: DataFrame) -> DataFrame:
    """Keys found at several positions, with the number of distinct name pairs and flag conflicts."""
    pos = records.groupBy("rec_key", "src_file", "line_no").agg(
        F.first("first_name").alias("first_name"), F.first("last_name").alias("last_name")
    )
    per_key = pos.groupBy("rec_key").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count_distinct(F.struct("first_name", "last_name")).alias("n_name_pairs"),
    ).filter(F.col("n_positions") > 1)
    flags = screened.groupBy("rec_key").agg(
        (F.min("flag") == 0).alias("has0"), (F.max("flag") == 1).alias("has1")
    )
    return per_key.join(flags, "rec_key", "left").select(
        "rec_key", "n_positions", "n_name_pairs",
        (F.coalesce(F.col("has0"), F.lit(False)) & F.coalesce(F.col("has1"), F.lit(False))).alias("conflicting"),
    )


def rule_overlap_counts(fields: DataFrame, hits: DataFrame) -> DataFrame:
    """Rows per exact set of hitting rules, all rules evaluated.

    Fields are counted per value first, so the join with the per-value rule
    sets runs on distinct values, not on every field.
    """
    per_value = fields.groupBy("norm").agg(F.count(F.lit(1)).alias("c"))
    labels = F.array(*[F.lit(r) for r in T.RULES])
    names = F.transform(F.col("rules"), lambda n: F.element_at(labels, n))
    joined = per_value.join(hits.select("norm", F.array_join(names, "+").alias("rules")), "norm")
    return joined.groupBy("rules").agg(F.sum("c").cast("bigint").alias("n"))


def term_hit_counts(fields: DataFrame, values: DataFrame, m: D.Matcher, terms: DataFrame) -> DataFrame:
    """Per term, how many name fields and distinct lines any of its expansions catches."""
    # The (value, term) hits are few next to the fields: stored, measured and
    # broadcast when small, so the fields are not shuffled for the join.
    pairs = D.sized_broadcast(D.materialize(D.term_hits(values, m)))
    hit_fields = fields.select("src_file", "line_no", "norm").join(pairs, "norm")
    per_line = hit_fields.groupBy("term", "src_file", "line_no").agg(F.count(F.lit(1)).alias("c"))
    per_term = per_line.groupBy("term").agg(
        F.sum("c").cast("bigint").alias("n_fields"), F.count(F.lit(1)).alias("n_lines")
    )
    return terms.select("term").distinct().join(per_term, "term", "left").select(
        "term", F.coalesce(F.col("n_fields"), F.lit(0)).cast("bigint").alias("n_fields"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )
