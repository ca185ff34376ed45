"""Remove the persons whose record was deleted from everything that is stored about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscreen.sources import records as R
from lexiscreen.sources import tagged as TG
from lexiscreen.storage import sized_broadcast, store, unused_name

#: Stands in lines of persons without a key, so deleting it deletes no one.
PLACEHOLDER_KEY = "0999999999"


def bare_key(key: Column) -> Column:
    """A record key without its leading zeros, which some lines have lost."""
    return F.ltrim(key, F.lit("0"))


def deleted_keys(changes: DataFrame) -> DataFrame:
    """The bare keys whose last change deletes the record."""
    last = F.max_by("op", F.struct("changed_at", "change_id"))
    keys = changes.groupBy(bare_key(F.col("rec_key")).alias("bare_key")).agg(last.alias("op"))
    return keys.filter((F.col("op") == "D") & ~F.col("bare_key").isin("", PLACEHOLDER_KEY.lstrip("0"))).select("bare_key")


def with_line_key(lines: DataFrame) -> DataFrame:
    """Record lines with the bare key of the person they are about."""
    return lines.withColumn("bare_key", bare_key(R.field_at(R.split_line(F.col("line")), R.KEY_FIELD)))


def with_tagged_key(lines: DataFrame) -> DataFrame:
    """Tagged lines with the bare key of their person; a detail line has none itself, so it takes that of the next line."""
    tagged = TG.read_tagged(lines, keep=lines.columns)
    own = F.when(F.col("tag") == "output", F.col("payload"))
    of_next = F.when((F.col("tag") == "detail") & (F.col("next_tag") == "output"), F.col("next_payload"))
    joined = tagged.join(TG.next_rows(tagged), ["src_file", "line_no"], "left")
    return joined.select(*lines.columns, bare_key(F.coalesce(own, of_next)).alias("bare_key"))


def purge(datasets: dict[str, DataFrame], changes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write each dataset anew without the lines of deleted persons, to a folder that no earlier run used.

    ``datasets`` has keyed lines (see :func:`with_line_key` and
    :func:`with_tagged_key`) by name. Returns the lines that stay, repeats
    included, and the number of lines removed from each dataset.
    """
    keys = sized_broadcast(store(deleted_keys(changes)))
    spark, run = changes.sparkSession, f"{out_dir}/{unused_name()}"
    stay, removed = [], []
    for name, lines in datasets.items():
        lines.join(keys, "bare_key", "left_anti").drop("bare_key").write.parquet(f"{run}/{name}")
        kept = spark.read.parquet(f"{run}/{name}")
        removed.append((name, lines.count() - kept.count()))
        stay.append(kept.select(F.lit(name).alias("dataset"), "src_file", "line_no", "line"))
    report = spark.createDataFrame(removed, "dataset string, n_removed bigint")
    report.coalesce(1).write.parquet(f"{run}/removed")
    return reduce(DataFrame.unionByName, stay), report
