"""Sharding by weighted rendezvous hashing: the record's key and the list of shards decide, nothing else.

Every shard draws a number from the key and its own index, and the lowest draw
wins. A draw is exponential with the shard's weight as its rate, so each shard
wins its share of the weights. Adding a shard changes no other shard's draw:
a record either stays where it is or moves to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscreen.storage import store


def rendezvous_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record with these key columns.

    Null keys count as a key of their own. A shard of weight zero gets no records.
    """
    nulls = [k.isNull() for k in keys]
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(*keys, *nulls, F.lit(shard)), 11)
            uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("at least one shard needs a weight above zero")
    return F.array_min(F.array(*draws))["shard"]


def number_slots(rows: DataFrame, shard: str, slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in a new column.

    Rows are numbered within the part of the input they come from, and each
    part's numbers of a shard follow those of the parts before it. So no task
    sorts a whole shard, however large or repeated its keys are. The parts are
    written down with the rows, which keeps the numbers right when tasks run
    again. ``rows`` should hold keys and figures, not texts.
    """
    part, before = "__part", "__before"
    rows = store(rows.withColumn(part, F.spark_partition_id()))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(part, shard).agg(F.count(F.lit(1)).alias(before))
    counts = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    own = F.row_number().over(Window.partitionBy(part, shard).orderBy(part)) - 1
    return rows.withColumn(slot, own).join(counts, [part, shard]).withColumn(slot, F.col(slot) + F.col(before)).drop(part, before)


def write_shards(docs: DataFrame, folder: str, keys: Sequence[str], weights: Sequence[float], column: str = "shard") -> None:
    """Write ``docs`` as Parquet with one sub-folder for each shard; a column of that name is replaced."""
    shard = rendezvous_shard([F.col(k) for k in keys], weights)
    docs.withColumn(column, shard).write.partitionBy(column).parquet(folder)


def shard_documents(docs: DataFrame, shards: int, overhead: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot and grown_shard (with one more shard) of every document.

    ``size`` is the text's UTF-8 length and ``overhead``. A null text is as
    long as an empty one; rows that share a ``doc_id``, null included, share a
    shard and have slots of their own; other columns are ignored.
    """
    key, text = [F.col("doc_id")], F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(placed, "shard").withColumn("slot", F.col("slot").cast("long"))
