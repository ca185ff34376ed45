"""Near copies by SimHash: documents whose fingerprints differ in few bits, directly or through others.

Fingerprints within t bits of each other are found by the pigeonring principle.
Cut the 64 bits into t + 1 segments on a ring: two such fingerprints have a
segment from which on, for every number of segments in a row, the differing
bits stay within that number's share of t. So the first segment is equal, the
first two differ in one bit at most, and so on. An equality join brings together
fingerprints that meet the budget of two segments in a row; the join's own
condition tests the longer rows, the last of which is the full distance.

Documents with equal fingerprints are one node of the search, whatever their
number, and only pairs of different fingerprints that do link leave the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscreen.llm.simhash import BITS, fingerprint
from lexiscreen.llm.workers import releasing
from lexiscreen.operators.families import connected_components
from lexiscreen.storage import store


def signed(value: int) -> int:
    """A 64-bit pattern as the long that holds it."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, the text's hash and its fingerprint (the long with these bits) for every document."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [signed(fingerprint(t.as_py(), shingle)) for t in b.column(2)]
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(found, pa.int64())], ["doc_id", "text_hash", "fp"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInArrow(releasing(made), "doc_id long, text_hash long, fp long")


def ring(distance: int) -> list[list[int]]:
    """For each segment, the bit masks of one, two, ... segments in a row from it on."""
    parts = distance + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    segments = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(parts)]
    return [[sum(segments[(i + k) % parts] for k in range(length)) for length in range(1, parts + 1)] for i in range(parts)]


def close_pairs(nodes: DataFrame, distance: int) -> DataFrame:
    """Pairs a < b of the distinct longs in column ``fp`` that differ in at most ``distance`` bits.

    A pair may come more than once.
    """
    masks = ring(distance)
    long = lambda x: F.lit(signed(x)).cast("long")
    keys, probes = [], []
    for i, (first, two, *_) in enumerate(masks):
        keys.append(F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(long(two)).alias("key")))
        flips = [0] + [1 << bit for bit in range(BITS) if (two & ~first) >> bit & 1]
        probes += [F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(long(two)).bitwiseXOR(long(f)).alias("key")) for f in flips]
    one = nodes.select(F.col("fp").alias("a"), F.inline(F.array(*probes)))
    other = nodes.select(F.col("fp").alias("b"), F.inline(F.array(*keys)))
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def within(length: int) -> Column:
        mask = F.element_at(F.array(*(long(m[length - 1]) for m in masks)), one["i"] + 1)
        return F.bit_count(differ.bitwiseAND(mask)) <= length * distance // (distance + 1)

    close = (F.col("a") < F.col("b")) & (one["key"] == other["key"]) & (one["i"] == other["i"])
    for length in range(3, distance + 2):
        close &= within(length)
    return one.join(other, close).select("a", "b")


def joined_nodes(links: DataFrame) -> DataFrame:
    """fp and family of every node of ``links`` (a, b): nodes that links connect share a family.

    A crowd of near copies has far more links than nodes. So at first each node
    follows the link to its least neighbour only. The other links matter where
    they lead from one of the families found so to another, and few do.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("b"))
    first = store(connected_components(least).withColumnRenamed("node", "fp"))
    family = lambda column: first.select(F.col("fp").alias(column), F.col("family").alias(f"{column}_family"))
    between = links.join(family("a"), "a").join(family("b"), "b").filter("a_family != b_family")
    between = store(between.select(F.col("a_family").alias("a"), F.col("b_family").alias("b")).distinct())
    if not between.limit(1).count():
        return first
    merged = connected_components(between).select(F.col("node").alias("family"), F.col("family").alias("whole"))
    return first.join(merged, "family", "left").select("fp", F.coalesce("whole", "family").alias("family"))


def near_copy_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, text_hash, fp, node and component_id for every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``distance`` bits (1 to 31) reach, and ``node`` names the group even where
    all its ids are null. A null text counts as empty, and texts without words
    share fingerprint zero; rows with equal ids or texts are documents of their
    own; other columns are ignored.
    """
    marked = store(fingerprints(docs, shingle))
    nodes = store(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    links = store(close_pairs(nodes, distance).distinct())
    reached = nodes
    if links.limit(1).count():
        reached = nodes.join(joined_nodes(links), "fp", "left")
        node = F.coalesce("family", "fp")
    else:
        node = F.col("fp")
    reached = reached.select("fp", "first", node.alias("node"))
    lowest = reached.groupBy("node").agg(F.min("first").alias("component_id"))
    return marked.join(reached.select("fp", "node").join(lowest, "node"), "fp")


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with every column as it is.

    Of rows that share id and text, one stays; a null id counts as the largest.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    groups = near_copy_groups(docs, shingle, distance)
    stay = groups.groupBy("node").agg(F.min(rank).alias("stay")).select(
        F.coalesce("stay.doc_id", F.lit(0)).alias("__id"), F.col("stay.none").alias("__none"), F.col("stay.text_hash").alias("__hash")
    )
    key = {"__id": F.coalesce(docs["doc_id"].cast("long"), F.lit(0)), "__none": docs["doc_id"].isNull(), "__hash": F.xxhash64("text")}
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[value.alias(name) for name, value in key.items()])
    return rows.join(stay, list(key), "left_semi").dropDuplicates(list(key)).select("row.*")
