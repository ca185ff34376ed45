"""Families of near spellings: values linked by one deleted character or one swap.

Links are found with equi-joins on edit keys instead of comparing pairs: each
value emits every one-deletion and every neighbour-swap spelling of itself,
and a link exists where such a spelling equals another value. Families are the
connected components of the links, found by minimum-label propagation with
pointer jumping; the lineage is cut every round by writing the labels to the
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscreen.functions import text as T
from lexiscreen.operators.detect import materialize

def edit_links(values: DataFrame) -> DataFrame:
    """Undirected links (a, b), a < b, between distinct values one deletion or one swap apart."""
    v = values.select(F.col("norm").alias("src")).distinct()
    n = F.length(F.col("src"))
    deletions = v.filter(n >= 2).select(
        "src", F.explode(F.sequence(F.lit(1), n)).alias("p")
    ).select("src", F.overlay(F.col("src"), F.lit(""), F.col("p"), F.lit(1)).alias("key"))
    swaps = v.filter(n >= 2).select(
        "src", F.explode(F.sequence(F.lit(0), n - 2)).alias("i")
    ).select("src", T.swap(F.col("src"), F.col("i")).alias("key"))
    edits = deletions.unionByName(swaps).filter(F.col("key") != F.col("src")).distinct()
    linked = edits.join(v.select(F.col("src").alias("key")), "key").select(
        F.least("src", "key").alias("a"), F.greatest("src", "key").alias("b")
    )
    return linked.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, family) with family the smallest node of its component.

    Each round spreads the smallest label over every link, then lets every
    node take its label's own label (pointer jumping), which shortens label
    chains geometrically. A label is always a node of the same component and
    never larger than the node, so at the fixed point every component carries
    its smallest node. Each round is two joins and one aggregation, written to
    the checkpoint folder.
    """
    edges = materialize(
        links.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
            links.select(F.col("b").alias("x"), F.col("a").alias("y"))
        )
    )
    labels = edges.groupBy("x").agg(F.min("y").alias("label")).withColumnRenamed("x", "node")
    labels = materialize(labels.select("node", F.least(F.col("label"), F.col("node")).alias("label")))
    while True:
        spread = edges.join(labels.withColumnRenamed("node", "y"), "y").groupBy("x").agg(F.min("label").alias("nl"))
        stepped = labels.join(spread.withColumnRenamed("x", "node"), "node", "left").select(
            "node", "label", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("step")
        )
        parent = stepped.select(F.col("node").alias("step"), F.col("step").alias("parent_step"))
        new = materialize(
            stepped.join(parent, "step", "left").select(
                "node", "label",
                F.least(F.col("step"), F.coalesce(F.col("parent_step"), F.col("step"))).alias("next"),
            )
        )
        labels = new.select("node", F.col("next").alias("label"))
        if new.filter(F.col("next") < F.col("label")).limit(1).count() == 0:
            break
    return labels.select(F.col("node"), F.col("label").alias("family"))


def variant_families(values: DataFrame) -> DataFrame:
    """norm, family and family_size for every value in a family of two or more."""
    comp = connected_components(edit_links(values))
    sizes = comp.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return comp.join(sizes, "family").select(F.col("node").alias("norm"), "family", "family_size")
