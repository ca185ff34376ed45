"""A Merkle manifest: one root digest for a whole table, and for every row a proof that it belongs to it.

Rows are leaves. Each group of rows, such as a language, has a tree of its own:
runs of neighbouring nodes are hashed together until one node is left. The
groups' trees hang below a common tree in the same way.

A row's proof is its path to the root: at every level the digests of its run to
the left and to the right of it. Paths are built by pointer jumping. At first
each run of leaves knows the one step to its parent. In every round all runs
join the path of the node they have reached so far, which doubles the distance,
so a tree of twelve levels takes four rounds. Leaves of a run differ only in
their first step; they add it at the end, which keeps paths to one per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscreen.operators.detect import sized_broadcast
from lexiscreen.storage import store

FANOUT = 8
#: The columns that a proof adds to a row.
PROOF = ["path", "subroot", "root"]


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of these values: each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined_digest(digests: Column) -> Column:
    """SHA-256 of digests one after the other, as hex text."""
    return F.sha2(F.array_join(digests, ""), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests that a path holds, from the leaf's run up to the root."""
    return joined_digest(F.transform(path, lambda step: F.concat(step["left"], step["right"])))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path give: the true one only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def number_in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place in their group from 0, and ``size``, the group's number of rows.

    Rows are dealt by range, so even one group that holds most of the table is
    sorted by many tasks. Each task's rows follow those of the tasks before it.
    """
    by_range = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = store(by_range.withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of these ids number the tasks, the lower 33 the rows of a task.
    placed = placed.withColumn("task", F.shiftright("place", 33))
    all_tasks = Window.partitionBy(group)
    earlier = all_tasks.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("task", group).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tasks = tasks.select(
        "task", group, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(all_tasks).alias("size"),
    )
    numbered = placed.join(sized_broadcast(store(tasks)), ["task", group])
    return numbered.withColumn("pos", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def _runs(nodes: DataFrame, member: Column, digest: str, level: int, fanout: int) -> DataFrame:
    """The parents of ``nodes``: id, tree, pos, size, digest, and their members in order; a lone node stays as it is."""
    run = nodes.groupBy(
        "tree", F.floor(F.col("pos") / fanout).alias("pos"), F.ceil(F.col("size") / fanout).alias("size"),
        (F.col("size") == 1).alias("lone"),
    ).agg(F.array_sort(F.collect_list(F.struct("pos", member.alias("node")))).alias("members"))
    digests = F.transform("members", lambda m: m["node"][digest])
    return run.select(
        F.concat_ws(" ", F.lit(level), "pos", "tree").alias("id"), "tree", "pos", "size", "lone",
        F.when(F.col("lone"), digests[0]).otherwise(joined_digest(digests)).alias("digest"), "members",
    )


def _step(members: Column, digest: str, i: Column) -> Column:
    """The digests to the left and to the right of member ``i`` (from 0) of a run."""
    digests = F.transform(members, lambda m: m["node"][digest])
    left = F.array_join(F.slice(digests, F.lit(1), i), "")
    right = F.array_join(F.slice(digests, i + 2, F.size(digests)), "")
    return F.struct(left.alias("left"), right.alias("right"))


def _climb(nodes: DataFrame, largest: int, level: int, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """All levels above ``nodes`` (id, tree, pos, size, digest): the links from child to parent, and the trees' top nodes."""
    links, tops = [], [nodes.filter("size = 1")]
    while largest > 1:
        level, largest = level + 1, -(-largest // fanout)
        runs = store(_runs(nodes.filter("size > 1"), F.struct("id", "digest"), "digest", level, fanout))
        children = runs.select(F.col("id").alias("up"), "members", F.posexplode("members").alias("i", "child"))
        links.append(
            children.select(
                F.col("child.node.id").alias("id"), "up", F.lit(level).alias("parent_level"),
                F.array(_step(F.col("members"), "digest", F.col("i"))).alias("path"),
            )
        )
        nodes = runs.select("id", "tree", "pos", "size", "digest")
        tops.append(nodes.filter("size = 1"))
    return links, tops


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for t in tables[1:]:
        whole = whole.unionByName(t)
    return whole


def _paths_to_root(links: list[DataFrame]) -> DataFrame:
    """id and path of every node that has a parent, by pointer jumping."""
    paths = store(_union(links))
    distance = 1
    while distance < len(links):
        # A node reached from ``distance`` steps below has its parent above the level after that. High nodes are few
        # and reached by many, so they are broadcast when measured small; larger tables have few visitors for each node.
        reached = store(paths.filter(F.col("parent_level") > distance + 1))
        reached = reached.select(F.col("id").alias("up"), F.struct("up", "path").alias("next"))
        joined = paths.join(sized_broadcast(reached), "up", "left")
        paths = store(
            joined.select(
                "id", F.col("next.up").alias("up"), "parent_level",
                F.when(F.col("next").isNull(), F.col("path")).otherwise(F.concat("path", "next.path")).alias("path"),
            )
        )
        distance *= 2
    return paths.select("id", "path")


def prove(rows: DataFrame, digest: str, group: str, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """Every row with its ``path`` to the root, its group's ``subroot`` and the ``root``.

    ``digest`` names the column with the row's own digest. Leaves of a group
    stand in the order of the ``order`` columns, nulls first, and rows that are
    equal in these by digest. Groups follow the bytes of their text, null
    first. A table without rows gives none. Columns named like the three new
    ones are replaced; all others stay.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    keys = [F.col(c).alias(f"key{i}") for i, c in enumerate([*order, digest])]
    leaves = rows.select(tree.alias("tree"), *keys, F.struct(*[F.col(c) for c in rows.columns]).alias("row"))
    leaves = number_in_order(leaves, "tree", [f"key{i}" for i in range(len(keys))])
    runs = store(_runs(leaves, F.col("row"), digest, 1, fanout))
    largest = runs.agg(F.max("size")).first()[0] or 0

    nodes = runs.select("id", "tree", "pos", "size", "digest")
    links, tops = _climb(nodes, largest, 1, fanout)
    subroots = store(_union(tops))
    common = number_in_order(subroots.select("id", "digest", F.lit("^").alias("tree"), F.col("tree").alias("name")), "tree", ["name"])
    groups = common.agg(F.max("size")).first()[0] or 0
    upper, root = _climb(common.select("id", "tree", "pos", "size", "digest"), groups, 1 + len(links), fanout)
    top = _union(root).first()

    proved = runs.withColumn("rest", F.lit(None).cast("array<struct<left:string,right:string>>"))
    if links or upper:
        proved = runs.join(_paths_to_root(links + upper).withColumnRenamed("path", "rest"), "id", "left")
    proved = proved.join(sized_broadcast(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
    none = F.array().cast("array<struct<left:string,right:string>>")
    leaf = proved.select("subroot", "rest", "lone", "members", F.posexplode("members").alias("i", "leaf"))
    own = F.when(F.col("lone"), none).otherwise(F.array(_step(F.col("members"), digest, F.col("i"))))
    return leaf.select(
        *[F.col("leaf.node")[c].alias(c) for c in rows.columns if c not in PROOF],
        F.concat(own, F.coalesce("rest", none)).alias("path"), "subroot",
        F.lit(top.digest if top else None).cast("string").alias("root"),
    )
