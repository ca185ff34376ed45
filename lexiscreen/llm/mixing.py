"""Mix sources to target weights: how much of each source the mix takes, and which shard each piece goes to.

1. Every source gets a target size. Sources share the mix by weight, but none
   gives more than a few passes over itself; what it can't give goes to the others.
2. A source's documents stand in random order, in a line that starts again
   where it ends. The mix takes the line's beginning up to the target, so all
   documents are taken equally often, or once more if they come early. The one
   document where the target ends is cut there.
3. That stretch is cut into blocks. A tree deals the blocks to the shards: each
   node holds how many blocks of every source belong to its shards and splits
   them at random between two children, as drawing from an urn without putting
   back does. So every shard gets its exact number of blocks, and the sources
   mix in each as they do in the whole.

Random choices are hashes of a seed and the document, so reruns agree. All
steps are DataFrame functions, and no step needs a source, or a shard, in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscreen.operators.detect import sized_broadcast
from lexiscreen.storage import store

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks dealt to each shard, about. More blocks make the shards more alike.
BLOCKS_PER_SHARD = 64
#: Documents of a source that are put in order together, about.
BUCKET_ROWS = 10_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """``sources`` (source, size) with ``rank`` and ``target``.

    Sources in order, null last, weigh ``weights`` in turn. They divide
    ``share`` times the sum of all sizes by weight, each up to ``passes`` times
    its size. A common level of words for each unit of weight does that: the
    highest that is left over once the sources below it have given all they can.
    """
    whole, in_order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("rank", F.lit(len(weights))) + 1)
    limit = F.col("size") * F.lit(float(passes))
    ranked = sources.withColumn("rank", F.row_number().over(in_order) - 1).withColumns({"weight": weight, "limit": limit})
    first_full = Window.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    spent, gone = (F.coalesce(F.sum(c).over(first_full), F.lit(0.0)) for c in ("limit", "weight"))
    level = (F.sum("size").over(whole) * F.lit(float(share)) - spent) / (F.sum("weight").over(whole) - gone)
    levelled = ranked.withColumn("level", level).withColumn("level", F.max("level").over(whole))
    return levelled.select("source", "size", "rank", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split every source's blocks (``rank``, ``blocks``) among shards: rank, shard, blocks.

    A node is a range of shards with the blocks they share. Its blocks are
    drawn in random order; the first ones, in proportion to the shards of the
    left half, go left. The table of blocks is small at any size of the corpus.
    """
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("last"), "rank", "blocks")
    middle = F.ceil((F.col("first") + F.col("last")) / 2).cast("int")
    node = Window.partitionBy("first", "last")
    for _ in range((shards - 1).bit_length()):
        urn = nodes.filter("blocks > 0").select("first", "last", "rank", F.explode(F.sequence(F.lit(1), "blocks")).alias("block"))
        draw = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), "first", "last", "rank", "block"), "rank", "block"))
        goes_left = F.floor(F.count(F.lit(1)).over(node) * (middle - F.col("first")) / (F.col("last") - F.col("first")))
        drawn = urn.withColumn("left", draw <= goes_left)
        nodes = drawn.groupBy(
            F.when(F.col("left"), F.col("first")).otherwise(middle).alias("first"),
            F.when(F.col("left"), middle).otherwise(F.col("last")).alias("last"), "rank",
        ).agg(F.count(F.lit(1)).cast("int").alias("blocks"))
    return nodes.select("rank", F.col("first").alias("shard"), "blocks")


def _running_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``before``: the words of their source that stand before them in its random order.

    Documents are ordered within buckets of bounded size, and each bucket
    starts where the one before it ends.
    """
    key = ["rank", "bucket"]
    before = Window.partitionBy(*key).orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    buckets = docs.groupBy(*key).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(*key, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    placed = docs.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return placed.join(starts, key).withColumn("before", F.col("before") + F.col("start")).drop("start")


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float, passes: int, shards: int, seed: int = 0, keep: Sequence[str] = (),
) -> DataFrame:
    """doc_id, size, source_size, target and ``draws`` of every document, and the columns in ``keep``.

    ``draws`` lists what the mix takes of the document: ``shard`` and
    ``words``, once for each pass that reaches it. A null text has no words. A
    document without words is never drawn; null sources are one source. Rows
    that share a ``doc_id``, null included, are documents of their own.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.crc32("text").alias("crc"), *[F.col(c).alias(f"kept_{c}") for c in keep])
    sized = sized if keep else store(sized)
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    sources = source_targets(totals.select("source", "size"), weights, share, passes)
    words = F.col("target") / F.greatest(F.sum("target").over(Window.partitionBy()), F.lit(1.0))
    blocks = F.when(F.col("target") >= 0.5, F.greatest(F.round(words * (shards * BLOCKS_PER_SHARD)), F.lit(1))).otherwise(0)
    sources = store(sources.join(totals.select("source", "rows"), sources["source"].eqNullSafe(totals["source"])).select(sources["*"], "rows").withColumn("blocks", blocks.cast("int")))

    dealt = deal_blocks(sources.select("rank", "blocks"), shards, seed)
    # Which shard each of a source's blocks goes to, in random order.
    block = dealt.select("rank", "shard", F.explode(F.sequence(F.lit(1), "blocks")).alias("i"))
    block = block.groupBy("rank").agg(F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "rank", "shard", "i").alias("draw"), "shard"))).alias("b"))
    plan = sources.join(block.select("rank", F.col("b.shard").alias("shards")), "rank", "left")
    plan = sized_broadcast(store(plan.withColumnsRenamed({"source": "name", "size": "source_size"})))

    draw = F.xxhash64(F.lit(seed), "doc_id", "crc")
    placed = sized.join(plan.select("name", "rank", "rows"), F.col("source").eqNullSafe(F.col("name"))).withColumn("draw", draw)
    placed = placed.withColumn("bucket", F.pmod("draw", F.ceil(F.col("rows") / BUCKET_ROWS))).drop("name", "rows")
    placed = _running_size(placed).join(plan.select("rank", "source_size", "target", "blocks", "shards"), "rank")

    goal = F.round("target").cast("long")

    def drawn(turn: Column) -> Column:
        at = turn * F.col("source_size") + F.col("before")
        words = F.greatest(F.least(goal - at, F.col("size")), F.lit(0)).cast("long")
        number = F.floor(at * F.col("blocks") / goal).cast("int")
        return F.when(words > 0, F.struct(F.get("shards", number).alias("shard"), words.alias("words")))

    draws = F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), drawn))
    return placed.select("doc_id", "size", "source_size", "target", draws.alias("draws"), *[F.col(f"kept_{c}").alias(c) for c in keep])


def write_mix(docs: DataFrame, folder: str, weights: Sequence[float], share: float, passes: int, shards: int, seed: int = 0) -> None:
    """Write the mixed texts as Parquet, one sub-folder for each shard, its documents in random order.

    A text that is taken in part keeps its first words, with single spaces.
    """
    mixed = mix_sources(docs, weights, share, passes, shards, seed, keep=["text", "source"])
    pieces = mixed.select("doc_id", "source", "size", "text", F.posexplode("draws").alias("turn", "piece")).select("*", "piece.*")
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("words").cast("int")), " ")
    pieces = pieces.withColumn("text", F.when(F.col("words") < F.col("size"), start).otherwise(F.col("text")))
    shuffled = pieces.repartition("shard", F.pmod(F.xxhash64("doc_id", "turn"), F.lit(16)))
    shuffled = shuffled.sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 1), "doc_id", "turn"))
    shuffled.select("doc_id", "source", "text", "words", "shard").write.partitionBy("shard").parquet(folder)
