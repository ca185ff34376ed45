import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexiscreen.llm.mixing import deal_blocks, mix_sources, source_targets, write_mix


def direct_targets(sizes, weights, share, passes):
    """Share by weight, fix the sources that would give too much at their limit, and share the rest anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    while len(targets) < len(order):
        unit = left / sum(w for s, w in weight.items() if s not in targets)
        full = {s: passes * sizes[s] for s in order if s not in targets and unit * weight[s] > passes * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in order if s not in targets}
        targets |= full
        left -= sum(full.values())
    return targets


@pytest.mark.parametrize("sizes", [{"a": 10}, {"a": 5, "b": 100, "c": 1, None: 0}, {str(i): i * i for i in range(30)}, {"a": 0, "b": 0}])
def test_targets_equal_sharing_in_turns(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_targets(table, [3, 1, 2], 1.5, 2).collect()}
    assert found == pytest.approx(direct_targets(sizes, [3, 1, 2], 1.5, 2))


def test_shards_get_equal_numbers_of_blocks_and_all_of_them(spark):
    quotas = {0: 700, 1: 1, 2: 299, 3: 0}
    table = spark.createDataFrame(list(quotas.items()), "rank int, blocks int")
    dealt = deal_blocks(table, 7, seed=1).collect()
    per_rank, per_shard = Counter(), Counter()
    for r in dealt:
        per_rank[r.rank] += r.blocks
        per_shard[r.shard] += r.blocks
    assert per_rank == Counter({k: v for k, v in quotas.items() if v})
    assert set(per_shard) == set(range(7)) and max(per_shard.values()) - min(per_shard.values()) <= 2
    assert len({r.blocks for r in dealt if r.rank == 0}) > 1  # drawn, not divided


def made_up_docs(spark):
    """A source with most of the words, a small one, one without words, and documents of very different lengths."""
    rows = [(i, "hot" if i % 3 else f"s{i % 4}", "w " * (i * i % 50)) for i in range(300)] + [(900, "hot", "long " * 4000), (901, None, None), (902, "mute", " ")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_sources_meet_their_targets_and_reruns_agree(spark):
    docs = made_up_docs(spark)
    mixed = mix_sources(docs, [3, 1, 2], 1.5, 2, shards=5)
    rows = mixed.join(docs, "doc_id").collect()
    taken, target = Counter(), {}
    for r in rows:
        words = sum(d.words for d in r.draws)
        assert r.size == len(re.findall(r"\S+", r.text or "")) and words <= 2 * r.size and len(r.draws) <= 2
        assert all(0 <= d.shard < 5 for d in r.draws)
        taken[r.source] += words
        target[r.source] = r.target
    assert len(rows) == 303 and all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mix_sources(docs.repartition(7), [3, 1, 2], 1.5, 2, shards=5)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))


def test_written_shards_hold_what_the_mix_takes(spark, scratch):
    docs = made_up_docs(spark)
    write_mix(docs, os.path.join(scratch, "mix"), [1], 1.25, 2, shards=3)
    written = spark.read.parquet(os.path.join(scratch, "mix"))
    expected = mix_sources(docs, [1], 1.25, 2, shards=3).select(F.inline("draws")).groupBy("shard").agg(F.sum("words")).collect()
    held = written.select("shard", F.regexp_count("text", F.lit(r"\S+")).alias("n")).groupBy("shard").agg(F.sum("n")).collect()
    assert sorted(map(tuple, expected)) == sorted(map(tuple, held))


def test_odd_tables(spark, odd_docs, no_docs):
    clashing = odd_docs.withColumns({c: F.lit("old") for c in ("rank", "size", "target", "draws", "blocks")})
    assert mix_sources(clashing.unionByName(clashing), [3, 1, 2], 1.5, 2, shards=4).count() == 2 * odd_docs.count()
    assert mix_sources(no_docs, [3, 1, 2], 1.5, 2, shards=4).count() == 0
