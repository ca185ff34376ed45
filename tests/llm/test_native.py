import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexiscreen.llm.quality import keep_good, quality_report
from lexiscreen.llm.sharding import rendezvous_shard, shard_documents, write_shards
from lexiscreen.storage import new_folder, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, sf001, odd_docs):
    return table(spark, sf001, "documents").select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))


def test_slots_have_no_gaps_and_growth_moves_rows_to_the_new_shard_only(documents):
    rows = shard_documents(documents, 5).collect()
    expected = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in documents.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(5)) and all(len(s) == 1 for s in shards.values())


def test_shards_follow_their_weights(spark):
    shard = rendezvous_shard([F.col("id")], [1.0, 0.0, 3.0])
    found = dict(spark.range(20000).groupBy(shard.alias("s")).count().collect())
    assert set(found) == {0, 2} and math.isclose(found[2] / 20000, 0.75, abs_tol=0.02)


def test_written_shards_hold_every_row(spark, odd_docs):
    folder = new_folder(spark, "shards")
    write_shards(odd_docs, folder, ["doc_id"], [1.0, 1.0])
    assert spark.read.parquet(folder).count() == odd_docs.count()


def repeated_words(words):
    found = defaultdict(list)
    for i in range(len(words) - 7):
        found[tuple(words[i : i + 8])].append(i)
    return len({i + k for at in found.values() if len(at) > 1 for i in at for k in range(8)})


def test_counts_equal_a_direct_reading(spark, documents):
    more = [(900, "a b c d e f g h i a b c d e f g h i a"), (901, "x " * 30), (902, "one two\n\n \none two\none two\n"), (903, "a b c d e f g h")]
    documents = documents.unionByName(spark.createDataFrame(more, documents.schema))
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in quality_report(documents).collect())
    expected = Counter()
    for doc_id, text in documents.collect():
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        repeats = repeated_words(words)
        failed = len(words) < 20 or 100 * repeats > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeats, failed] += 1
    assert got == expected


def test_good_texts_stay_and_poor_ones_go(spark, sf01):
    labelled = table(spark, sf01, "documents").join(table(spark, sf01, "labels"), "doc_id")
    kept = {r.doc_id for r in keep_good(labelled).select("doc_id").collect()}
    rows = labelled.select("doc_id", "quality", F.size(F.split("text", " ")).alias("n")).filter("n >= 25").collect()
    share = lambda quality: sum(r.doc_id in kept for r in rows if r.quality == quality) / sum(r.quality == quality for r in rows)
    assert share(1) > 0.98 and share(0) < 0.2


def test_words_said_again_and_again_are_rejected(spark):
    # Made up for the test: the first text says each word five times, the second once.
    texts = [(1, " ".join(f"word{i // 5}" for i in range(200))), (2, " ".join(f"word{i}" for i in range(200)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: (r.n_repeat_words, r.base_failed, r.rejected_by) for r in quality_report(docs).collect()}
    assert rows == {1: (0, False, "doubled_words"), 2: (0, False, None)}
    assert [r.doc_id for r in keep_good(docs).collect()] == [2]


def test_report_and_filter_agree(documents):
    report = {(r.doc_id, r.kept) for r in quality_report(documents.filter("doc_id < 100")).collect()}
    kept = {r.doc_id for r in keep_good(documents.filter("doc_id < 100")).collect()}
    assert kept == {i for i, k in report if k}


def test_empty_tables(no_docs):
    assert shard_documents(no_docs, 3).count() == 0
    assert quality_report(no_docs).count() == 0
    assert keep_good(no_docs).columns == no_docs.columns
