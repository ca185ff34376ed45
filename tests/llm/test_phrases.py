import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexiscreen.llm.phrases import Phrases, compare_with_edits, fingerprint_texts, likeness
from lexiscreen.storage import table


def phrase_set(text):
    """Direct reading of the parsing rule, with the phrases themselves."""
    found, phrase = set(), ""
    for char in text:
        phrase += char
        if phrase not in found:
            found.add(phrase)
            phrase = ""
    return found


def test_phrases_and_likeness_follow_the_phrase_sets(spark, sf001):
    texts = [r.text for r in table(spark, sf001, "documents").select("text").limit(60).collect()]
    texts += [t[: len(t) * 3 // 4] for t in texts[:20]]
    sets = [phrase_set(t) for t in texts]
    found = [Phrases().parse(t) for t in texts]
    assert [len(p.seen) for p in found] == [len(s) for s in sets]
    for i in range(60):
        for j in (i + 1, 60 + i % 20):
            exact = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
            assert abs(likeness(found[i].fingerprint(), found[j].fingerprint()) - exact) < 0.2


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_every_document_meets_the_next(spark, sf001, odd_docs, partitions):
    docs = table(spark, sf001, "documents").select("doc_id", "text").filter("doc_id > 20 and doc_id < 80").unionByName(
        odd_docs.select("doc_id", "text").dropDuplicates(["doc_id"]))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = compare_with_edits(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    expected = Counter()
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        prints = [Phrases().parse(t).fingerprint() for t in (text, edited, after)]
        expected[doc_id, len(text), hashlib.sha256(edited.encode()).digest(), *prints[:2], likeness(*prints[:2]), likeness(prints[0], prints[2])] += 1
    assert Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got) == expected


def test_equal_texts_and_empty_tables(odd_docs, no_docs):
    prints = fingerprint_texts(odd_docs).groupBy(F.hex("fingerprint")).count().count()
    assert prints == odd_docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert compare_with_edits(no_docs).count() == 0
    one = compare_with_edits(odd_docs.filter("doc_id = 5")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
