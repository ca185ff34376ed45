import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexiscreen.llm.near_copies import drop_near_copies
from lexiscreen.llm.repeats import remove_repeats
from lexiscreen.storage import table

#: Passages made up for the test: shared in part, overlapping, repeated within one text, periodic, with odd spacing.
PASSAGE = " ".join(f"w{i}" for i in range(60))
MORE = [
    "before " + PASSAGE + " after", "other " + PASSAGE[:180] + "\n\n tail\tof text ", PASSAGE[60:] + " end", "x " + PASSAGE + " y " + PASSAGE,
    "go " * 80, "one two three " * 30 + "stop", "go " * 36, PASSAGE, PASSAGE,
]


def kept_words(texts, size):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    places = defaultdict(list)
    for d, words in enumerate(split):
        for i in range(len(words) - size + 1):
            places[tuple(words[i : i + size])].append((d, i))
    gone = {(d, i + k) for at in places.values() if len(at) > 1 for d, i in at for k in range(size)}
    return [(len(words), [w for i, w in enumerate(words) if (d, i) not in gone]) for d, words in enumerate(split)]


@pytest.mark.parametrize("size", [3, 35, 50])
def test_equals_a_direct_search(spark, sf001, odd_docs, size):
    docs = table(spark, sf001, "documents").unionByName(odd_docs.select("doc_id", "text", "lang", "source", F.lit(1).alias("n_chars")))
    docs = docs.unionByName(spark.createDataFrame([(1000 + i, t, "en", "s", 1) for i, t in enumerate(MORE)], docs.schema))
    rows = docs.select("doc_id", "text").collect()
    expected = Counter((r.doc_id, n, " ".join(kept)) for r, (n, kept) in zip(rows, kept_words([r.text for r in rows], size)))
    found = remove_repeats(docs, size)
    assert set(docs.columns) < set(found.columns)
    got = found.select("doc_id", "cut", "text").collect()
    assert Counter((r.doc_id, r.cut.n_words, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in got) == expected
    assert all(r.cut.n_removed == r.cut.n_words - len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in got)


def test_untouched_texts_keep_their_spacing(odd_docs, no_docs):
    texts = Counter(r.text for r in odd_docs.filter("doc_id in (6, 7, 11, 12)").collect())
    assert Counter(r.text for r in remove_repeats(odd_docs.filter("doc_id in (6, 7, 11, 12)")).collect()) == texts
    assert remove_repeats(no_docs).count() == 0


def test_columns_with_the_names_of_helpers_stay(spark):
    """Made-up documents: two with the same passage, under columns named like those the operators use."""
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, "a", "b"), (2, passage, "c", "d")], "doc_id long, text string, repeats string, __id string")
    cleaned = remove_repeats(docs, min_words=35).collect()
    assert {(r.doc_id, r.repeats, r["__id"], r.text) for r in cleaned} == {(1, "a", "b", ""), (2, "c", "d", "")}
    assert [tuple(r) for r in drop_near_copies(docs).collect()] == [(1, passage, "a", "b")]
