import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lexiscreen.llm.near_copies import close_pairs, drop_near_copies, near_copy_groups, signed
from lexiscreen.storage import table


@pytest.fixture(scope="module")
def documents(spark, sf001, odd_docs):
    return table(spark, sf001, "documents").select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))


def direct_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_direct_search(documents):
    rows = [(r.doc_id, direct_fingerprint(r.text)) for r in documents.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            lowest[g] = min(lowest.get(g, doc_id), doc_id)
    expected = Counter((i, signed(f), lowest.get(g)) for (i, f), g in zip(rows, group))
    assert Counter((r.doc_id, r.fp, r.component_id) for r in near_copy_groups(documents).collect()) == expected
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_every_close_pair_is_found(spark, distance):
    rng = np.random.default_rng(distance)
    values = {int(x) for x in rng.integers(0, 1 << 63, 40)}
    for x in list(values):
        for flips in range(1, 10):
            for bit in rng.choice(64, flips, replace=False):
                x ^= 1 << int(bit)
            values.add(x)
    values = sorted(signed(v) for v in values)
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    nodes = spark.createDataFrame([(v,) for v in values], "fp long")
    assert {(r.a, r.b) for r in close_pairs(nodes, distance).collect()} == expected and expected


def test_empty_table(no_docs):
    assert near_copy_groups(no_docs).count() == 0
    assert drop_near_copies(no_docs).columns == no_docs.columns
