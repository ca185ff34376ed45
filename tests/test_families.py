
from lexiscreen.operators import families as FAM


def _direct(values):
    """Union-find over every pair of values one deletion or one neighbour swap apart."""
    vals = sorted(set(values))
    index = set(vals)
    parent = {v: v for v in vals}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vals:
        edits = {v[:i] + v[i + 1:] for i in range(len(v))}
        edits |= {v[:i] + v[i + 1] + v[i] + v[i + 2:] for i in range(len(v) - 1)}
        for e in edits:
            if e != v and e in index:
                a, b = find(v), find(e)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for v in vals:
        groups.setdefault(find(v), []).append(v)
    out = []
    for members in groups.values():
        if len(members) > 1:
            fam = min(members)
            out += [(m, fam, len(members)) for m in members]
    return sorted(out)


def test_small_chain(spark):
    # Made-up spellings: a chain of single edits, a swap and an unrelated value.
    vals = ["abc", "ab", "a", "bac", "xyz", "abcd"]
    df = spark.createDataFrame([(v,) for v in vals], "norm string")
    got = sorted(tuple(r) for r in FAM.variant_families(df).collect())
    assert got == _direct(vals)


def test_families_match_direct_reading(spark, sf01):
    from lexiscreen.plans import queries as Q

    values = [r.norm for r in Q.prepare_fields(spark, sf01).select("norm").distinct().collect()]
    got = sorted(tuple(r) for r in Q.variant_families(spark, sf01).collect())
    assert got == _direct(values)


def test_long_chain(spark):
    # Made-up spellings: every prefix of one word, a chain of single deletions, plus a separate pair.
    word = "abcdefghijklmnopqrstuvwxyzabcd"
    vals = [word[:i] for i in range(1, len(word) + 1)] + ["zzq", "zq"]
    df = spark.createDataFrame([(v,) for v in vals], "norm string")
    got = sorted(tuple(r) for r in FAM.variant_families(df).collect())
    assert got == _direct(vals)
