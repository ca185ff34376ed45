import hashlib

import pytest

from lexiscreen.llm.manifest import folded_root, proof_digest, prove, row_digest
from pyspark.sql import functions as F


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """Hash runs of (digest, {leaf: path}) until one node is left."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), fanout):
            digests = [d for d, _ in nodes[i : i + fanout]]
            paths = {}
            for j, (_, members) in enumerate(nodes[i : i + fanout]):
                step = "".join(digests[:j]), "".join(digests[j + 1 :])
                paths |= {leaf: [*path, step] for leaf, path in members.items()}
            above.append((sha("".join(digests)), paths))
        nodes = above
    return nodes[0]


def direct_manifest(rows, fanout):
    """{(group, id): (subroot, root, path)} of rows (group, id, digest) with different ids in each group."""
    trees = {}
    for group in sorted({g for g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted((i, d) for g, i, d in rows if g == group)
        trees[group] = climb([(d, {(group, i): []}) for i, d in leaves], fanout)
    root, paths = climb(list(trees.values()), fanout)
    return {leaf: (trees[leaf[0]][0], root, path) for leaf, path in paths.items()}


@pytest.mark.parametrize("sizes, fanout", [({"a": 1}, 8), ({"a": 9}, 8), ({None: 1, "": 3, "a": 70, "é": 8, "z": 2}, 8), ({str(g): g for g in range(1, 12)}, 2)])
def test_paths_equal_a_direct_build(spark, sizes, fanout):
    rows = [(g, i * 7 % 101, sha(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "g string, id long, digest string").repartition(5)
    proved = prove(table, "digest", "g", ["id"], fanout)
    found = {(r.g, r.id): (r.subroot, r.root, [tuple(s) for s in r.path]) for r in proved.collect()}
    assert found == direct_manifest(rows, fanout)
    assert proved.filter(folded_root(F.col("digest"), F.col("path")) == F.col("root")).count() == len(rows)
    assert proved.filter(folded_root(F.sha2("digest", 256), F.col("path")) == F.col("root")).count() == 0


def test_digests_tell_null_from_empty_and_count_bytes(spark):
    row = spark.createDataFrame([(5, None, "", "né")], "a int, b string, c string, d string")
    digest, proof = row.select(row_digest(*[F.col(c) for c in row.columns]), proof_digest(F.array(F.struct(F.lit("x").alias("left"), F.lit("y").alias("right"))))).first()
    assert digest == sha("1:5-0:3:né") and proof == sha("xy")


def test_odd_rows_all_have_valid_proofs(spark, odd_docs, no_docs):
    """Null and repeated ids, repeated rows, and columns named like the new ones."""
    docs = odd_docs.unionByName(odd_docs).withColumn("path", F.lit("old")).withColumn("digest", F.sha2(F.coalesce("text", F.lit("-")), 256))
    proved = prove(docs, "digest", "lang", ["doc_id"])
    assert proved.count() == docs.count()
    assert proved.filter(folded_root(F.col("digest"), F.col("path")) != F.col("root")).count() == 0
    assert prove(no_docs.withColumn("digest", F.lit("x")), "digest", "lang", ["doc_id"]).count() == 0
