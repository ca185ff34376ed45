import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexiscreen.llm.bpe import MergeTable, SpeculativeEncoder, decode_ids, encode_texts
from lexiscreen.llm.packing import difference, fill, pack
from lexiscreen.llm.token_files import IdFile, read_ids, write_ids
from lexiscreen.llm.tokens import TextEncoder
from lexiscreen.storage import new_folder, table

from odd_texts import TEXTS


@pytest.fixture(scope="module")
def library(tokenizer):
    own = Tokenizer.from_file(tokenizer)
    return lambda text: np.array(own.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def documents(spark, sf001, odd_docs):
    return table(spark, sf001, "documents").select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))


def test_words_split_as_in_the_library(tokenizer):
    """Texts made up at random of what decides where a word begins."""
    pieces = ["'", " ", "  ", "\n", "s", "t", "re", "ve", "ll", "é", "×", "²", "9", "-", "\xa0", "\x85", "\x1c", "\x00", "中"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 25))) for _ in range(5000)]
    encoder = TextEncoder(tokenizer, memory=50)
    assert list(encoder.encode(texts)) == encoder.library(texts)


@pytest.mark.parametrize("kind", [TextEncoder, SpeculativeEncoder])
def test_encoders_equal_the_library(kind, tokenizer, library):
    texts = TEXTS + [f"a{chr(c)}b {chr(c)}1 " for c in range(1, 0x260)]
    assert list(kind(tokenizer).encode(texts)) == [library(t) for t in texts]


def test_pairs_that_verify_are_what_merging_gives(tokenizer):
    merges = MergeTable(tokenizer)
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 3000, 4000), rng.integers(0, 3000, 4000)
    expected = [merges.merge(merges.bytes[x] + merges.bytes[y]) == [x, y] for x, y in zip(a, b)]
    assert merges.compatible(a, b).tolist() == expected
    assert 100 < sum(expected) < 3900


def test_round_trip(documents, tokenizer, library):
    rows = decode_ids(encode_texts(documents, tokenizer), tokenizer).collect()
    texts = [(r.doc_id, r.text or "") for r in documents.collect()]
    assert sorted((str(r.doc_id), r.text, bytes(r.ids)) for r in rows) == sorted((str(i), t, library(t)) for i, t in texts)


def test_differencing_levels_windows():
    sums = sorted(sum([9, 8, 7, 6, 5, 4, 3, 2, 1, 1][i] for i in w) for w in difference([9, 8, 7, 6, 5, 4, 3, 2, 1, 1], 3))
    assert sums[-1] - sums[0] <= 2 and sum(sums) == 46
    assert difference([], 3) == []
    assert len(fill([6, 6, 6], 10)) == 3  # two windows would hold 18 by size, but no two pieces fit together


@pytest.mark.parametrize("capacity", [1, 16, 1024])
def test_packing_keeps_every_token_once(documents, tokenizer, library, capacity):
    rows = pack(documents.filter("doc_id < 12 or doc_id is null"), tokenizer, capacity, end_id=0).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length > 0 and zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_window[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for places in by_window.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    texts = defaultdict(list)
    for r in documents.filter("doc_id < 12 or doc_id is null").collect():
        texts[r.doc_id].append(library(r.text) + bytes(4))
    for doc_id, expected in texts.items():
        got = sorted((r.start, bytes(r.ids)) for r in by_doc[doc_id])
        assert sum(len(x) for _, x in got) == sum(map(len, expected))
        if len(expected) == 1:
            assert b"".join(x for _, x in got) == expected[0]


def test_packing_pads_little(documents, tokenizer):
    rows = pack(documents.coalesce(1), tokenizer, 1024).collect()
    windows = {r.sequence_id for r in rows}
    assert sum(r.length for r in rows) > 0.95 * 1024 * len(windows)


def test_files_give_back_every_document_in_order(spark, documents, tokenizer, library):
    folder = new_folder(spark, "token-ids")
    write_ids(documents, folder, tokenizer, end_id=2)
    rows = sorted(read_ids(spark, folder).collect(), key=lambda r: r.start)
    expected = sorted((-1 if r.doc_id is None else r.doc_id, library(r.text) + b"\2\0\0\0") for r in documents.collect())
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in rows) == expected
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        at += r.n_tokens
    file = spark.read.parquet(f"{folder}/files").first()
    assert IdFile(folder, file.path).ids(0) in {x for _, x in expected}


def test_empty_tables(spark, no_docs, tokenizer):
    folder = new_folder(spark, "token-ids")
    write_ids(no_docs, folder, tokenizer, end_id=2)
    assert read_ids(spark, folder).count() == 0
    assert pack(no_docs, tokenizer).count() == 0
    assert decode_ids(encode_texts(no_docs, tokenizer), tokenizer).count() == 0
