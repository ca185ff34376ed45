"""Token-id files: every document compressed by itself against one shared dictionary.

Short arrays of ids hardly compress alone, so a Zstandard dictionary is trained
on serialized id arrays of a bounded sample and kept beside the files under its
hash. A file is the documents' frames one after the other, then an index, then
a footer that says where the index begins and which dictionary the frames need.
One document is read by its index entry alone. Files hold consecutive ranges of
``doc_id``; a table of files, written last, names those that belong to the set,
so what a lost or repeated task wrote is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscreen.llm.tokens import encoder

#: Documents whose ids train the dictionary, ids taken from each at most, and the dictionary's bytes.
SAMPLE_DOCS, SAMPLE_IDS, DICTIONARY_BYTES = 1000, 4096, 64 * 1024

FOOTER = "<QQ16s4s"
MAGIC = b"IDZ1"
INDEX = np.dtype([("doc_id", "<i8"), ("null", "?"), ("end", "<u8"), ("n_tokens", "<u4")])
FILES = "first long, path string, docs long, tokens long"


def open_fs(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return FileSystem.from_uri(path)


def pack_ids(ids: bytes) -> bytes:
    """Ids from 4 bytes each to the planes of their low, middle and high bytes, which compress better."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def unpack_ids(planes: bytes) -> bytes:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes()


def train_dictionary(docs: DataFrame, tokenizer: str, rows: int) -> bytes:
    """A dictionary from the ids of at most SAMPLE_DOCS documents; empty if there are too few to train on."""

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [pack_ids(x[: 4 * SAMPLE_IDS]) for x in encoder(tokenizer).encode(b.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])
        encoder(tokenizer).rest()

    part = docs.select("text").sample(min(1.0, 1.2 * SAMPLE_DOCS / max(rows, 1)), seed=7)
    sample = [r[0] for r in part.mapInArrow(serialized, "ids binary").limit(SAMPLE_DOCS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(x) for x in sample if x]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of every text, ``end_id`` after each, in ascending ``doc_id`` order; returns the table of files.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null ids
    come first, rows that share an id follow each other in the order of their
    texts' hashes, a null text is empty, and an empty table makes no file.
    """
    spark, end = docs.sparkSession, end_id.to_bytes(4, "little")
    dictionary = train_dictionary(docs, tokenizer, docs.count())
    name = hashlib.sha256(dictionary).digest()[:16]
    fs, root = open_fs(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/{name.hex()}.dictionary") as out:
        out.write(dictionary)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = open_fs(folder)
        path, out, index, where, tokens, first = f"{uuid.uuid4().hex}.ids", None, [], 0, 0, None
        frames = _compressor(dictionary)
        for b in batches:
            for doc_id, part, ids in zip(b.column(0).to_pylist(), b.column(2).to_pylist(), encoder(tokenizer).encode(t.as_py() for t in b.column(1))):
                if out is None:
                    out, first = store.open_output_stream(f"{at}/{path}"), part
                frame = frames.compress(pack_ids(ids + end))
                out.write(frame)
                where += len(frame)
                tokens += len(ids) // 4 + 1
                index.append((doc_id or 0, doc_id is None, where, len(ids) // 4 + 1))
        encoder(tokenizer).rest()
        if out is not None:
            out.write(np.array(index, INDEX).tobytes())
            out.write(struct.pack(FOOTER, where, len(index), name, MAGIC))
            out.close()
            row = {"first": [first], "path": [path], "docs": [len(index)], "tokens": [tokens]}
            yield pa.RecordBatch.from_pydict(row)

    tie = F.xxhash64("text")
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", tie.alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text", F.spark_partition_id().cast("long").alias("part"))
    )
    ordered.mapInArrow(written, FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True, write_dict_id=False)


class IdFile:
    """One file of the set, open for reading."""

    def __init__(self, folder: str, path: str):
        fs, root = open_fs(folder)
        self.file = fs.open_input_file(f"{root}/{path}")
        size, foot = self.file.size(), struct.calcsize(FOOTER)
        where, docs, name, magic = struct.unpack(FOOTER, self.file.read_at(foot, size - foot))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        self.index = np.frombuffer(self.file.read_at(docs * INDEX.itemsize, where), INDEX)
        with fs.open_input_stream(f"{root}/{name.hex()}.dictionary") as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).digest()[:16] != name:
            raise ValueError(f"the dictionary of {path} has changed")
        self.frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, position: int) -> bytes:
        """The ids of the document at ``position``, as little-endian unsigned 32-bit integers."""
        start = int(self.index["end"][position - 1]) if position else 0
        return unpack_ids(self.frames.decompress(self.file.read_at(int(self.index["end"][position]) - start, start)))


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and ids of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it in the set.
    """
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select("path", before.alias("start")).repartition(spark.sparkContext.defaultParallelism * 3, "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                file = IdFile(folder, path)
                for a in range(0, len(file.index), 500):
                    index = file.index[a : a + 500]
                    ids = [file.ids(a + i) for i in range(len(index))]
                    ends = start + np.cumsum(index["n_tokens"], dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(index["doc_id"], mask=index["null"]),
                            pa.array(ends - index["n_tokens"]),
                            pa.array(index["n_tokens"].astype(np.int64)),
                            pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                            pa.array(ids, pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                    )
                    start = int(ends[-1])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
