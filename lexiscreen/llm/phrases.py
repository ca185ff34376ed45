"""Document fingerprints from Lempel-Ziv phrases, compared like two texts compressed together.

Compressing a text by Lempel and Ziv's method of 1978 cuts it into phrases, each
the longest one seen before and one character more. Texts that share passages
share phrases, so the likeness of two phrase sets says how well one text would
help to compress the other. A set is kept as its minima under many hash
functions, one byte each; the share of equal minima estimates the likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscreen.storage import store

MINIMA = 128
#: Odd factors, one for each hash function.
_FACTORS = np.random.default_rng(17).integers(0, 1 << 31, (MINIMA, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
MASK = (1 << 61) - 1


class Phrases:
    """The phrase set of a text, by hash; a text may be parsed in parts."""

    def __init__(self, seen: set[int] | None = None, current: int = 0):
        self.seen, self.current = seen or set(), current

    def parse(self, text: str) -> Phrases:
        seen, current = self.seen, self.current
        add = seen.add
        for char in np.frombuffer(text.encode("utf-32-le"), "<u4").tolist():
            current = current * 1_000_003 + char + 1 & MASK
            if current not in seen:
                add(current)
                current = 0
        self.current = current
        return self

    def copy(self) -> Phrases:
        return Phrases(set(self.seen), self.current)

    def fingerprint(self) -> bytes:
        """One byte of the least phrase hash under each hash function."""
        least = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
        hashes = np.fromiter(self.seen, np.uint64, len(self.seen)) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        for a in range(0, len(hashes), 2048):
            least = np.minimum(least, (hashes[a : a + 2048] * _FACTORS).min(1))
        return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of phrases that two texts have in common (0 to 1); equal bytes by chance are taken off."""
    equal = np.mean(np.frombuffer(one, np.uint8) == np.frombuffer(other, np.uint8))
    return float(max(0.0, (equal - 1 / 256) / (1 - 1 / 256)))


class Document:
    """A text, parsed up to where its edited form departs from it and then to its end."""

    def __init__(self, doc_id: int | None, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.edit = len(self.text) // 3
        whole = Phrases().parse(self.text[: len(self.text) - self.edit])
        self.start = whole.copy()
        self.fingerprint = whole.parse(self.text[len(self.text) - self.edit :]).fingerprint()

    def before(self, following: Document) -> tuple:
        """The result row of this document, given the one that follows it."""
        instead = following.text[: self.edit]
        edited = self.start.parse(instead).fingerprint()
        whole = self.text[: len(self.text) - self.edit] + instead
        return (
            self.doc_id, len(self.text), hashlib.sha256(whole.encode()).digest(), self.fingerprint, edited,
            likeness(self.fingerprint, edited), likeness(self.fingerprint, following.fingerprint),
        )


COMPARED = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_KINDS = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
_EDGE = [pa.int32(), pa.bool_(), pa.string()]


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every text; a null text is empty, other columns are ignored."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [Phrases().parse(t.as_py() or "").fingerprint() for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.binary())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(made, "doc_id long, fingerprint binary")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Compare every document with an edited form of itself and with the next document.

    Documents follow each other by falling ``doc_id`` (null ids last, equal ids
    by their texts' hashes), and the first follows the last. The edit replaces a
    document's last third by as much from the start of the next one. The order
    is kept in range partitions: each compares its own neighbours, and the last
    document of each meets the first of the next in a small second step. A null
    text is empty, other columns are ignored, an empty table gives no rows.
    """
    names = COMPARED.replace(",", "").split()[::2]
    edges = ["part", "last", "text"]

    def batch(rows: list[tuple], kinds: list[pa.DataType], columns: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = None, None
        edge = lambda doc, last: (doc.doc_id, *[None] * 6, part, last, doc.text)
        for b in batches:
            rows = []
            for doc_id, text, part in zip(b.column(0), b.column(1), b.column(2)):
                part, doc = part.as_py(), Document(doc_id.as_py(), text.as_py())
                rows.append((*held.before(doc), None, None, None) if held else edge(doc, False))
                held = doc
            if rows:
                yield batch(rows, _KINDS + _EDGE, names + edges)
        if held:
            yield batch([edge(held, True)], _KINDS + _EDGE, names + edges)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [Document(i, t).before(Document(None, after)) for i, t, after in zip(*(c.to_pylist() for c in b.columns))]
            if rows:
                yield batch(rows, _KINDS, names)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(F.desc("doc_id"), F.desc("tie"))
        .sortWithinPartitions(F.desc("doc_id"), F.desc("tie"))
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    found = store(ordered.mapInArrow(neighbours, f"{COMPARED}, part int, last boolean, text string"))
    lasts, firsts = found.filter("last"), found.filter("not last")
    order = Window.orderBy("part")
    parts = firsts.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(order)).alias("next"))
    ends = lasts.join(parts, "part").select("doc_id", "text", "next").join(
        firsts.select(F.col("part").alias("next"), F.col("text").alias("after")), "next"
    )
    return found.filter("part is null").select(names).unionByName(ends.select("doc_id", "text", "after").mapInArrow(joined, COMPARED))
