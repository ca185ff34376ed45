"""Pack token sequences into windows of one size, levelled by multiway differencing.

A document longer than a window fills whole windows first. What is left of the
documents is gathered into blocks worth a fixed number of windows, and each
block is partitioned by the Karmarkar-Karp method: every piece starts as a
partial partition of its own, and the two most uneven partial partitions are
merged again and again, the fullest window of one onto the emptiest of the
other. The windows end up near equal; if one exceeds the capacity all the same,
the block is partitioned anew into one window more. Some documents of a block
are cut small beforehand, because small pieces level the windows.

Each partition of the input packs its own documents, so nothing is shuffled and
the only windows left part empty are those of a partition's last block.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lexiscreen.llm.tokens import encoder

#: Windows that a block fills, and the room left in each for what differencing can't level.
BLOCK_WINDOWS, SLACK = 48, 8
#: Share of a block's tokens that is cut into pieces of LEVEL_TOKENS.
LEVEL_SHARE, LEVEL_TOKENS = 0.12, 32

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Partition item numbers into ``windows`` lists of near-equal total size."""
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(size, [i])] + [(0, [])] * (windows - 1)))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = [(a + b, x + y) for (a, x), (b, y) in zip(one, reversed(other))]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0]
        made += 1
        heapq.heappush(heap, (least - merged[0][0], made, [(size - least, items) for size, items in merged]))
    return [items for _, items in heap[0][2]] if heap else []


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Partition into as few near-equal windows as keep within ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = difference(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in packed):
            return [items for items in packed if items]
        windows += 1


def level(pieces: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Cut some of the (document, start, length) pieces small, the shortest first."""
    room = LEVEL_SHARE * sum(p[2] for p in pieces)
    out = []
    for doc, start, length in sorted(pieces, key=lambda p: p[2]):
        step = LEVEL_TOKENS if room > 0 else length
        if length > step:
            room -= length
        out += [(doc, start + a, min(step, length - a)) for a in range(0, length, step)]
    return out


class Packer:
    """Takes one partition's documents in turn and gives their pieces, each with its place in a window."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.docs: list[tuple[int | None, bytes]] = []
        self.pieces: list[tuple[int, int, int]] = []
        self.held = 0

    def _placed(self, piece: tuple[int, int, int], offset: int) -> tuple:
        doc, start, length = piece
        doc_id, ids = self.docs[doc]
        own = ids[4 * start : 4 * (start + length)]
        return doc_id, start, length, zlib.crc32(own), len(ids) // 4, self.sequence, offset, own

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        self.docs.append((doc_id, ids))
        doc, total, start = len(self.docs) - 1, len(ids) // 4, 0
        while total - start >= self.capacity:
            yield self._placed((doc, start, self.capacity), 0)
            self.sequence += 1
            start += self.capacity
        while start < total:
            length = min(total - start, BLOCK_WINDOWS * max(1, self.capacity - SLACK) - self.held)
            self.pieces.append((doc, start, length))
            self.held += length
            start += length
            if self.held == BLOCK_WINDOWS * max(1, self.capacity - SLACK):
                rest = self.docs[doc]
                yield from self.flush()
                self.docs, doc = [rest], 0

    def flush(self) -> Iterator[tuple]:
        pieces = level(self.pieces)
        for items in fill([p[2] for p in pieces], self.capacity):
            offset = 0
            for i in items:
                yield self._placed(pieces[i], offset)
                offset += pieces[i][2]
            self.sequence += 1
        self.docs, self.pieces, self.held = [], [], 0


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of every document, with their window (``sequence_id``), place in it and token ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and so is the end id alone, a null ``doc_id`` is kept,
    repeated rows are packed each for itself, and an empty table gives no rows.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = PIECES.replace(",", "").split()[::2]
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        encode = encoder(tokenizer).encode

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 7 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows: list[tuple] = []
        for b in batches:
            for doc_id, ids in zip(b.column(0).to_pylist(), encode(t.as_py() for t in b.column(1))):
                rows += packer.add(doc_id, ids + end)
                if len(rows) > 5000:
                    yield batch(rows)
                    rows = []
        rows += packer.flush()
        encoder(tokenizer).rest()
        if rows:
            yield batch(rows)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(packed, PIECES)
