"""Sorted 64-bit keys with values in compact files that workers map into memory.

A file holds its keys by Elias and Fano's method: the low bits of each key as
they are, the high bits as a row of ones and zeros in which every high part has
a zero, with a one for each of its keys after it. A key is found by stepping to
its high part's zero, then searching the low bits of the keys there. All lookups
take arrays.

A level of a trie has the context as a key's high part and the word after it as
the low part. The ones and zeros are then pointers from every context to its
successors, and only those are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem, LocalFileSystem

ONE, WORD = np.uint64(1), 64
#: A one at the start, and at the end, of each byte of a 64-bit word.
BYTES, TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
BYTE, BYTE_BITS = np.uint64(255), np.uint64(8)
#: The places of each byte's ones, the lowest first.
PLACES = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], np.int64)
#: The most low bits, so that each key's can be read in one go from the byte where they start.
MOST_LOW_BITS = 56


def pack(bits: np.ndarray) -> np.ndarray:
    """Zeros and ones as 64-bit words, the first bit lowest, and one spare word."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view("<u8")


def nth_one(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The place of the ``n``-th one, counted from 1, in each 64-bit word."""
    sums = np.bitwise_count(words.view(np.uint8)).view("<u8") * BYTES  # ones up to the end of each byte
    skipped = np.bitwise_count(~((sums | TOPS) - n * BYTES) & TOPS).astype(np.uint64) * BYTE_BITS
    before = sums << BYTE_BITS >> skipped & BYTE
    return skipped.astype(np.int64) + PLACES[words >> skipped & BYTE, n - before - ONE]


@dataclass
class KeyFile:
    """Where the parts of one file of keys lie; ``first`` and ``last`` are its least and greatest key, or context."""

    path: str
    first: int
    last: int
    rows: int
    low_bits: int
    high_words: int
    low_words: int

    @classmethod
    def write(cls, folder: str, name: str, keys: np.ndarray, values: np.ndarray) -> KeyFile:
        """Write strictly rising int64 ``keys`` with 8-byte ``values``."""
        offsets = keys.view(np.uint64) - keys[:1].view(np.uint64)
        low_bits = min(max(0, (int(offsets[-1]) // len(keys)).bit_length() - 1), MOST_LOW_BITS)
        return cls.write_offsets(folder, name, int(keys[0]), int(keys[-1]), offsets, low_bits, values)

    @classmethod
    def write_offsets(cls, folder: str, name: str, first: int, last: int, offsets: np.ndarray, low_bits: int, values: np.ndarray) -> KeyFile:
        """Write strictly rising uint64 ``offsets`` split at ``low_bits``, with the bytes of ``values`` after them."""
        high = (offsets >> np.uint64(low_bits)).astype(np.int64)
        bits = np.zeros(len(offsets) + int(high[-1]) + 2, np.uint8)
        bits[high + np.arange(1, len(offsets) + 1)] = 1
        high_words = pack(bits)
        zeros = np.cumsum(WORD - np.bitwise_count(high_words).astype(np.int64))
        low = [np.zeros(0, np.uint8)]
        for a in range(0, len(offsets) if low_bits else 0, 1 << 16):  # whole bytes, as 2 ** 16 keys come at a time
            part = offsets[a : a + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
            low.append(np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :low_bits], bitorder="little"))
        low = np.concatenate([*low, np.zeros(16, np.uint8)])
        low_words = low[: len(low) // 8 * 8].view("<u8")
        fs, root = FileSystem.from_uri(folder)
        with fs.open_output_stream(f"{root}/{name}") as out:
            for part in (high_words, zeros, low_words, values):
                out.write(np.ascontiguousarray(part).tobytes())
            out.write(bytes(-values.nbytes % 8))
        return cls(name, first, last, len(offsets), low_bits, len(high_words), len(low_words))


@dataclass
class OpenKeys:
    """A file of keys, mapped into memory."""

    file: KeyFile
    words: np.ndarray
    high: np.ndarray = field(init=False)
    zeros: np.ndarray = field(init=False)
    low: np.ndarray = field(init=False)
    values: np.ndarray = field(init=False)
    greatest: int = field(init=False)

    def __post_init__(self):
        f = self.file
        ends = np.cumsum([f.high_words, f.high_words, f.low_words])
        self.high, self.zeros, self.low, self.values = np.split(self.words, ends)
        self.zeros = self.zeros.view(np.int64)
        self.low = np.ndarray(self.low.nbytes - 7, "<u8", self.low, strides=(1,))  # 8 bytes from every byte on
        ones = np.flatnonzero(self.high)[-1]  # the last word with a key's one
        last_one = int(ones) * WORD + int(self.high[ones]).bit_length() - 1
        self.greatest = last_one - f.rows

    def zero(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each high part's zero among the bits, and the later zeros of its word as ones from bit 0 on."""
        word = np.searchsorted(self.zeros, high, "right")
        gaps = ~self.high[word]
        at = nth_one(gaps, (high + 1 - self.zeros[word] + np.bitwise_count(gaps)).view(np.uint64))
        return word * WORD + at, gaps >> at.view(np.uint64) >> ONE

    def group(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the first key with each of these high parts, and of the first one after them."""
        at, later = self.zero(high)
        start = at - high
        end = start + np.bitwise_count(~later & (later - ONE))  # the keys' ones reach up to the next zero
        far = np.flatnonzero(later == 0)  # which is in another word
        end[far] = self.zero(high[far] + 1)[0] - high[far] - 1
        return start, end

    def low_part(self, i: np.ndarray) -> np.ndarray:
        bits = i * self.file.low_bits
        return self.low[bits >> 3] >> (bits & 7).view(np.uint64) & np.uint64((1 << self.file.low_bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the file, or -1."""
        out = np.full(len(keys), -1)
        rows = np.flatnonzero((keys >= self.file.first) & (keys <= self.file.last))
        if len(rows):
            out[rows] = self.place(keys[rows].view(np.uint64) - np.array([self.file.first], np.int64).view(np.uint64))
        return out

    def place(self, offsets: np.ndarray) -> np.ndarray:
        """The place of each offset among those written, or -1."""
        bits = np.uint64(self.file.low_bits)
        high, want = (offsets >> bits).astype(np.int64), offsets & ((ONE << bits) - ONE)
        there = high <= self.greatest
        high = np.where(there, high, 0)
        first = np.flatnonzero(np.diff(high, prepend=-1))  # neighbours mostly share their high part
        sizes = np.diff(first, append=len(high))
        place, end = (np.repeat(x, sizes) for x in self.group(high[first]))
        there &= place < end
        size = end - place
        rows = np.flatnonzero(size > 1)
        while len(rows):  # halve what may hold the last key up to the wanted one
            half, start = size[rows] >> 1, place[rows]
            place[rows] = start + half * (self.low_part(start + half) <= want[rows])
            size[rows] -= half
            rows = rows[size[rows] > 1]
        there[there] = self.low_part(place[there]) == want[there]
        return np.where(there, place, -1)


@lru_cache(maxsize=4096)
def open_keys(folder: str, path: str, *shape: int) -> OpenKeys:
    fs, root = FileSystem.from_uri(folder)
    if isinstance(fs, LocalFileSystem):
        words = np.asarray(np.memmap(f"{root}/{path}", "<u8", "r"))
    else:
        with fs.open_input_file(f"{root}/{path}") as f:
            words = np.frombuffer(f.read(), "<u8")
    return OpenKeys(KeyFile(path, *shape), words)


def rows_by_file(file: np.ndarray, files: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each file number and the places where it stands, found in one sort for all files; -1 is left out."""
    order = np.argsort(file.astype(np.int16) if files < 1 << 15 else file, kind="stable")
    ends = np.cumsum(np.bincount(file + 1, minlength=files + 1))
    for i in np.flatnonzero(np.diff(ends)):
        yield int(i), order[ends[i] : ends[i + 1]]


@dataclass
class KeyTable:
    """Files with consecutive ranges of keys, as one table; a key's number is its place among all keys."""

    folder: str
    files: list[KeyFile]

    def __post_init__(self):
        self.files.sort(key=lambda f: f.first)
        self.firsts = np.array([f.first for f in self.files], np.int64)
        self.starts = np.concatenate([[0], np.cumsum([f.rows for f in self.files])]).astype(np.int64)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def _open(self, i: int) -> OpenKeys:
        f = self.files[i]
        return open_keys(self.folder, f.path, f.first, f.last, f.rows, f.low_bits, f.high_words, f.low_words)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        out, file = np.full(len(keys), -1), np.searchsorted(self.firsts, keys, "right") - 1
        for i, rows in rows_by_file(file, len(self.files)):
            place = self._open(i).find(keys[rows])
            out[rows] = np.where(place >= 0, place + self.starts[i], -1)
        return out

    def values(self, numbers: np.ndarray, kind: str, absent: float) -> np.ndarray:
        """The values of keys by number, read as ``kind``; ``absent`` for -1."""
        out, file = np.full(len(numbers), absent, kind), np.searchsorted(self.starts, numbers, "right") - 1
        for i, rows in rows_by_file(file, len(self.files)):
            out[rows] = self._open(i).values.view(kind)[numbers[rows] - self.starts[i]]
        return out


@dataclass
class SuccessorTable(KeyTable):
    """A level of a trie: the words after each context, with 2-byte values for them and then for the contexts.

    Each file holds the successors of the contexts numbered ``first`` to ``last``.
    """

    def look_up(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each word after its context (-1: none), the word's value (-1: none) and the context's (0: none)."""
        number, own, left = (np.full(len(contexts), absent) for absent in (-1, -1, 0))
        file = np.searchsorted(self.firsts, contexts, "right") - 1
        for i, rows in rows_by_file(file, len(self.files)):
            f = self._open(i)
            rows = rows[contexts[rows] <= f.file.last]
            context, values = contexts[rows] - f.file.first, f.values.view("<u2")
            left[rows] = values[f.file.rows + context]
            known = words[rows] >= 0
            rows = rows[known]
            which, distinct = pd.factorize(context[known] << f.file.low_bits | words[rows])
            order = np.argsort(distinct)  # neighbours lie in the same pages
            place = np.empty(len(distinct), np.int64)
            place[order] = f.place(distinct[order].view(np.uint64))
            number[rows] = np.where(place >= 0, place + self.starts[i], -1)[which]
            own[rows] = np.where(place >= 0, values[place], -1)[which]
        return number, own, left
