"""An n-gram language model as a trie of memory-mapped levels, trained and applied with Spark.

The first level holds every word by its hash. A later level holds, for every
node of the level before, the words that follow it: a rising pointer leads from
the node to its successors, and a word is looked up among those alone.

Each level keeps its discounted probabilities, rounded to 1/5000 of a power of
ten in two bytes, and for each context the share left for words not seen after
it, which goes to the shorter context. Every n-gram is kept, also one seen once.

A level is counted in one pass over the texts and one shuffle. Contexts are dealt
out in runs of about ``RUN_TOKENS`` occurrences, and each run becomes one file. A
context that is more frequent than that has a file of its own, in whose task the
counts are merged as they come, so memory follows the number of different words
after it and not the number of occurrences.

Repeated rows count as often as they occur. Without any text to learn from, all
words have the same small chance. Ids may be null.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyarrow.fs import FileSystem
from xxhash import xxh64_intdigest

from lexiscreen.llm.elias_fano import KeyFile, KeyTable, SuccessorTable
from lexiscreen.llm.tokens import chunks
from lexiscreen.storage import new_folder, store

#: Taken off every count of an n-gram.
DISCOUNT = 0.75
#: Added to the count of every word, unknown ones included.
ADDED = 0.1
STEPS = 5000
#: Stands for a text's end among its words; no character has this byte in UTF-8.
END = b"\xff"

#: Occurrences of contexts whose successors are counted and filed together.
RUN_TOKENS = 2_000_000

FILES = "path string, first long, last long, rows long, low_bits long, high_words long, low_words long, cuts array<long>"


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' tokens (words with A-Z lower-cased, then an end), and each text's number of them.

    Words of up to 16 bytes are hashed all at once, from their length and their last and first 8 bytes.
    """
    data = bytes(7) + b" " + b"".join(t.encode() + b" " + END + b" " for t in texts).lower()
    signs = np.frombuffer(data, np.uint8)
    space = (signs == ord(" ")) | (signs - np.uint8(ord("\t")) < 5)
    edges = np.flatnonzero(space[8:] != space[7:-1]) + 8
    start, end = edges[::2], edges[1::2]
    size = end - start
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the 8 bytes from each place on
    last = eight[end - 8] >> (8 * np.maximum(8 - size, 0)).view(np.uint64)
    hashes = hash_array(hash_array(size.view(np.uint64)) ^ last)
    more = np.flatnonzero(size > 7)
    hashes[more] = hash_array(hashes[more] ^ eight[start[more]])
    long = np.flatnonzero(size > 16)
    hashes[long] = [xxh64_intdigest(data[a:b]) for a, b in zip(start[long].tolist(), end[long].tolist())]
    return hashes.view(np.int64), np.diff(np.flatnonzero(signs[start] == END[0]), prepend=-1)


def rounded(share: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 as whole steps of their logarithm."""
    return np.round(-STEPS * np.log10(np.clip(share, 1e-12, 1))).astype(np.int64)


#: The share for each number of steps that two bytes hold, and none for -1, the last one.
SHARES = np.append(10.0 ** (-np.arange(1 << 16) / STEPS), 0.0)


def numbers(table: KeyTable, keys: np.ndarray) -> np.ndarray:
    """The number of each key in the table, or -1; every distinct key is looked up once."""
    which, distinct = pd.factorize(keys)
    return table.find(distinct)[which]


def filed(file: KeyFile, counts: np.ndarray) -> pa.RecordBatch:
    """A row for a new file, with the places at which its nodes are cut into runs."""
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // RUN_TOKENS)) + 1
    return pa.RecordBatch.from_pylist([vars(file) | {"cuts": cuts.tolist()}])


def runs(table: KeyTable, cuts: dict[str, list[int]]) -> np.ndarray:
    """The first node of each run of nodes, and the number of all nodes."""
    inner = [int(start) + cut for start, f in zip(table.starts, table.files) for cut in [0, *cuts[f.path]]]
    return np.array([*inner, len(table)], np.int64)


def opened(kind: type[KeyTable], folder: str, files: DataFrame) -> tuple[KeyTable, np.ndarray]:
    """The table of newly written files, and its runs of nodes; there is one row for each file."""
    rows = [r.asDict() for r in files.collect()]
    cuts = {r["path"]: r.pop("cuts") for r in rows}
    table = kind(folder, [KeyFile(**r) for r in rows])
    return table, runs(table, cuts)


def write_words(counts: DataFrame, folder: str) -> tuple[KeyTable, np.ndarray]:
    """Write distinct ``key`` and ``count`` rows to files of rising keys."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
        if parts:
            keys, counts = map(np.concatenate, zip(*parts))
            yield filed(KeyFile.write(folder, uuid.uuid4().hex, keys, counts), counts)

    ordered = counts.select("key", "count").repartitionByRange("key").sortWithinPartitions("key")
    return opened(KeyTable, folder, ordered.mapInArrow(written, FILES))


@dataclass
class NgramModel:
    """``words`` maps hashes to counts; each later level holds rounded shares of words and of what contexts leave."""

    words: KeyTable
    tokens: int
    levels: list[SuccessorTable]

    def steps(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level after the first, the context node of every token (-1: none), and the shares found there.

        ``words`` are the tokens' numbers in ``self.words``. One more item has the contexts after the last level.
        """
        first = np.zeros(len(words), bool)
        first[np.cumsum(lengths)[:-1]] = True
        first[:1] = True
        node = words
        for level in [*self.levels, None]:
            context = np.concatenate([[-1], node[:-1]])
            context[first] = -1
            if level is None:
                yield context, None, None
            else:
                node, own, left = level.look_up(context, words)
                yield context, SHARES[own], SHARES[left]

    def score(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and the log10 probability by word counts alone and by the whole model, of each text."""
        hashes, lengths = token_hashes(texts)
        text = np.repeat(np.arange(len(texts)), lengths)
        words = numbers(self.words, hashes)
        count = self.words.values(words, "<i8", 0)
        base = chance = (count + ADDED) / (self.tokens + ADDED * (len(self.words) + 1))
        for _, (_, own, left) in zip(self.levels, self.steps(words, lengths)):
            chance = chance * left + own
        total = lambda x: np.bincount(text, x, len(texts))
        return {"n_tokens": lengths, "n_known": total(count > 0).astype(np.int64), "base_score": total(np.log10(base)), "score": total(np.log10(np.minimum(chance, 1.0)))}


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    for b in batches:
        yield from chunks((t or "" for t in b.column(0).to_pylist()), 8_000_000)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word's hash occurs."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            key, count = np.unique(token_hashes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(count)], ["key", "count"])

    return docs.select("text").mapInArrow(found, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def to_bytes(numbers: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then the next ones, so that the shuffle's compression finds the zeros."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, rising, with the sum of their counts."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[start], np.add.reduceat(counts, start)


def write_level(docs: DataFrame, model: NgramModel, run: np.ndarray, folder: str) -> tuple[SuccessorTable, np.ndarray]:
    """Count the words after every node of the model's last level, whose runs of nodes start at ``run``."""
    bits = max(1, len(model.words).bit_length())
    if int(np.diff(run).max()).bit_length() + bits > 63:
        raise OverflowError("too many different words to number the successors of a run of contexts")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            hashes, lengths = token_hashes(texts)
            words = numbers(model.words, hashes)
            *_, (context, _, _) = model.steps(words, lengths)
            context, words = context[context >= 0], words[context >= 0]
            number = np.searchsorted(run, context, "right") - 1
            key = context - run[number] << bits | words
            order = np.argsort(number.astype(np.uint16) if len(run) < 1 << 16 else number, kind="stable")
            ends = np.cumsum(np.bincount(number, minlength=len(run)))
            rows = []
            for i in np.unique(number):
                distinct, count = np.unique(key[order[ends[i - 1] if i else 0 : ends[i]]], return_counts=True)
                rows.append((i, to_bytes(np.diff(distinct, prepend=0)), to_bytes(count)))
            if rows:
                at, keys, counts = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())], ["run", "keys", "counts"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, waiting = None, [], 0
        for b in batches:
            for i, keys, counts in zip(*(c.to_pylist() for c in b.columns)):
                number = i
                held.append((np.cumsum(from_bytes(keys)), from_bytes(counts)))
                waiting += len(held[-1][0])
                if waiting > max(RUN_TOKENS, len(held[0][0])):
                    held, waiting = [summed(held)], 0
        if number is None:
            return
        keys, counts = summed(held)
        first, end = int(run[number]), int(run[number + 1])
        context = keys >> bits
        total = np.bincount(context, counts, end - first)
        left = np.where(total > 0, DISCOUNT * np.bincount(context, minlength=end - first) / np.maximum(total, 1), 1)
        steps = rounded(np.concatenate([(counts - DISCOUNT) / total[context], left])).astype("<u2")
        yield filed(KeyFile.write_offsets(folder, uuid.uuid4().hex, first, end - 1, keys.view(np.uint64), bits, steps), counts)

    counted = docs.select("text").mapInArrow(found, "run int, keys binary, counts binary")
    return opened(SuccessorTable, folder, counted.repartitionById(len(run) - 1, "run").mapInArrow(written, FILES))


def train(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count the n-grams of all texts of ``docs`` up to ``order`` words and write the model to the shared folder."""
    folder = new_folder(docs.sparkSession, "ngrams")
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    found = store(count_words(docs))
    words, run = write_words(found, folder)
    model = NgramModel(words, found.agg(F.sum("count")).first()[0] or 0, [])
    while len(model.levels) < order - 1 and len(run) > 1:
        level, run = write_level(docs, model, run, folder)
        model = NgramModel(words, model.tokens, [*model.levels, level])
    return model


SCORES = "n_tokens long, n_known long, base_score double, score double"


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """doc_id, held_out and the scores of every text; a null text is empty, which is its end alone."""
    names = ["doc_id", "held_out", *SCORES.replace(",", "").split()[::2]]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for texts in chunks((t or "" for t in b.column(2).to_pylist()), 8_000_000):
                part = b.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *map(pa.array, model.score(texts).values())], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInArrow(
        scored, f"doc_id long, held_out boolean, {SCORES}"
    )
