"""Byte-pair encoding by speculation and verification, and decoding.

Merging a word's bytes pair by pair is slow, while cutting it into the longest
tokens of the vocabulary is fast and often gives the same tokens. That guess is
right exactly when every two neighbouring tokens are compatible: merging their
bytes alone would leave the two as they are. So new words are cut greedily, all
their distinct neighbouring pairs are tested at once with array operations, and
only the words with a failing pair are merged exactly.

To test a pair, the merges that made its two tokens are undone from the latest
to the earliest. If at any stage a merge joins the two parts at the border, and
comes before both parts are used up by their own tokens, the pair can't stand.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexiscreen.llm.tokens import TextEncoder
from lexiscreen.llm.workers import releasing

NEVER = np.iinfo(np.int64).max


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """The vocabulary and merges of a byte-level BPE tokenizer file, as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        symbols = byte_symbols()
        vocab = model["vocab"]
        size = max(vocab.values()) + 1
        self.bytes: list[bytes] = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(symbols[c] for c in token)
        self.ids = {b: i for i, b in enumerate(self.bytes) if b}
        self.longest = max(map(len, self.ids))
        self.size = size
        #: By token: the merge that makes it (-1 for single bytes) and the two parts it is made of.
        self.made = np.full(size, -1, np.int64)
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            one, other = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocab[one], vocab[other], vocab[one + other]
            self.merges[a, b] = rank, whole
            if self.made[whole] < 0:
                self.made[whole], self.left[whole], self.right[whole] = rank, a, b
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge that joins each a and b; NEVER where there is none."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def propose(self, word: bytes) -> list[int]:
        """``word`` cut into the longest tokens, from the left."""
        out, start, ids = [], 0, self.ids
        while start < len(word):
            end = min(len(word), start + self.longest)
            while (token := ids.get(word[start:end])) is None:
                end -= 1
            out.append(token)
            start = end
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each two tokens stand side by side in an encoding of their joined bytes."""
        a, b = a.copy(), b.copy()
        fits = np.ones(len(a), bool)
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            across = self.rank(x, y)
            # Of equal merges the leftmost comes first: x's own one before the one across, that one before y's own.
            joined = (across < until_a[live]) & (across <= until_b[live]) & (across < NEVER)
            fits[live[joined]] = False
            split_a = self.made[x] >= self.made[y]
            more = ~joined & (np.maximum(self.made[x], self.made[y]) >= 0)
            one, other = live[more & split_a], live[more & ~split_a]
            until_a[one], until_b[other] = self.made[a[one]], self.made[b[other]]
            a[one], b[other] = self.right[a[one]], self.left[b[other]]
            live = live[more]
        return fits

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: join the pair with the earliest merge, the leftmost of equals, until none is left."""
        tokens = [self.ids[word[i : i + 1]] for i in range(len(word))]
        end = len(tokens)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        waiting: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < end:
                a, b = tokens[i], tokens[after[i]]
                if (a, b) in self.merges:
                    rank, whole = self.merges[a, b]
                    heappush(waiting, (rank, i, a, b, whole))

        for i in range(end - 1):
            offer(i)
        while waiting:
            _, i, a, b, whole = heappop(waiting)
            j = after[i]
            if tokens[i] == a and j < end and tokens[j] == b:  # else one of them has been joined since
                tokens[i], tokens[j], after[i] = whole, -1, after[j]
                if after[j] < end:
                    before[after[j]] = i
                offer(before[i])
                offer(i)
        return [t for t in tokens if t >= 0]


class SpeculativeEncoder(TextEncoder):
    """Encodes like ``TextEncoder``, with new words guessed and verified here instead of merged by the library."""

    def __init__(self, path: str):
        super().__init__(path)
        self.table = MergeTable(path)
        self.symbols = byte_symbols()
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word: guessed, tested, and merged exactly where the guess fails."""
        guesses = [self.table.propose(w) for w in words]
        lengths = np.array([len(g) for g in guesses], np.int64)
        flat = np.array([t for g in guesses for t in g], np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[inner] * self.table.size + flat[inner + 1], return_inverse=True)
        fits = self.table.compatible(pairs // self.table.size, pairs % self.table.size)
        for i in np.unique(word[inner[~fits[which]]]):
            guesses[i] = self.table.merge(words[i])
        return [np.array(g, "<u4").tobytes() for g in guesses]

    def learn(self, words: list[str]) -> None:
        self.known.update(zip(words, self.encode_words([w.encode() for w in words])))

    def library(self, texts: list[str]) -> list[bytes]:
        """Texts that need the tokenizer's own word splitting; special tokens stand apart from the rest."""
        out = []
        for text in texts:
            ids = b""
            for part in self.find_special.split(text) if self.find_special else [text]:
                if part in self.special:
                    ids += self.tokenizer.token_to_id(part).to_bytes(4, "little")
                elif part:
                    split = self.tokenizer.pre_tokenizer.pre_tokenize_str(part)
                    ids += b"".join(self.encode_words([bytes(self.symbols[c] for c in w) for w, _ in split]))
            out.append(ids)
        return out


@lru_cache(maxsize=1)
def speculative_encoder(path: str) -> SpeculativeEncoder:
    return SpeculativeEncoder(path)


@lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each token id of a tokenizer file stands for, which is all that decoding needs."""
    with open(path, encoding="utf-8") as f:
        tokenizer = json.load(f)
    symbols = byte_symbols()
    found = {i: bytes(symbols[c] for c in token) for token, i in tokenizer["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in tokenizer.get("added_tokens", [])}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def decode(ids: bytes, path: str) -> str:
    """The text of an id array; bytes that form no character become U+FFFD."""
    return b"".join(map(token_bytes(path).__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every text.

    Other columns are ignored. A null or empty text has no ids; null and
    repeated ``doc_id`` values stay as they are.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = list(speculative_encoder(tokenizer).encode(b.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])
        speculative_encoder(tokenizer).rest()

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def decode_ids(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and decoded text of every id array; null ids decode to an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [decode(x or b"", tokenizer) for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(releasing(decoded), "doc_id long, ids binary, text string")
