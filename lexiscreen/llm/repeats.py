"""Remove passages that occur more than once in a corpus: seed on shared anchors, extend, and cut.

Every window of ``min_words`` words has an anchor, the short run of words in it
with the least hash. The anchor depends on the window's words alone, so equal
windows have equal anchors, and neighbouring windows mostly share one. An
occurrence of an anchor with all the words its windows reach is a segment.

1. Seeds: anchors that occur once can't be part of a repeat. Documents are
   joined on the others.
2. Extension: an anchor's equal segments match over their whole reach. Where an
   anchor has different segments, the match ends somewhere inside, and the
   windows of one example of each segment are compared to find where.
3. The repeated windows of a document join up to its maximal repeats, which are
   cut out of the text.

Copies are counted, never paired: a passage in a million documents is one
segment with a count of a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexiscreen.llm.workers import releasing
from lexiscreen.storage import store

#: Windows that may share an anchor at most, so that a bit for each fits beside a position.
REACH = 28
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
SHIFT = np.uint64(31)


@lru_cache(maxsize=64)
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base``, modulo 2 ** 64."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Segments:
    """The anchors of one text and the runs of windows that share them."""

    def __init__(self, text: str | None, min_words: int):
        words = list(map(xxh64_intdigest, (text or "").encode().split()))  # for bytes, split knows ASCII spaces only
        self.min_words, count = min_words, len(words) - min_words + 1
        if count < 1:
            self.anchors = self.hashes = np.zeros(0, np.int64)
            self.starts = self.sizes = np.zeros(0, np.int64)
            return
        bits = len(words).bit_length()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.array(words, np.uint64) * powers(FACTOR, bits)[: len(words)])])
        self.back = powers(INVERSE, bits)
        gram = max(1, min_words - REACH + 1)
        reach = min_words - gram + 1
        at = np.arange(len(words) - gram + 1)
        grams = self.run(at, gram)
        least = np.lib.stride_tricks.sliding_window_view(grams, reach)[:, ::-1].argmin(1)  # of equals, the last in the text
        place = np.arange(count) + reach - 1 - least
        self.starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        self.sizes = np.diff(np.concatenate([self.starts, [count]]))
        self.anchors = grams[place[self.starts]].view(np.int64)
        self.hashes = self.run(self.starts, self.sizes + min_words - 1).view(np.int64)

    def run(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of runs of words."""
        value = (self.sums[starts + lengths] - self.sums[starts]) * self.back[starts]
        value = (value ^ value >> SHIFT) * np.uint64(FACTOR)
        return value ^ value >> SHIFT

    def windows(self, segment: int) -> np.ndarray:
        return self.run(self.starts[segment] + np.arange(self.sizes[segment]), self.min_words).view(np.int64)


def cut(text: str | None, repeats: np.ndarray | None, min_words: int) -> tuple[str | None, int, int]:
    """``text`` without its repeated windows, its number of words, and how many of them are gone."""
    raw = (text or "").encode()
    words = raw.split()
    if repeats is None or not len(repeats):
        return text, len(words), 0
    gone = np.zeros(len(words) + 1, np.int64)
    for value in repeats.tolist():
        start, bits = value >> REACH, value & (1 << REACH) - 1
        while bits:
            low = (bits & -bits).bit_length() - 1
            gone[start + low] += 1
            gone[start + low + min_words] -= 1
            bits &= bits - 1
    gone = np.cumsum(gone[:-1]) > 0
    kept, at, begin = [], 0, 0
    for i, (word, out) in enumerate(zip(words, gone)):
        at = raw.index(word, at)
        if out and (i == 0 or not gone[i - 1]):
            kept.append(raw[begin:at])
        if not out and i and gone[i - 1]:
            begin = at
        at += len(word)
    if not gone[-1]:
        kept.append(raw[begin:])
    return b"".join(kept).decode(), len(words), int(gone.sum())


def occurrences(keyed: DataFrame, min_words: int) -> DataFrame:
    """Every anchor's every occurrence: the document's key, the first window, how many windows, and hashes of both."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for a in range(0, len(b), 500):
                keys, texts = (c.to_pylist() for c in b.slice(a, 500).columns)
                all_of = [Segments(t, min_words) for t in texts]
                columns = [np.repeat(keys, [len(s.starts) for s in all_of])]
                columns += [np.concatenate([getattr(s, c) for s in all_of]) for c in ("starts", "sizes", "anchors", "hashes")]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["key", "start", "size", "anchor", "segment"])

    return keyed.select("key", "text").mapInArrow(releasing(found), "key long, start long, size long, anchor long, segment long")


def segment_windows(keyed: DataFrame, examples: DataFrame, min_words: int) -> DataFrame:
    """The windows of the given segments, read from one example document of each."""
    wanted = examples.groupBy("key").agg(F.collect_list("anchor").alias("anchors"), F.collect_list("segment").alias("segments"))
    joined = keyed.join(wanted, "key")
    at = [joined.columns.index(c) for c in ("text", "anchors", "segments")]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, anchors, segments in zip(*(b.column(i) for i in at)):
                want, doc = set(zip(anchors.as_py(), segments.as_py())), Segments(text.as_py(), min_words)
                for i, pair in enumerate(zip(doc.anchors.tolist(), doc.hashes.tolist())):
                    if pair in want:
                        want.discard(pair)
                        rows += [(*pair, place, w) for place, w in enumerate(doc.windows(i).tolist())]
            names = ["anchor", "segment", "place", "window"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4, names)

    return joined.mapInArrow(releasing(found), "anchor long, segment long, place long, window long")


def find_repeats(keyed: DataFrame, min_words: int) -> DataFrame:
    """key and repeats (a first window and a bit for each window from it on) of documents that share a window."""
    seeds = occurrences(keyed, min_words).groupBy("anchor").count().filter("count > 1").select("anchor")
    shared = store(occurrences(keyed, min_words).join(store(seeds), "anchor", "left_semi"))

    segments = shared.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min("key").alias("key"), F.first("size").alias("size"))
    segments = store(segments)
    several = segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    partly = segments.join(several, "anchor", "left_semi")
    windows = segment_windows(keyed, partly, min_words).join(segments.select("anchor", "segment", "copies"), ["anchor", "segment"])
    again = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).filter("n > 1")
    ends = windows.filter("copies = 1").join(again, ["anchor", "window"], "left_semi")
    ends = ends.groupBy("anchor", "segment").agg(F.sum(F.expr("shiftleft(1L, cast(place as int))")).alias("bits"))
    whole = segments.filter("copies > 1").select("anchor", "segment", F.expr("shiftleft(1L, cast(size as int)) - 1").alias("bits"))
    repeats = shared.join(whole.unionByName(ends), ["anchor", "segment"])
    packed = F.shiftleft("start", REACH) + F.col("bits")
    return repeats.select("key", packed.alias("repeat")).groupBy("key").agg(F.collect_set("repeat").alias("repeats"))


def remove_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """``docs`` without the words of any ``min_words``-word passage that begins in more than one place.

    Every occurrence goes, the first and those within one document included;
    what stays keeps its own spacing. All columns stay as they are but ``text``;
    ``cut.n_words`` and ``cut.n_removed`` count the words before and those
    removed. Texts with fewer words, empty and null ones do not change. Rows
    that are equal in id and text are occurrences of their own.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    found = find_repeats(keyed.select(F.col("__key").alias("key"), "text"), min_words).withColumnsRenamed({"key": "__key", "repeats": "__repeats"})

    @F.pandas_udf("text string, n_words long, n_removed long")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = ["text", "n_words", "n_removed"]
        yield from releasing(lambda own: (pd.DataFrame([cut(t, r, min_words) for t, r in zip(*b)], columns=names) for b in own))(batches)

    other = [c for c in docs.columns if c not in ("text", "cut")]
    out = keyed.join(found, "__key", "left").select(*other, without("text", "__repeats").alias("cut"))
    return out.withColumn("text", F.col("cut.text"))
