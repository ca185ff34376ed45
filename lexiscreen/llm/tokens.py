"""Encode texts with a byte-level BPE tokenizer file, remembering the ids of words seen before.

A byte-level BPE tokenizer splits a text into words and merges bytes within a
word only. Texts in Latin script are split here, many at a time, and the
tokenizer library merges each new word once; texts with other characters, or
with one of the tokenizer's special tokens, go to the library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from lexiscreen.llm.workers import release_memory

#: Ends each text of a chunk; the first character that isn't split here.
END = "\u0250"
#: Python takes these four for white space, the tokenizer does not.
_OTHER = re.compile(f"[\x1c-\x1f{END}-\U0010ffff]")

#: Classes of characters up to END. Below it, they are the same in every Unicode version.
SPACE, LETTER, DIGIT, SIGN, STOP = range(5)
CLASS = np.array(
    [SPACE if c.isspace() else LETTER if c.isalpha() else DIGIT if c.isnumeric() else SIGN for c in map(chr, range(ord(END)))] + [STOP],
    np.uint8,
)


def split_words(texts: list[str]) -> pa.StringArray:
    """The words of all ``texts`` as byte-level BPE tokenizers take them, with the word END after each text.

    A word is a run of letters, digits or signs with one space before it, an
    English ending such as 's or 'll, or the white space left between words.
    """
    joined = END.join(texts) + END
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    kind = CLASS[points]
    start = np.ones(len(kind), bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == STOP)
    before = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != STOP))
    start[before] = True
    start[before[points[before] == ord(" ")] + 1] = False

    quotes = np.flatnonzero((points == ord("'")) & start)
    one, two = (points[np.minimum(quotes + k, len(points) - 1)] for k in (1, 2))
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = True
    start[quotes[long] + 3] = True

    at = np.flatnonzero(start)
    offsets = np.append(at + (np.cumsum(points > 127) - (points > 127))[at], len(joined.encode())).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(joined.encode()))


#: Vocabularies write a byte as its Latin-1 character if that is printable, and the others, in order, from U+0100 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_UNPRINTABLE)}

#: Remembered words per worker process; when they are more, only those in use stay.
MEMORY_WORDS = 600_000
#: Characters split at a time, which bounds the words held beside the memory.
CHUNK_CHARS = 1_000_000


def chunks(texts: Iterable[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``chars`` characters or one longer text."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, equal to the tokenizers library's own."""

    def __init__(self, path: str, memory: int = MEMORY_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = memory
        self.known: dict[str, bytes] = {END: b""}

    def library(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, merged anew by the tokenizer library."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, each merged by the library's model alone: they are split already."""
        merge = self.tokenizer.model.tokenize
        found = [[t.id for t in merge(w.encode().decode("latin-1").translate(BYTE_SIGNS))] for w in words]
        ids, ends = np.array(list(chain.from_iterable(found)), "<u4").tobytes(), (4 * np.cumsum(list(map(len, found)), dtype=int)).tolist()
        self.known.update((w, ids[i:j]) for w, i, j in zip(words, [0, *ends], ends))

    def splits(self, text: str) -> bool:
        """Whether a text can be split here rather than by the tokenizer library."""
        plain = text.isascii() and text.isprintable() or not _OTHER.search(text)
        return plain and not any(s in text for s in self.special)

    def known_words(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts that can be split here."""
        words = split_words(texts).dictionary_encode()
        distinct, which = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        if len(self.known) > self.memory:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        self.learn([w for w in distinct if w not in self.known])
        each = [self.known[w] for w in distinct]
        sizes = np.array([len(x) // 4 for x in each])
        firsts, counts = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.cumsum(counts)
        ids = np.frombuffer(b"".join(each), "<u4")[np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1])]
        stops = ends[which == distinct.index(END)].tolist()
        return (ids[a:b].tobytes() for a, b in zip([0, *stops], stops))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text is empty."""
        for chunk in chunks(t or "" for t in texts):
            here = [self.splits(t) for t in chunk]
            found = self.known_words([t for t, own in zip(chunk, here) if own]) if any(here) else iter(())
            for text, own in zip(chunk, here):
                yield next(found) if own else self.library([text])[0]

    def rest(self) -> None:
        """Forget the words at the end of a task, whose worker process lives on."""
        self.known = {END: b""}
        release_memory()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path)
