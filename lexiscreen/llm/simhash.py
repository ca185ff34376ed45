"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42
BITS = 64
#: Shingles whose bits are counted at a time.
CHUNK = 100_000


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Hashes of a text's runs of ``size`` words, repeats included; of all its words if they are fewer."""
    words = (text or "").encode().lower().split()  # for bytes, both know ASCII only
    if not words:
        return np.zeros(0, ">u8")
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    cuts = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], ">u8")


def fingerprint(text: str | None, size: int = 4) -> int:
    """64 bits, each set if it is in more than half of the shingle hashes; zero for a text without words."""
    hashes = shingle_hashes(text, size)
    ones = np.zeros(BITS, np.int64)
    for a in range(0, len(hashes), CHUNK):
        part = hashes[a : a + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")
