"""Hashes of word shingles, computed for many texts at once on Arrow buffers.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text's
shingles are its runs of ``SHINGLE`` words; a shorter text is one shingle as a whole, and
a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
SLICE_BYTES = 2_000_000  # texts are hashed in slices of about this size, or one by one if larger
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WEIGHTS = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(SHINGLE)], "u8")


class Powers:
    """Powers of an odd number modulo 2**64, extended as longer slices come."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, "u8")

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.values):
            factors = np.full(max(n, 2 * len(self.values)), self.base, "u8")
            factors[0] = 1
            self.values = np.cumprod(factors, dtype="u8")
        return self.values[:n]


POWERS, INVERSES = Powers(BASE), Powers(INVERSE)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of a string column: the bytes of some texts and their offsets; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice, and for each text the number of its first word."""
    low = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    solid = ~((low == 32) | ((low >= 9) & (low <= 13)))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid & (cut[:-1] | ~np.concatenate(([False], solid[:-1]))))
    stops = np.flatnonzero(solid & (cut[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    sums = np.concatenate((np.zeros(1, "u8"), np.cumsum((low.astype("u8") + np.uint64(1)) * POWERS.upto(len(low)), dtype="u8")))
    hashes = scramble((sums[stops] - sums[starts]) * INVERSES.upto(len(low) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a string column."""
    for data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        n = max(0, len(words) - SHINGLE + 1)
        runs = scramble(sum((words[i : i + n] * w for i, w in enumerate(WEIGHTS)), np.zeros(n, "u8")))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                yield np.unique(runs[a : b - SHINGLE + 1])
            elif b > a:
                yield scramble(np.sum(words[a:b] * WEIGHTS[: b - a], keepdims=True, dtype="u8") + np.uint64(b - a))
            else:
                yield words[:0]
