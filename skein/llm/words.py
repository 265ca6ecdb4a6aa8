"""Words of many texts at once, as 64-bit hashes.

A batch of texts is one run of UTF-8 bytes. Where words begin and end follows from the class of
each byte, and a word's hash from prefix sums over the bytes, so there is no loop over words.
A-Z and a-z count as equal. The classes treat all bytes of non-ASCII characters alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a longer text is taken alone. Working arrays take some 80 times as much memory.
CHUNK_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_PLACES = np.random.default_rng(8).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
SYMBOLS = ~ALPHANUMERIC & SPACED
SYMBOLS[[*range(33), 127]] = False

_kept_powers: list[np.ndarray] = []


def _powers(n: int) -> np.ndarray:
    """Powers of the base and of its inverse. Those for a chunk of usual size are kept, longer tables aren't."""
    if _kept_powers and n <= _kept_powers[0].shape[1]:
        return _kept_powers[0]
    steps = np.ones((2, max(n, CHUNK_BYTES + 1)), dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
    powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    if n <= CHUNK_BYTES + 1:
        _kept_powers[:] = [powers]
    return powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more for the end). Null counts as empty."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    run = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, dtype=np.uint8)
    return run, at - at[0]


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CHUNK_BYTES bytes; each holds one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def hashed_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of the texts, and how many words come before each text (one more for all)."""
    words, begins, _ = placed_words(data, offsets, word_bytes)
    return words, np.searchsorted(begins, offsets - offsets[0])


def placed_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word of the texts, and where it begins and ends, counted from the first text's begin."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = word_bytes[data]
    fresh = np.zeros(n + 1, dtype=bool)  # a text begins here, so no word goes on
    fresh[offsets] = True
    follows = np.zeros(n + 1, dtype=bool)
    follows[1:n] = inside[:-1] & ~fresh[1:n]
    begins = np.flatnonzero(inside & ~follows[:n])
    goes_on = np.zeros(n, dtype=bool)
    goes_on[:-1] = inside[1:] & ~fresh[1:n]
    ends = np.flatnonzero(inside & ~goes_on) + 1
    powers = _powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers[0, :n], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * powers[1, begins]), begins, ends


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by the first of them; also of those that cross texts."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size * 0x51ED27, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + n] * _PLACES[i]
    return mix(total)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin (one more for the end).

    A text of fewer words has its whole word sequence as its only shingle, one without words none.
    """
    counts = np.diff(bounds)
    hashed = runs(words, size)
    short = {k: runs(words, k) for k in range(1, size) if (counts == k).any()}
    parts = [
        np.unique(hashed[a : a + n - size + 1]) if n >= size else short[n][a : a + 1] if n else hashed[:0]
        for a, n in zip(bounds[:-1].tolist(), counts.tolist())
    ]
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    return np.concatenate(parts) if parts else hashed[:0], np.concatenate([[0], np.cumsum(sizes)])


class Lookup:
    """Finds which hashes are among some keys; a bitmap rules most of them out."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes, and the number of the key at each."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        if not len(self.keys):
            return at, at
        which = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[which] == hashes[at]
        return at[same], which[same]
