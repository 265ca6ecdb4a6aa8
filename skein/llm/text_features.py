"""Texts as sets of hashed features, and linear models over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from skein.llm.words import ALPHANUMERIC, SYMBOLS, chunks, hashed_words, runs, text_bytes

FEATURE_BITS = 20


def numbered(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def word_and_skip_grams(words: np.ndarray) -> list[np.ndarray]:
    """Single words, neighbouring pairs, and pairs with one word between them."""
    found = [numbered(words, 1)]
    if len(words) > 1:
        found.append(numbered(runs(words, 2), 2))
    if len(words) > 2:
        found.append(numbered(words[:-2] * np.uint64(3) + words[2:], 3))
    return found


def batch_features(
    texts: pa.Array, of_words: Callable[[np.ndarray], list[np.ndarray]], shape: bool = False
) -> Iterator[np.ndarray]:
    """The different feature numbers of each text. ``shape`` adds how it is written: marks, capitals, repetition."""
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        at = offsets[first : last + 1]
        words, bounds = hashed_words(data, at, ALPHANUMERIC)
        if shape:
            marks, mark_bounds = hashed_words(data, at, SYMBOLS)
            block = data[at[0] : at[-1]]
            capitals = np.concatenate([[0], np.cumsum((block >= 65) & (block <= 90))])[at - at[0]]
        for i in range(last - first):
            own = words[bounds[i] : bounds[i + 1]]
            parts = of_words(own)
            if shape:
                signs = marks[mark_bounds[i] : mark_bounds[i + 1]]
                n, size = max(len(own), 1), max(int(at[i + 1] - at[i]), 1)
                shares = (len(np.unique(own)) / n, len(signs) / n, int(capitals[i + 1] - capitals[i]) / size)
                bins = np.array([16 * k + min(int(8 * share), 15) for k, share in enumerate(shares)], dtype=np.uint64)
                parts = [*parts, numbered(signs, 4), numbered(bins * np.uint64(0xD6E8FEB86659FD93), 5)]
            yield np.unique(np.concatenate(parts))


def feature_lists(features: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in features])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *features]), pa.int32()))
