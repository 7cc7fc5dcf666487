"""Words and word hashes of texts, as numpy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None, lower: bool) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form
    feed and carriage return, as UTF-8; ``lower`` changes A-Z only."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    values = np.empty(len(words), object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive word hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _FACTOR + words[i : i + count]
    return _mix(total)


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's lower-cased ``length``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    words = hash_words(split_words(text, lower=True))
    if not len(words):
        return words
    return np.unique(hash_runs(words, min(length, len(words))))


def batched(frames: Iterable[pd.DataFrame], rows: int) -> Iterable[pd.DataFrame]:
    """The same rows in frames of at most ``rows``."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]
