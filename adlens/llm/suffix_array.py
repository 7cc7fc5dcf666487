"""Suffix arrays by induced sorting, and common prefixes in text order, with numpy.

A suffix is *larger* if it sorts after the one that starts a symbol later, else
*smaller*.  Sorting only the leftmost smaller suffix of every run is enough: a
scan over the buckets (suffixes by first symbol) puts the larger ones in order,
a scan back the smaller ones.  The same two scans sort the substrings between
leftmost positions, which get numbers as names.  Names that repeat are sorted
recursively, by the names of ever longer substrings.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, wanted: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All positions marked in ``wanted``, sorted, given in order the other positions they follow from.

    A position follows from the one after it.  Within a bucket, wanted positions
    come before seeds.
    """
    buckets = int(text.max()) + 1
    sizes, seed_ends = np.bincount(text[wanted], minlength=buckets), np.cumsum(np.bincount(text[seeds], minlength=buckets))
    free = np.cumsum(sizes) - sizes
    starts, seed_starts = free.copy(), np.r_[0, seed_ends[:-1]]
    out = np.zeros(sizes.sum(), np.int32)
    bucket_before = np.r_[-1, np.where(wanted[:-1], text[:-1], -1)].astype(np.int16 if buckets < 2**15 else np.int32)

    def place(scanned: np.ndarray) -> None:
        """Append the wanted positions just before ``scanned`` to their buckets."""
        symbols = bucket_before[scanned]
        found = symbols >= 0
        symbols, positions = symbols[found], scanned[found] - 1
        counts = np.bincount(symbols, minlength=buckets)
        slots = np.arange(len(positions)) + np.repeat(free - np.cumsum(counts) + counts, counts)
        out[slots] = positions[np.argsort(symbols, kind="stable")]
        free[:] += counts

    for b in range(buckets):
        done = starts[b]
        while done < free[b]:  # a run of one symbol adds to the bucket being scanned
            begin, done = done, free[b]
            place(out[begin:done])
        if seed_starts[b] < seed_ends[b]:
            place(seeds[seed_starts[b] : seed_ends[b]])
    return out


def _both_ways(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Larger and smaller suffixes, each sorted, from leftmost smaller ones in order.

    The closing symbol follows from nothing and is left out.
    """
    larger = _induce(text, ~smaller, seeds)
    return larger, _induce(text.max() - text, np.r_[smaller[:-1], False], larger[::-1])[::-1]


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For sorted leftmost positions, a number that grows where the substring changes.

    A substring runs up to and including the next leftmost position.
    """
    length = np.ones(len(text), np.int32)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    size = length[order]
    changed = np.r_[True, size[1:] != size[:-1]]
    equal = np.flatnonzero(~changed)
    for offset in range(int(size.max())):
        equal = equal[size[equal] > offset]
        if not len(equal):
            break
        differs = text[order[equal] + offset] != text[order[equal - 1] + offset]
        changed[equal[differs]] = True
        equal = equal[~differs]
    return np.cumsum(changed) - 1


def _sorted_names(names: np.ndarray, span: int = 1) -> np.ndarray:
    """Suffixes of a string of names in order; each name stands for ``span`` of the first ones."""
    order = np.argsort(names)
    ranked = names[order]
    if (ranked[1:] != ranked[:-1]).all():
        return order
    pairs = names * (ranked[-1] + 2)
    pairs[:-span] += names[span:] + 1
    order = np.argsort(pairs)
    ranked = pairs[order]
    longer = np.empty_like(names)
    longer[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
    return _sorted_names(longer, 2 * span)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in order.

    Symbols are small non-negative integers, such as bytes: the largest one
    decides the number of buckets.  A suffix that is a prefix of another comes
    first.
    """
    if not len(text):
        return np.empty(0, np.int32)
    text = np.r_[text.astype(np.int32) + 1, np.int32(0)]  # 0 closes the text
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.ones(len(text), bool)  # equal neighbours share the type of the next change
    smaller[:-1] = np.repeat(text[change] < text[change + 1], np.diff(np.r_[-1, change]))
    leftmost = np.flatnonzero(smaller & ~np.r_[True, smaller[:-1]]).astype(np.int32)
    order = leftmost[np.argsort(text[leftmost], kind="stable")]
    if len(leftmost) > 1:
        guess = _both_ways(text, smaller, order)[1]
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = np.r_[leftmost[-1], guess[is_leftmost[guess]]]
        named = np.empty(len(text), np.int64)
        named[order] = _names(text, leftmost, order)
        order = leftmost[_sorted_names(named[leftmost])]
    larger, rest = _both_ways(text, smaller, order)
    buckets = np.r_[text[larger] * 2, text[rest] * 2 + 1]  # larger suffixes come first in a bucket
    return np.r_[larger, rest][np.argsort(buckets, kind="stable")]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For every position of a ``uint8`` text, the suffix sorted just before it (-1: none) and how many bytes they share.

    Both are in text order; lengths stop at ``most``.  A position shares at least
    one byte less than the position before it does, so each goes on from what the
    last one found.  Every 32nd position starts a chain of its own, and all
    chains advance together, eight bytes at a time.
    """
    n, stride = len(text), 32
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int32)
    eights = np.ndarray(n + most, "<u8", np.r_[text, np.zeros(most + 8, np.uint8)], strides=(1,)).copy()
    last = np.zeros(-(-n // stride), np.int32)
    for step in range(min(stride, n)):
        at = np.arange(step, n, stride, dtype=np.int32)
        other = before[at]
        longest = np.where(other >= 0, np.minimum(most, n - np.maximum(at, other)), 0)
        found = np.clip(last[: len(at)] - 1, 0, longest)
        growing = np.flatnonzero(found < longest)
        while len(growing):
            reach = found[growing]
            differ = eights[at[growing] + reach] ^ eights[other[growing] + reach]
            whole = differ == 0
            found[growing[whole]] += 8
            part, differ = growing[~whole], differ[~whole]
            for size in range(1, 8):
                found[part] += differ & np.uint64(2 ** (8 * size) - 1) == 0
            growing = growing[whole]
            growing = growing[found[growing] < longest[growing]]
        found = np.minimum(found, longest)
        shared[at] = found
        last[: len(at)] = found
    return before, shared
