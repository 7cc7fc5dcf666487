"""Groups spelling variants: words that differ in one letter, the rare ones led to the frequent one.

Words with one error between them agree in one half.  So each half of a word is
matched exactly and then extended across the other half, allowing one error, in
an FM-index of the vocabulary: a sorted array of all suffixes in which every
matched string is an interval, and one letter more at its front is a step to
another interval.  An index over the words extends a back half to the left, one
over the reversed words extends a front half to the right.

Words that share a half meet in one shard, which has an index of its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.suffix_array import suffix_array
from adlens.session import stored

#: Runs of Latin letters, the accented ones of Western languages included.
LETTERS = "a-zÀ-ÿ"


def count_words(documents: DataFrame, text: str = "text", min_length: int = 6) -> DataFrame:
    """``word`` and ``n``: how often each run of at least ``min_length`` letters occurs, with A-Z lower-cased."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter[str] = Counter()
            for text in frame.iloc[:, 0]:
                if text:
                    found.update(runs.findall(text.encode().lower().decode()))  # as bytes, only A-Z change
            yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"word": object, "n": "int64"})

    return documents.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """An FM-index over distinct words, each closed by a mark on both sides."""

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer("".join(f"\0{w}" for w in words).encode("utf-32-le") + b"\0\0\0\0", np.uint32)
        self.alphabet, text = np.unique(letters, return_inverse=True)
        self.order = suffix_array(text)
        self.starts = np.flatnonzero(text == 0)
        counts = np.zeros((len(text) + 1, len(self.alphabet)), np.int32)
        counts[np.arange(1, len(text) + 1), text[self.order - 1]] = 1
        counts[np.flatnonzero(self.order == 0) + 1] = 0  # nothing stands before the text
        counts[0, 0] = 1  # the closing mark comes before no suffix, but sorts first
        #: For a row of the suffix array and a letter: the row that the suffix has with the letter in front.
        self.step = np.cumsum(counts, 0, dtype=np.int32) + np.searchsorted(text[self.order], np.arange(len(self.alphabet))).astype(np.int32)

    def within_one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of a word in ``words``, number of an indexed word) that end in the
        same ``exact`` letters and differ by one letter inserted, deleted or replaced before them."""
        letters = np.frombuffer("".join(f"\0{w}" for w in words).encode("utf-32-le"), np.uint32)
        codes = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(codes, len(self.alphabet) - 1)] == letters
        codes = np.where(known, codes, -1)
        front = np.flatnonzero(letters == 0)  # the mark before each word
        size = np.diff(np.r_[front, len(letters)]) - 1

        def extend(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Put the letter at ``at`` in front of the matched strings; a letter nowhere in the index ends the match."""
            code = codes[at]
            return self.step[low, code], np.where(code >= 0, self.step[high, code], 0)

        # Both states hold: the word, the place of the next letter, the interval.
        word = np.arange(len(words))
        place = front + size
        low, high = np.zeros(len(words), np.int32), np.full(len(words), len(self.starts), np.int32)
        bad = [np.empty((4, 0), np.int64)]
        found = []
        left = exact.copy()
        while len(word) or bad[0].shape[1]:
            fresh = []
            branching = left[word] <= 0
            if branching.any():
                w, p, lo, hi = word[branching], place[branching], low[branching], high[branching]
                row, letter = np.nonzero(self.step[hi, 1:] > self.step[lo, 1:])
                letter += 1
                lows, highs = self.step[lo[row], letter], self.step[hi[row], letter]
                fresh.append(np.stack([w[row], p[row], lows, highs]))  # one letter more
                inside = p > front[w]
                fresh.append(np.stack([w, p - 1, lo, hi])[:, inside])  # one letter less
                other = inside[row] & (codes[p[row]] != letter)
                fresh.append(np.stack([w[row], p[row] - 1, lows, highs])[:, other])  # another letter
            states = np.concatenate([*bad, *fresh], 1)
            # Extend all by their next letter; what has passed its front mark is a whole word.
            lows, highs = extend(states[1], states[2], states[3])
            alive = highs > lows
            whole = alive & (states[1] == front[states[0]])
            found.append(np.stack([states[0], lows])[:, whole])
            keep = alive & ~whole
            bad = [np.stack([states[0], states[1] - 1, lows, highs])[:, keep]]
            low, high = extend(place, low, high)
            left[word] -= 1
            keep = (high > low) & (place > front[word])
            word, place, low, high = word[keep], place[keep] - 1, low[keep], high[keep]
        asked, rows = np.unique(np.concatenate(found, 1), axis=1)
        return asked, np.searchsorted(self.starts, self.order[rows])


def _nearest(shard: pd.DataFrame) -> pd.DataFrame:
    """For each asking word of a shard: its near words counted, and the most frequent of them."""
    backwards = bool(shard["front"].iloc[0])  # front halves are matched in reversed words
    listed = shard[shard["listed"]].drop_duplicates("word")
    asking = shard[shard["asks"]]
    words, counts = listed["word"].tolist(), listed["n"].tolist()
    asked = asking["word"].tolist()
    out: dict[str, tuple[int, int, str]] = {}
    if words and asked:
        turn = slice(None, None, -1 if backwards else 1)
        pairs = WordIndex([w[turn] for w in words]).within_one_error([w[turn] for w in asked], asking["half"].to_numpy(np.int64))
        for i, j in zip(*(p.tolist() for p in pairs), strict=True):
            word, near, n = asked[i], words[j], counts[j]
            if not backwards and near.startswith(word[: len(word) // 2]):
                continue  # the front half finds this pair
            total, most, best = out.get(word, (0, 0, ""))
            out[word] = (total + 1, *min((most, best), (-n, near)))
    return pd.DataFrame([(w, *v) for w, v in out.items()], columns=["word", "n_near", "minus_n", "near"])


def _halves(word: Column, min_length: int) -> Column:
    """The halves by which words with one letter more or less, or the same number, look for ``word``."""
    size = F.length(word)
    lengths = F.filter(F.array(size - 1, size, size + 1), lambda s: s >= min_length)
    fronts = F.array_distinct(F.transform(lengths, lambda s: F.floor(s / 2).cast("int")))
    backs = F.array_distinct(F.transform(lengths, lambda s: F.ceil(s / 2).cast("int")))
    return F.concat(
        F.transform(fronts, lambda h: F.struct(F.lit(True).alias("front"), F.substring(word, F.lit(1), h).alias("key"), h.alias("half"), (h == F.floor(size / 2)).alias("asks"))),
        F.transform(backs, lambda h: F.struct(F.lit(False).alias("front"), F.substring(word, -h, h).alias("key"), h.alias("half"), (h == F.ceil(size / 2)).alias("asks"))),
    )


def group_variants(words: DataFrame, ratio: int = 5, min_length: int = 6, words_per_shard: int = 20_000) -> DataFrame:
    """Lead each word to its most frequent near word, if that is at least ``ratio`` times as frequent.

    ``words`` has distinct ``word`` and its count ``n``.  Words are near if one
    letter inserted, deleted or replaced turns one into the other.  Returns
    ``word``, ``form`` (that near word, of equally frequent ones the first in
    code-point order, or null), ``root`` (the end of the chain of forms, the word
    itself without one), ``n``, ``n_near`` and ``form_n``.

    Null words, those under ``min_length`` (2 at least) and those without a count
    are left out; other columns are ignored.  A half that more than
    ``words_per_shard`` words share gets several shards, and every word looks in
    all of them.
    """
    if ratio < 2 or min_length < 2:
        raise ValueError("ratio and min_length must be at least 2")
    vocabulary = stored(words.select("word", F.col("n").cast("long").alias("n")).where(F.length("word") >= min_length).where("n is not null"), "vocabulary")
    halves = vocabulary.select("word", "n", F.inline(_halves(F.col("word"), min_length)))
    shards = math.ceil(vocabulary.count() * 4 / words_per_shard) + 1
    shared = halves.groupBy("front", "key").agg(F.ceil(F.count(F.lit(1)) / words_per_shard).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = (
        halves.join(stored(shared, "shared-halves"), ["front", "key"], "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("part", F.explode(F.when(F.col("asks") & F.col("parts").isNotNull(), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))))
        .withColumn("listed", F.col("part") == F.col("own"))
        .withColumn("alone", F.when(F.col("parts").isNotNull(), F.col("key")))  # so no word is listed there for another half
        .withColumn("shard", F.when(F.col("parts").isNotNull(), F.col("part")).otherwise(F.pmod(F.xxhash64("key"), F.lit(shards))))
        .select("front", "alone", "shard", "word", "n", "half", "asks", "listed")
    )
    near = (
        dealt.groupBy("front", "alone", "shard").applyInPandas(_nearest, "word string, n_near long, minus_n long, near string")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))
    )
    leads = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = stored(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.minus_n")).alias("form_n"),
        ), "forms",
    )
    # Each round doubles the steps taken; counts grow by the ratio, so chains are short.
    ends = formed.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        moved = not ends.where("_moved").isEmpty()
        ends = ends.drop("_moved")
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
