"""Benchmark decontamination by greedy string tiling.

A test item leaks into a document when most of its words reappear there, in
whatever order.  Texts and items that share a run of words are joined, and each
pair is tiled: the longest run that both have and that no earlier tile touches is
marked, again and again, until none of the least length is left.  The share of
the item's words under tiles is its coverage.

Neither texts nor items pass through the driver.  A bit table of fixed size,
made from the benchmark's runs, goes to every task, so that only texts that may
hold some of them are stored and joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.storage import stored
from adlens.llm.words import batched, hash_runs, hash_words

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SPACED = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
#: The bit table has 2 ** 20 numbers of 64 bits: 8 MB, whatever the size of the benchmark.
_TABLE_BITS = 20
TILES = "array<struct<doc_word:int,item_word:int,words:int>>"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation separates them."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_SPACED).split() if text else []


def _join(doc: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions at which both arrays hold the same value."""
    order = np.argsort(item, kind="stable")
    low, high = np.searchsorted(item[order], doc, "left"), np.searchsorted(item[order], doc, "right")
    count = high - low
    d = np.repeat(np.arange(len(doc)), count)
    within = np.arange(len(d)) - np.repeat(np.cumsum(count) - count, count)
    return d, order[np.repeat(low, count) + within]


def tile(doc: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(doc word, item word, words)`` of at least ``least`` words.

    ``doc`` and ``item`` hold the Karp-Rabin hashes of their runs of ``least``
    words.  Equal runs that follow each other on one diagonal make up a longer
    match.  Of equally long matches, the first in the document is marked.
    """
    d, i = _join(doc, item)
    tiles = []
    while len(d):
        order = np.lexsort((d, d - i))
        d, i = d[order], i[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(d) != 1) | (np.diff(i) != 1)])
        lengths = np.diff(np.r_[starts, len(d)])
        best = np.lexsort((i[starts], d[starts], -lengths))[0]
        at_d, at_i, words = int(d[starts[best]]), int(i[starts[best]]), int(lengths[best]) + least - 1
        tiles.append((at_d, at_i, words))
        free = ((d + least <= at_d) | (d >= at_d + words)) & ((i + least <= at_i) | (i >= at_i + words))
        d, i = d[free], i[free]
    return tiles


def _item_runs(least: int, coverage: float):
    """Each distinct run of an item, the number of places it has, and how many places any leak must share."""

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 1000):
            parts = [pd.DataFrame({"item_key": [], "run_words": [], "run": [], "places": [], "needed": []})]
            for key, text in zip(frame["item_key"], frame["item_text"], strict=True):
                words = hash_words(plain_words(text))
                if len(words):
                    length = min(least, len(words))
                    run, places = np.unique(hash_runs(words, length).view(np.int64), return_counts=True)
                    # A tile of n words holds at least n / length runs.
                    needed = max(1, math.ceil(coverage * len(words) / length - 1e-9))
                    parts.append(pd.DataFrame({"item_key": key, "run_words": length, "run": run, "places": places, "needed": needed}))
            yield pd.concat(parts[1:] or parts)

    return runs


def _bit_table(runs: DataFrame) -> np.ndarray:
    """A table with the bits of all runs set: the high bits of a run choose the number, its low 6 bits the bit."""
    rows = (
        runs.groupBy(F.shiftrightunsigned("run", 64 - _TABLE_BITS).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(run & 63 as int)))").alias("bits")).toPandas()
    )
    table = np.zeros(2**_TABLE_BITS, np.uint64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _texts_with_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """``(text_key, text, runs)`` of each distinct text that may hold runs of the benchmark."""
    lengths = sorted(r[0] for r in runs.select("run_words").distinct().collect())  # at most the least length
    table = documents.sparkSession.sparkContext.broadcast(_bit_table(runs))

    def holding(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = table.value
        for frame in batched(frames, 1000):
            found = []
            for text in frame["text"]:
                words = hash_words(plain_words(text))
                run = np.concatenate([np.empty(0, np.uint64), *(hash_runs(words, n) for n in lengths)])
                known = bits[run >> np.uint64(64 - _TABLE_BITS)] >> (run & np.uint64(63)) & np.uint64(1)
                run = run[known == 1]
                if len(run):
                    found.append((text, np.unique(run).view(np.int64)))
            yield pd.DataFrame(found, columns=["text", "runs"])

    held = documents.where("text is not null").select("text").mapInPandas(holding, "text string, runs array<long>")
    return held.withColumn("text_key", F.md5("text")).dropDuplicates(["text_key"])


def _tiled(least: int, coverage: float):
    def tiled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 1000):
            found = []
            for row in frame.itertuples():
                item = hash_words(plain_words(row.item_text))
                length = min(least, len(item))
                tiles = tile(hash_runs(hash_words(plain_words(row.text)), length), hash_runs(item, length), length)
                share = sum(words for _, _, words in tiles) / len(item)
                if share >= coverage:
                    named = [{"doc_word": d, "item_word": i, "words": n} for d, i, n in tiles]
                    found.append((row.text_key, row.item_key, share, named))
            yield pd.DataFrame(found, columns=["text_key", "item_key", "coverage", "tiles"])

    return tiled


def leaks_by_text(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.6, least: int = 5) -> DataFrame:
    """``(text_key, item_id, coverage, tiles)`` for each distinct text and each item that leaks into it.

    ``text_key`` is the text's MD5 digest.  ``benchmark`` has ``item_id`` and
    ``text``.  An item leaks when tiles of at least ``least`` words cover at least
    ``coverage`` of its words; an item with fewer words has to appear as a whole.
    Null texts, texts without words and items without an id never match.  An
    item id that repeats is tested with each of its different texts.
    """
    items = stored(
        benchmark.where("item_id is not null and text is not null")
        .select("item_id", F.col("text").alias("item_text"), F.md5("text").alias("item_key")).distinct(), "benchmark-items",
    )
    item_texts = items.select("item_key", "item_text").distinct()
    runs = stored(
        item_texts.mapInPandas(_item_runs(least, coverage), "item_key string, run_words int, run long, places long, needed long"), "benchmark-runs"
    )
    texts = stored(_texts_with_runs(documents, runs), "texts-with-runs")
    held = texts.select("text_key", F.explode("runs").alias("run"))
    # A leak shares ``needed`` places, so an item's most common runs with fewer places than that can stay out of the join.
    common_first = Window.partitionBy("item_key").orderBy(F.desc("texts"), "run")
    joined = (
        runs.join(held.groupBy("run").agg(F.count(F.lit(1)).alias("texts")), "run", "left").fillna(0, ["texts"])
        .withColumn("so_far", F.sum("places").over(common_first)).where("so_far >= needed and texts > 0").select("run", "item_key")
    )
    pairs = held.join(stored(joined, "joined-runs"), "run").select("text_key", "item_key").distinct()
    found = (
        pairs.join(texts.select("text_key", "text"), "text_key").join(item_texts, "item_key")
        .mapInPandas(_tiled(least, coverage), f"text_key string, item_key string, coverage double, tiles {TILES}")
    )
    return stored(found.join(items.select("item_id", "item_key"), "item_key").select("text_key", "item_id", "coverage", "tiles"), "leaks")


def leak_report(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.6, least: int = 5) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``coverage`` and the ``tiles``."""
    leaks = leaks_by_text(documents, benchmark, coverage, least)
    return documents.select("doc_id", F.md5("text").alias("text_key")).join(leaks, "text_key").drop("text_key")


def clean_documents(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.6, least: int = 5) -> DataFrame:
    """The documents into which no item leaks, with their columns as they were."""
    leaked = leaks_by_text(documents, benchmark, coverage, least).select(F.col("text_key").alias("_leaked")).distinct()
    return documents.join(leaked, F.md5(documents["text"]) == F.col("_leaked"), "left_anti")
