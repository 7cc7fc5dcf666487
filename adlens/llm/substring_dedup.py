"""Removal of passages that occur more than once in a corpus.

A passage of at least ``window`` words that also starts elsewhere is found with
suffix automata: an automaton of reference text gives, for every position of a
text that streams through it, how often the words ending there occur.

The reference here is the corpus itself, which no task could hold.  So each
window of words is anchored at the run of ``ANCHOR`` words in it that has the
smallest hash.  Equal windows have equal anchors, hence only texts around an
anchor that occurs twice can repeat, and each shard of anchors has automata of
its own.  Windows partition over anchors, so none is looked at twice.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored
from adlens.llm.words import batched, hash_runs, hash_words, split_words

ANCHOR = 8


def _anchored(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one anchor: the anchor's hash, first and last window."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    length = min(ANCHOR, window)
    runs = hash_runs(words, length)
    views = np.lib.stride_tricks.sliding_window_view(runs, window - length + 1)
    at = np.arange(len(views)) + views.argmin(1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return runs[at[first]].view(np.int64), first, np.r_[first[1:], len(at)] - 1


def repeated_windows(texts: Sequence[np.ndarray], window: int) -> list[np.ndarray]:
    """For each text, which of its windows occur at two places or more in all texts.

    Builds one suffix automaton of the texts, counts how often each state's
    strings end somewhere, and streams the texts through it.
    """
    edges: list[dict[int, int]] = [{}]
    length, link, ends = [0], [-1], [0]
    for number, text in enumerate(texts):
        last = 0  # each text starts at the root, so no string runs across two texts
        for word in text.tolist():
            following = edges[last].get(word)
            if following is not None and length[following] == length[last] + 1:
                last = following
                ends[last] += 1
                continue
            if following is None:
                state = len(edges)
                edges.append({})
                length.append(length[last] + 1)
                link.append(0)
                ends.append(1)
            else:
                state = -1  # known, but only as the end of something longer: split it below
            back = last
            while back != -1 and word not in edges[back]:
                edges[back][word] = state
                back = link[back]
            if back != -1:
                old = edges[back][word]
                if length[old] == length[back] + 1:
                    parent = old
                else:
                    parent = len(edges)
                    edges.append(edges[old].copy())
                    length.append(length[back] + 1)
                    link.append(link[old])
                    ends.append(0)
                    link[old] = parent
                    while back != -1 and edges[back].get(word) == old:
                        edges[back][word] = parent
                        back = link[back]
                if state == -1:
                    state = parent
                    ends[state] += 1
                else:
                    link[state] = parent
            last = state
    for state in sorted(range(1, len(edges)), key=length.__getitem__, reverse=True):
        ends[link[state]] += ends[state]
    found = []
    for text in texts:
        state, marks = 0, np.zeros(max(len(text) - window + 1, 0), bool)
        for at, word in enumerate(text.tolist(), 1 - window):
            state = edges[state][word]
            while length[link[state]] >= window:
                state = link[state]
            if at >= 0:
                marks[at] = ends[state] > 1
        found.append(marks)
    return found


def _stretches(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edge = np.diff(np.r_[0, marks.astype(np.int8), 0])
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _match_shard(window: int):
    def match(shard: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        for _, same in shard.groupby("anchor", sort=False):
            if len(same) < 2:
                continue
            # Equal stretches repeat each other as a whole; the automaton gets one of them, twice.
            texts: dict[bytes, list[int]] = {}
            for i, words in enumerate(same["words"]):
                texts.setdefault(words, []).append(i)
            docs, firsts = same["doc_id"].to_numpy(), same["first"].to_numpy()
            distinct = list(texts)
            if len(distinct) > 1:
                marks = repeated_windows([np.frombuffer(t, np.uint64) for t in distinct], window)
            else:
                marks = [np.zeros(len(distinct[0]) // 8 - window + 1, bool)]
            for text, mark in zip(distinct, marks, strict=True):
                places = texts[text]
                begin, end = _stretches(mark | (len(places) > 1))
                out += [(docs[i], firsts[i] + a, firsts[i] + b) for i in places for a, b in zip(begin, end, strict=True)]
        return pd.DataFrame(out, columns=["doc_id", "first", "last"])

    return match


def _kept(words: list[bytes], firsts: Sequence[int], lasts: Sequence[int], window: int) -> list[bytes]:
    keep = np.ones(len(words), bool)
    for a, b in zip(firsts, lasts, strict=True):
        keep[a : b + window] = False
    return [words[i] for i in np.flatnonzero(keep)]


def remove_repeats(documents: DataFrame, window: int = 50, rows_per_shard: int = 5_000, common: int = 500) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words found elsewhere too.

    ``documents`` has ``doc_id`` (unique) and ``text``.  Windows are judged on
    the input; another place in the same document counts.  Returns one row per
    document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    kept words, joined by a space) and ``kept``, those words, or null where
    nothing was removed and the text stands as it is.

    Null and empty texts have no words; texts shorter than the window keep all.
    Of documents with equal words, one stands for all in the search, as their
    long ones go as a whole.  Windows at anchors with more than ``common``
    occurrences are counted by hash instead of being gathered, so that no
    passage, however frequent, fills a task.
    """

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 1000):
            rows = []
            for key, text in zip(frame["doc_id"], frame["text"], strict=True):
                words = split_words(text, lower=False)
                digest = hashlib.sha256(b" ".join(words)).hexdigest()
                rows.append((key, len(words), digest, _anchored(hash_words(words), window)[0]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "sha256", "anchors"]).astype({"doc_id": "Int64"})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInPandas(describe, "doc_id long, n_words long, sha256 string, anchors array<long>"), "anchors")
    copies = stored(
        described.where(F.col("n_words") >= window).groupBy("sha256").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1"), "equal-texts",
    )
    # One document of each group of copies takes part in the search.
    single = described.where(F.col("n_words") >= window).join(copies, "sha256", "left").where("_first is null or _first = doc_id")
    anchors = single.select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = stored(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1"), "repeated-anchors")
    suspects = (
        anchors.distinct().join(repeated, "anchor").groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("places") <= common, F.col("anchor"))).alias("rare"),
            F.collect_list(F.when(F.col("places") > common, F.col("anchor"))).alias("frequent"),
        )
    )
    searched = stored(texts.join(suspects, "doc_id"), "suspect-texts")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 200):
            rows = []
            for key, text, rare, frequent in zip(frame["doc_id"], frame["text"], frame["rare"], frame["frequent"], strict=True):
                words = hash_words(split_words(text, lower=False))
                anchor, first, last = _anchored(words, window)
                for i in np.flatnonzero(np.isin(anchor, rare)):
                    rows.append((key, first[i], anchor[i], words[first[i] : last[i] + window].tobytes(), None))
                if len(frequent):
                    often = np.flatnonzero(np.repeat(np.isin(anchor, frequent), last - first + 1))
                    one, two = hash_runs(words, window)[often], hash_runs(words[::-1], window)[::-1][often]
                    counted = [dict(zip(("start", "one", "two"), w, strict=True)) for w in zip(often.tolist(), one.view(np.int64).tolist(), two.copy().view(np.int64).tolist(), strict=True)]
                    rows.append((key, None, None, None, counted))
            yield pd.DataFrame(rows, columns=["doc_id", "first", "anchor", "words", "windows"]).astype({"first": "Int64", "anchor": "Int64"})

    pieces = stored(
        searched.select("doc_id", "text", "rare", "frequent").mapInPandas(
            cut, "doc_id long, first int, anchor long, words binary, windows array<struct<start:int,one:long,two:long>>"
        ),
        "pieces",
    )
    gathered = pieces.where("words is not null").select("doc_id", "first", "anchor", "words")
    shards = max(1, math.ceil(gathered.count() / rows_per_shard))
    matched = gathered.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(_match_shard(window), "doc_id long, first int, last int")
    counted = pieces.where("words is null").select("doc_id", F.inline("windows"))
    often = stored(counted.groupBy("one", "two").count().where("count > 1").select("one", "two"), "frequent-windows")
    spans = matched.unionByName(
        counted.join(often, ["one", "two"]).select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))
    )
    by_document = spans.groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 1000):
            rows = []
            for key, text, firsts, lasts in zip(frame["doc_id"], frame["text"], frame["firsts"], frame["lasts"], strict=True):
                words = _kept(split_words(text, lower=False), firsts, lasts, window)
                kept = b" ".join(words)
                rows.append((key, len(words), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "_n", "_sha", "_kept"])

    shortened = stored(
        searched.select("doc_id", "text").join(by_document, "doc_id").mapInPandas(remove, "doc_id long, _n long, _sha string, _kept string"), "shortened"
    )
    whole = F.col("_copies").isNotNull()
    return (
        described.select("doc_id", "n_words", "sha256").join(copies, "sha256", "left").join(shortened, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(whole, F.col("n_words")).otherwise(F.col("n_words") - F.coalesce("_n", "n_words")).alias("n_removed"),
            F.when(whole, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("_sha", "sha256")).alias("kept_sha256"),
            F.when(whole, F.lit("")).otherwise(F.col("_kept")).alias("kept"),
        )
    )
