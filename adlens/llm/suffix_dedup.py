"""Removal of byte strings that occur more than once in a corpus, with suffix arrays.

In the suffix array of a text, the two neighbours of a suffix share the longest
prefixes with it.  So a string of ``length`` bytes starts elsewhere too exactly
where a neighbour shares ``length`` bytes.

One array over a whole corpus would fit no task, so the text is dealt to shards
that can be judged alone.  Each string of ``length`` bytes belongs to the run of
``ANCHOR`` bytes in it with the smallest hash, its anchor.  Equal strings have
equal anchors, hence meet in one shard.  Only stretches of text whose anchor
occurs twice are gathered, and equal stretches only once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.suffix_array import common_prefixes, suffix_array
from adlens.llm.words import batched
from adlens.session import stored

ANCHOR = 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STRETCHES = "array<struct<anchor:long,content:long,first:int,last:int>>"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _FACTOR
    return h ^ (h >> np.uint64(29))


def _hash_runs(data: bytes, size: int) -> np.ndarray:
    """A hash for each run of ``size`` bytes; ``size`` is 8 times a power of two."""
    hashes = np.empty(len(data) - 7, np.uint64)
    for i in range(8):
        hashes[i::8] = np.frombuffer(data, "<u8", (len(data) - i) // 8, i)
    hashes, width = _mix(hashes), 8
    while width < size:
        hashes, width = _mix(hashes[:-width] * _FACTOR + hashes[width:]), 2 * width
    return hashes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - width + span], values[width - span :])


def _stretches(data: bytes, length: int) -> dict[str, np.ndarray]:
    """Consecutive strings of ``length`` bytes with one anchor: its hash, a hash of
    the bytes they span, and where the first and the last string start."""
    size = ANCHOR
    while size > length:
        size //= 2
    runs = _hash_runs(data, size)
    least = _smallest(runs, length - size + 1)
    # The anchor is the leftmost of equal runs: another one once it drops out of the string.
    moved = (least[1:] != least[:-1]) | (runs[: len(least) - 1] == least[:-1])
    first = np.flatnonzero(np.r_[True, moved])
    last = np.r_[first[1:], len(least)] - 1
    content = (last - first).astype(np.uint64)
    for offset in range(0, 2 * length, size):  # these runs cover the stretch
        content = _mix(content * _FACTOR + runs[np.minimum(first + offset, last + length - size)])
    return {"anchor": least[first].view(np.int64), "content": content.view(np.int64), "first": first, "last": last}


def repeated_strings(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes start at two places or more in all texts."""
    joined = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)  # no UTF-8 text holds this byte
    order = suffix_array(joined)
    before, shared = common_prefixes(joined, order, length)
    at = np.flatnonzero(shared >= length)
    repeated = np.zeros(len(joined), bool)
    repeated[at] = repeated[before[at]] = True
    ends = np.cumsum([len(t) + 1 for t in texts])
    return [repeated[end - len(t) - 1 : end - length] for t, end in zip(texts, ends, strict=True)]


def _spans(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edge = np.diff(np.r_[0, marks.astype(np.int8), 0])
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def remove_repeated_bytes(documents: DataFrame, length: int = 200, bytes_per_shard: int = 2_000_000, common: int = 4_000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    ``documents`` has ``doc_id`` and ``text``, taken as UTF-8; ``length`` is 8 at
    least.  Strings lie within one document and are judged on the input; another
    place in the same document counts.  Returns one row per row of ``documents``:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``kept``, the remaining bytes, or null where nothing was
    removed and the text stands as it is.

    Null and empty texts have no bytes; texts shorter than ``length`` keep all.
    Repeated rows count as documents of their own, as do rows without ``doc_id``;
    two different texts may not share a ``doc_id``.  Other columns are ignored.
    An anchor with more than ``common`` different stretches would fill a shard,
    so strings there are matched by a 128-bit hash of all their bytes.

    Joins with tables that grow with the corpus are merge joins at every size.
    """
    if length < 8:
        raise ValueError("length must be at least 8")

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 500):
            rows = []
            for key, row, text in zip(frame["doc_id"], frame["row"], frame["text"], strict=True):
                data = text.encode()
                found = _stretches(data, length) if len(data) >= length else {}
                spelt = [dict(zip(found, s, strict=True)) for s in zip(*(v.tolist() for v in found.values()), strict=True)]
                rows.append((key, row, len(data), hashlib.sha256(data).hexdigest(), spelt))
            yield pd.DataFrame(rows, columns=["doc_id", "row", "n_bytes", "sha256", "stretches"]).astype({"doc_id": "Int64"})

    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("row"), text.alias("text"))
    described = stored(texts.mapInPandas(describe, f"doc_id long, row long, n_bytes long, sha256 string, stretches {_STRETCHES}"), "stretches")
    places = described.select("row", F.inline("stretches"))
    repeated = stored(places.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    suspects = stored(places.join(repeated.hint("merge"), "anchor"), "suspect-stretches")
    kinds = stored(
        suspects.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("row", "first", "last")).alias("at")), "stretch-kinds"
    )
    variety = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # Of equal stretches one is cut out.
    wanted = kinds.join(variety, "anchor").groupBy("at.row").agg(
        F.collect_list(F.struct("anchor", "content", "at.first", "at.last", (F.col("kinds") > common).alias("frequent"))).alias("wanted")
    )
    doubtful = suspects.select("row").distinct().join(wanted, "row", "left")
    searched = stored(texts.select("row", "text").join(doubtful.hint("merge"), "row").dropDuplicates(["row"]), "suspect-texts")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 200):
            rows = []
            for text, wanted in zip(frame["text"], frame["wanted"], strict=True):
                data = text.encode()
                for w in wanted:
                    piece, windows = data[w["first"] : w["last"] + length], None
                    if w["frequent"]:
                        windows = [hashlib.blake2b(piece[i : i + length], digest_size=16).digest() for i in range(len(piece) - length + 1)]
                        piece = None
                    rows.append((w["anchor"], w["content"], piece, windows))
            yield pd.DataFrame(rows, columns=["anchor", "content", "piece", "windows"])

    pieces = stored(
        searched.where("wanted is not null").select("text", "wanted").mapInPandas(cut, "anchor long, content long, piece binary, windows array<binary>"), "pieces"
    )

    def judge(shard: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for anchor, content, marks in zip(shard["anchor"], shard["content"], repeated_strings(list(shard["piece"]), length), strict=True):
            rows += [(anchor, content, a, b) for a, b in zip(*_spans(marks), strict=True)]
        return pd.DataFrame(rows, columns=["anchor", "content", "a", "b"])

    gathered = pieces.where("piece is not null").select("anchor", "content", "piece")
    total = gathered.agg(F.coalesce(F.sum(F.octet_length("piece")), F.lit(0))).first()[0]
    shards = math.ceil(total / bytes_per_shard) + 1
    sorted_out = gathered.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(judge, "anchor long, content long, a int, b int")
    windows = pieces.where("piece is null").select("anchor", "content", F.posexplode("windows").alias("a", "window"))
    often = windows.groupBy("window").count().where("count > 1").select("window")
    counted = windows.join(often, "window").select("anchor", "content", "a", F.col("a").alias("b"))
    whole = kinds.where("places > 1").select("anchor", "content", F.lit(0).alias("a"), (F.col("at.last") - F.col("at.first")).alias("b"))
    marks = stored(whole.unionByName(sorted_out).unionByName(counted), "repeated-strings")
    spans = suspects.join(marks.hint("merge"), ["anchor", "content"]).groupBy("row").agg(
        F.collect_set(F.struct((F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b")).alias("b"))).alias("spans")
    )

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 500):
            rows = []
            for row, text, spans in zip(frame["row"], frame["text"], frame["spans"], strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, [s["a"] for s in spans], 1)
                np.add.at(edges, [s["b"] + length for s in spans], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = data[~gone].tobytes()
                rows.append((row, int(gone.sum()), len(_spans(gone)[0]), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["row", "removed", "spans", "sha", "kept"])

    shortened = stored(
        searched.select("row", "text").join(spans.hint("merge"), "row").mapInPandas(remove, "row long, removed long, spans long, sha string, kept binary"), "shortened"
    )
    return described.select("doc_id", "row", "n_bytes", "sha256").join(shortened, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("sha", "sha256").alias("kept_sha256"),
        "kept",
    )
