"""Jaccard join of documents on word shingles, by a blocked sparse matrix product.

The documents are the rows of a sparse incidence matrix, the shingles its
columns.  Two documents share as many shingles as the product of the matrix with
its transpose says.  That product is only worked out where it can matter:

* Equal sets are one row, whatever the number of copies.
* Sizes bound the overlap: similar sets share at least a fixed part of either,
  so among each set's rarest shingles, up to a number that follows from its
  size, at least one is shared.  Only documents that share such a shingle are
  candidates for each other.
* Candidates first compare short sketches of their sets, which give a lower bound
  for the number of shingles that only one of two sets has.  Pairs that pass,
  joined, give groups outside of which no pair can be similar.  A rare passage in
  two otherwise different documents joins nothing, so groups don't chain.
* Groups are cut into blocks by size and hash.  Pairs of blocks of compatible
  sizes are multiplied in tasks of their own, a bounded number of columns at a
  time; pairs below the bound are discarded there, and what leaves a task grows
  with its documents, not with their pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored
from adlens.llm.words import batched, shingle_set
from adlens.operators.components import connected_components

COLUMNS_AT_ONCE = 4096
#: Sets up to this size hand in all their shingles as candidates for the rarest.
SMALL_SET = 64
#: Sketches that meet in one comparison, and numbers compared at a time.
SKETCHES_AT_ONCE = 2048
NUMBERS_AT_ONCE = 2**22


def _least_overlap(size, percent: int):
    """The smallest overlap that a set of this size has with any similar set."""
    return -(-percent * size // 100)


def _sampled_below(percent: int) -> int:
    """Shingle hashes below this take part in the count of how common shingles are.

    They have to be more than the share by which similar sets may differ.
    """
    share = min(1.0, 1.4 * (100 - percent) / 100)
    return min(2**63 - 1, int(-(2**63) + share * 2**64))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The size of a set, then one bit for each of as many bins as it has shingles, or up to twice that.

    A bit tells whether its bin holds an odd number of shingles.  Two sketches
    differ in no more bits than there are shingles in only one of the sets.
    """
    bins = 64 * 2 ** max(0, math.ceil(math.log2(max(1, len(shingles)) / 64)))
    odd = np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.concatenate([np.array([len(shingles)], np.uint64), np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)])


def _describe(words: int, percent: int):
    cut = _sampled_below(percent)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 1000):
            rows = []
            for key, text in zip(frame["doc_id"], frame["text"], strict=True):
                shingles = shingle_set(text, words)
                n = len(shingles)
                digest = np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64)
                signed = np.sort(shingles.view(np.int64))
                sampled = int(np.searchsorted(signed, cut))
                if n <= SMALL_SET or sampled < n - _least_overlap(n, percent) + 1:
                    given = signed
                else:
                    given = signed[:sampled]
                rows.append((key, n, sampled, digest[0], digest[1], given, _sketch(shingles).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sampled", "set_a", "set_b", "given", "sketch"]).astype({"doc_id": "Int64"})

    return describe


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``group`` of every set that may be similar to another one."""
    cut = F.lit(_sampled_below(percent))
    given = sets.select("doc_id", F.explode("given").alias("shingle"))
    common = stored(given.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1"), "common-shingles")
    shared = (
        given.join(common, "shingle").groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("shingle") >= cut).alias("late"), "docs", "shingle"))).alias("shared"))
    )
    sizes = sets.select("doc_id", "n_shingles", "sampled", F.size("given").alias("n_given"))
    # Shingles are ordered by (late, docs, hash).  Those of one document alone come first in
    # either part; they can't be shared but take up places among the rarest.
    early = F.size(F.filter("shared", lambda s: ~s["late"]))
    rarest = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    placed = (
        shared.join(sizes, "doc_id")
        .withColumns({"_early": F.col("sampled") - early, "_all": F.col("n_given") - F.size("shared"), "_rarest": rarest})
        .select("doc_id", F.explode(F.filter(
            "shared", lambda s, i: i + F.when(s["late"], F.col("_all")).otherwise(F.col("_early")) < F.col("_rarest")
        )).alias("s"))
        .select("doc_id", F.col("s.shingle").alias("shingle"))
    )
    placed = stored(placed, "rare-shingles")
    near = _near_sketches(placed, sets.select("doc_id", "n_shingles", F.col("sketch").alias("content")), percent)
    return connected_components(sets.sparkSession, near).select(F.col("id").alias("doc_id"), F.col("component").alias("group"))


def _near_sketches(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``src`` and ``dst``: links that join all sets which share a shingle of ``placed`` and have similar sketches."""
    # Near copies share many shingles, most of them with the same documents.  One shingle stands
    # for all that have the same documents, known by four sums of 32 bits each.
    hashes = [F.xxhash64("doc_id"), F.xxhash64(F.lit(1), "doc_id")]
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit(2**32 - 1)), F.shiftrightunsigned(h, 32))]
    sums = [F.sum(half).alias(f"sum_{i}") for i, half in enumerate(halves)]
    sharers = placed.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), *sums).where("docs > 1")
    standing = sharers.groupBy("docs", *[f"sum_{i}" for i in range(len(sums))]).agg(F.min("shingle").alias("shingle"))
    members = stored(
        placed.join(stored(standing.select("shingle"), "standing-shingles"), "shingle")
        .join(sets.select("doc_id", "n_shingles"), "doc_id")
        .select(F.col("shingle").alias("group"), "doc_id", "n_shingles", F.lit(1).alias("copies")),
        "sharers",
    )
    found = _compared(_tiles(members, percent, SKETCHES_AT_ONCE), sets.select("doc_id", "content"), _similar_sketches(percent))
    return found.select(F.col("root").alias("src"), F.col("doc_id").alias("dst")).distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared elements of every pair of sets, adding up blocks of columns."""
    tokens = np.concatenate([*left, *right])
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    keep = count[column] > 1  # a shingle of one set can't be shared
    row, column = row[keep], column[keep]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, (start, start + COLUMNS_AT_ONCE))
        block = np.zeros((len(left) + len(right), COLUMNS_AT_ONCE), np.float32)
        block[row[low:high], column[low:high] - start] = 1
        total += block[: len(left)] @ block[len(left) :].T
    return total.astype(np.int64)


def _stars(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that links reach."""
    root = ids.copy()
    while True:
        near = np.where(links, root[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
        better = np.minimum(root, near)
        if (better == root).all():
            return root
        root = better


def _similar(percent: int):
    """Links between similar sets of one tile."""

    def linked(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        shared = _overlaps(a, b)
        sizes = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :]
        return 100 * shared >= percent * (sizes - shared)

    return _links_in_tile(linked)


def _similar_sketches(percent: int):
    """Links between the sets of one tile whose sketches don't rule out that they are similar."""

    def linked(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([s[0] for s in a], np.int64)[:, None] + np.array([s[0] for s in b], np.int64)[None, :]
        return (100 + percent) * _different_bits(a, b) <= (100 - percent) * sizes

    return _links_in_tile(linked)


def _different_bits(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The bits in which every pair of sketches differs; the longer one is folded to the length of the shorter."""

    def by_length(sketches: list[np.ndarray]) -> dict[int, np.ndarray]:
        lengths = np.array([len(s) - 1 for s in sketches])
        return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}

    def folded(sketches: list[np.ndarray], rows: np.ndarray, length: int) -> np.ndarray:
        return np.bitwise_xor.reduce(np.stack([sketches[i][1:] for i in rows]).reshape(len(rows), -1, length), axis=1)

    total = np.zeros((len(left), len(right)), np.int64)
    for n, rows in by_length(left).items():
        for m, columns in by_length(right).items():
            a, b = folded(left, rows, min(n, m)), folded(right, columns, min(n, m))
            step = max(1, NUMBERS_AT_ONCE // b.size)
            for start in range(0, len(a), step):
                differ = np.bitwise_count(a[start : start + step, None, :] ^ b[None, :, :]).sum(2, dtype=np.int64)
                total[np.ix_(rows[start : start + step], columns)] = differ
    return total


def _links_in_tile(linked: Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]):
    """Links inside one tile; ``side`` 0 and 1 are its two blocks, 2 a whole group."""

    def links_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        out = []
        tile = tile.sort_values("group", kind="stable")
        group, every_id, every_copies, every_side = (tile[c].to_numpy(np.int64) for c in ("group", "doc_id", "copies", "side"))
        content = [np.frombuffer(s, np.uint64) for s in tile["content"]]
        ends = [*(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for start, end in zip([0, *ends], ends, strict=False):
            sets, ids, copies, side = (x[start:end] for x in (content, every_id, every_copies, every_side))
            if side[0] == 2:
                links = linked(sets, sets)
                np.fill_diagonal(links, False)
            else:
                first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
                links = np.zeros((len(ids), len(ids)), bool)
                if len(first) and len(second):
                    across = linked([sets[i] for i in first], [sets[i] for i in second])
                    links[np.ix_(first, second)] = across
                    links[np.ix_(second, first)] = across.T
            some = links.any(1)
            if some.any():
                out.append(pd.DataFrame({"doc_id": ids[some], "root": _stars(links, ids)[some], "links": (links @ copies)[some]}))
        return pd.concat(out) if out else pd.DataFrame({"doc_id": [], "root": [], "links": []})

    return links_in_tile


def _compared(tiles: DataFrame, contents: DataFrame, links_in_tile: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """``doc_id``, ``root`` and ``links`` from every tile, with what is compared in the column ``content``."""
    return (
        tiles.join(contents, "doc_id").groupBy("a", "b", F.when(F.col("b") != -1, F.col("group")).alias("g"))
        .applyInPandas(links_in_tile, "doc_id long, root long, links long")
    )


def _tiles(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Each candidate once for every tile that it takes part in.

    Groups of up to ``block`` sets are one tile, and several small ones share a
    task.  Larger groups are cut into bands of sizes, so wide that similar sets
    lie in one or in neighbouring bands, and bands by hash into blocks.
    """
    width = math.log(100 / percent) * 1.001 if percent < 100 else 1.0
    banded = members.withColumn("band", F.floor(F.log(F.col("n_shingles").cast("double")) / width))
    counts = stored(banded.groupBy("group", "band").agg(F.count(F.lit(1)).alias("sets")), "bands")
    totals = counts.groupBy("group").agg(F.sum("sets").alias("total"))
    small_sets = totals.where(F.col("total") <= block).agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    tasks = max(1, math.ceil(small_sets / block))
    whole = stored(totals.where((F.col("total") > 1) & (F.col("total") <= block)).select("group"), "small-groups")
    small = banded.join(whole, "group").select(
        "group", "doc_id", "copies", F.lit(2).alias("side"), F.pmod(F.xxhash64("group"), F.lit(tasks)).alias("a"), F.lit(-1).cast("long").alias("b")
    )

    large = counts.join(totals.where(F.col("total") > block), "group").withColumn("blocks", F.ceil(F.col("sets") / block).cast("int"))
    near = large.select("group", (F.col("band") + 1).alias("band"), F.col("blocks").alias("below"))
    far = large.select("group", (F.col("band") - 1).alias("band"), F.col("blocks").alias("above"))
    around = stored(
        large.join(near, ["group", "band"], "left").join(far, ["group", "band"], "left").fillna(0, ["below", "above"])
        .select("group", "band", "blocks", "below", "above"), "blocks",
    )

    def name(band: Column, place: Column) -> Column:
        """One number for a block: its band in the upper half, its place there in the lower."""
        return band * F.lit(2**32) + place

    own = name(F.col("band"), F.pmod(F.xxhash64("doc_id"), F.col("blocks")))

    def others(shift: int, count: str) -> Column:
        places = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: name(F.col("band") + shift, i))

    cut = (
        banded.join(around, ["group", "band"]).withColumn("own", own)
        .withColumn("other", F.explode(F.concat(others(-1, "below"), others(0, "blocks"), others(1, "above"))))
        .select(
            "group", "doc_id", "copies",
            F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
            F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        )
    )
    return small.unionByName(cut)


def join_similar(documents: DataFrame, words: int = 5, percent: int = 80, block: int = 512) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Two documents of ``documents`` (``doc_id``, ``text``) link when their shared
    shingles are at least ``percent`` percent of all that either has.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links reach) and ``links``, the number of other
    documents linked with it.

    A text with fewer words is one shingle.  Null texts and texts without words
    have none and link with nothing.  Rows that repeat a doc_id are one
    document; rows without one link with nothing and have a null component.
    """
    spark = documents.sparkSession
    described = stored(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
            _describe(words, percent), "doc_id long, n_shingles long, sampled long, set_a long, set_b long, given array<long>, sketch binary"
        ),
        "shingles",
    )
    used = described.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        used.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "equal-sets"
    )
    firsts = classes.select(F.col("first_id").alias("doc_id"), "set_a", "set_b")
    groups = _candidate_groups(used.join(firsts, ["doc_id", "set_a", "set_b"], "left_semi"), percent)
    members = stored(
        groups.join(classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "copies"), "doc_id"), "candidates"
    )

    def full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batched(frames, 1000):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "content": [shingle_set(t, words).tobytes() for t in frame["text"]]})

    texts = documents.select("doc_id", "text").join(members.select("doc_id"), "doc_id", "left_semi")
    shingles = stored(texts.mapInPandas(full_sets, "doc_id long, content binary"), "candidate-sets")
    found = stored(_compared(_tiles(members, percent, block), shingles, _similar(percent)), "links")
    component = connected_components(spark, found.select(F.col("doc_id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("_links"))
    labelled = stored(
        classes.join(component.select(F.col("id").alias("first_id"), "component"), "first_id", "left")
        .join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .select("set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("_component"), (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_links")),
        "components-of-sets",
    )
    return described.select("doc_id", "n_shingles", "set_a", "set_b").join(labelled, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_links", F.lit(0))).otherwise(0).alias("links"),
    )


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, the smallest doc_id; columns stay as they were.

    Rows without a doc_id stay.  Of rows that repeat the doc_id of a group's
    first document, all stay.
    """
    joined = join_similar(documents, words, percent)
    extra = joined.where("component_id <> doc_id").select(F.col("doc_id").alias("_extra")).distinct()
    return documents.join(stored(extra, "near-copies"), F.col("doc_id") == F.col("_extra"), "left_anti")
