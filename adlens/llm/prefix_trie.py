"""The trie of conversation prefixes: which beginnings conversations share, and what sharing them saves.

A prefix has a 128-bit digest: its turns, each hashed with its position, joined
by exclusive or.  Distinct digests are the trie's nodes.  What a node needs from
all nodes below it is summed in numpy: a minimal perfect hash gives each node of
a shard its slot in flat arrays, the slot of its parent is looked up once, and
the deepest nodes add to their parents first.

A shard holds whole subtrees, so that only nodes above the subtrees are left for
a last one.  Prefixes of a single conversation need no sums and no slot.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import stored

_KEY = ["depth", "k1", "k2"]


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text`` of every turn with its ``position`` from 1 and the conversation's ``length``.

    Turns are in order of ``turn`` (null first), then ``role`` and ``text``; a null
    role or text is empty.  Rows without ``conv_id`` belong to no conversation
    and are left out.  The table is sorted as a whole, so one conversation may
    span many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # A range's rows keep their order within a task: the identifier grows with it.
    dealt = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")),
        "sorted-turns",
    )
    pieces = dealt.groupBy("conv_id", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("conv_id", "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("length"))
    return dealt.join(starts, ["conv_id", "_part"]).select(
        "conv_id", "role", "text", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("position"), "length", "_part"
    )


def _prefixes(numbered: DataFrame) -> DataFrame:
    """One row per conversation and prefix: digest, digest of the prefix before it, code points of the last text."""
    turns = stored(
        numbered.select(
            "conv_id", "_part", F.col("position").alias("depth"), "length", F.length("text").cast("long").alias("size"),
            F.xxhash64("position", "role", "text").alias("h1"), F.xxhash64(F.lit("second"), "text", "position", "role").alias("h2"),
        ), "turn-hashes",
    )
    by_part = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "_part").agg(F.bit_xor("h1").alias("t1"), F.bit_xor("h2").alias("t2"))
    starts = parts.select("conv_id", "_part", *[F.coalesce(F.bit_xor(f"t{i}").over(by_part), F.lit(0)).alias(f"b{i}") for i in (1, 2)])
    so_far = Window.partitionBy("conv_id", "_part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    run = turns.select("*", F.bit_xor("h1").over(so_far).alias("r1"), F.bit_xor("h2").over(so_far).alias("r2")).join(starts, ["conv_id", "_part"])
    keys = run.withColumns({f"k{i}": F.col(f"r{i}").bitwiseXOR(F.col(f"b{i}")) for i in (1, 2)})
    return keys.select("conv_id", "depth", "length", "size", "k1", "k2", *[F.col(f"k{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"p{i}") for i in (1, 2)])


class SlotTable:
    """A minimal perfect hash: ``n`` distinct pairs of 64-bit numbers get the slots 0 to n - 1.

    Keys that meet no other on a level keep their spot there; the others try the
    next level.  Slots hold their key, so an unknown one is told apart.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.zeros((2, len(first)), np.uint64)
        left, used = np.arange(len(first)), 0
        while len(left):
            if len(self.levels) == 64:
                raise ValueError("keys repeat")
            size = 2 * len(left)
            spots = self._spots(first[left], second[left], size)
            single = np.bincount(spots, minlength=size) == 1
            slots = np.cumsum(single) - 1 + used
            self.levels.append((single, slots))
            settled = single[spots]
            self.keys[:, slots[spots[settled]]] = first[left[settled]], second[left[settled]]
            left, used = left[~settled], used + int(single.sum())

    def _spots(self, first: np.ndarray, second: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        salt = np.uint64(2 * (len(self.levels) if level is None else level) + 1)
        h = (first ^ (second * salt)) * np.uint64(0x9E3779B97F4A7C15)
        return ((h ^ (h >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 for keys that are not in the table."""
        found, left = np.full(len(first), -1), np.arange(len(first))
        for level, (single, slots) in enumerate(self.levels):
            spots = self._spots(first[left], second[left], len(single), level)
            here = single[spots]
            found[left[here]] = slots[spots[here]]
            left = left[~here]
        known = np.flatnonzero(found >= 0)
        wrong = (self.keys[0, found[known]] != first[known]) | (self.keys[1, found[known]] != second[known])
        found[known[wrong]] = -1
        return found


def sum_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add ``n_leaves`` and ``saved`` of every node to all nodes above it in ``nodes``."""
    keys = {c: nodes[c].to_numpy(np.int64).view(np.uint64) for c in ("k1", "k2", "p1", "p2")}
    table = SlotTable(keys["k1"], keys["k2"])
    slot = table.find(keys["k1"], keys["k2"])
    parent, depth = np.empty(len(nodes), np.int64), np.empty(len(nodes), np.int64)
    parent[slot], depth[slot] = table.find(keys["p1"], keys["p2"]), nodes["depth"]
    parent[depth == 0] = -1
    order = np.argsort(-depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    out = nodes.copy()
    for column in ("n_leaves", "saved"):
        sums = np.empty(len(nodes), np.int64)
        sums[slot] = nodes[column]
        for level in levels:
            level = level[parent[level] >= 0]
            np.add.at(sums, parent[level], sums[level])
        out[column] = sums[slot]
    return out


def _id_lists(rows: DataFrame) -> DataFrame:
    """For every node, the SHA-256 of the ids in ``conv_id``, ascending and joined by commas."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            done = []
            for *key, ids in frame[[*_KEY, "ids"]].itertuples(index=False):
                if key != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*_KEY, "ends"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*_KEY, "ends"])

    # Neighbouring ids are joined first: a node with most of all conversations is then few rows.
    packed = rows.groupBy(*_KEY, F.floor(F.col("conv_id") / 4096).alias("_range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = packed.repartition(*_KEY).sortWithinPartitions(*_KEY, "_range")
    return ordered.select(*_KEY, "ids").mapInPandas(digest, "depth long, k1 long, k2 long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int = 10_000) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered as ``number_turns`` says.  ``conversations`` may name
    ``conv_id`` that have no turns; they belong to the root, the empty prefix.
    Returns for each node ``conv_id`` (the smallest of its members), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children at or below it), ``saved_tokens`` (code
    points that need no second pass, at or below it: each node's last text for
    all members but one) and ``ends_sha256`` (of the ids of the conversations
    that end here, ascending, joined by commas).

    Subtrees with up to ``most_turns`` turns are summed in one piece.  Equal
    conversations share all nodes.  Without any conversation there is no root.
    """
    prefixes = _prefixes(number_turns(turns))
    ids = turns.where("conv_id is not null").select("conv_id")
    lengths = prefixes.where("depth = 1").select("conv_id", "length")
    everyone = (ids if conversations is None else ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))).distinct()
    nothing = [F.lit(0).cast("long").alias(c) for c in ("size", "k1", "k2", "p1", "p2")]
    roots = everyone.join(lengths, "conv_id", "left").select("conv_id", F.lit(0).cast("long").alias("depth"), F.coalesce("length", F.lit(0)).alias("length"), *nothing)
    rows = stored(prefixes.unionByName(roots), "prefixes")
    nodes = stored(
        rows.groupBy(*_KEY).agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.max("size").alias("size"),
            F.max("length").alias("length"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns"),
        ), "nodes",
    )
    several = (F.col("n_convs") > 1) | (F.col("depth") == 0)

    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone")
    )
    shared = nodes.where(several).join(below, _KEY, "left").select(
        *_KEY, "p1", "p2", "conv_id", "turns", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(F.col("alone")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    # A node's subtree is named by the first prefix with few enough turns on the way to it.
    large = nodes.where(several & (F.col("turns") > most_turns)).select(*_KEY)
    cut = rows.join(large, _KEY).groupBy("conv_id").agg((F.max("depth") + 1).alias("depth"))
    tops = rows.join(cut, ["conv_id", "depth"]).select("conv_id", F.xxhash64("k1", "k2").alias("top"))
    placed = stored(shared.join(tops, "conv_id", "left").withColumn("above", F.col("turns") > most_turns), "shared-nodes")
    shards = math.ceil(placed.count() / most_turns) + 1
    fields = ["depth", "k1", "k2", "p1", "p2", "n_leaves", "saved"]
    schema = ", ".join(f"{c} long" for c in fields)
    low = stored(
        placed.where("not above").groupBy(F.pmod(F.coalesce("top", F.lit(0)), F.lit(shards)).alias("_shard"))
        .applyInPandas(lambda shard: sum_subtrees(shard[fields]), schema), "subtrees",
    )
    above = placed.where("above").select(*fields)
    carried = low.select((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"), "n_leaves", "saved").join(above.select(*_KEY), _KEY, "left_semi")
    joined = above.unionByName(carried.withColumns({"p1": F.lit(None).cast("long"), "p2": F.lit(None).cast("long")})).groupBy(*_KEY).agg(
        F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    high = joined.groupBy(F.lit(0).alias("_all")).applyInPandas(lambda shard: sum_subtrees(shard[fields]), schema)
    sums = low.unionByName(high).select(*_KEY, F.col("n_leaves").alias("_leaves"), F.col("saved").alias("_saved"))

    ends = _id_lists(rows.where("depth = length").join(nodes.where(several).select(*_KEY), _KEY, "left_semi"))
    known = placed.select(*_KEY, "n_children").join(sums, _KEY).join(ends, _KEY, "left")
    parents = nodes.where(several).select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("_parent"))

    def of_one(own: Column, alone: Column) -> Column:
        return F.when(several, own).otherwise(alone).cast("long")

    ended = F.col("depth") == F.col("length")
    no_ids = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(known, _KEY, "left").join(parents, ["depth", "p1", "p2"], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("_parent", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        of_one(F.col("n_children"), F.when(ended, 0).otherwise(1)).alias("n_children"),
        of_one(F.col("_leaves"), F.lit(1)).alias("n_leaves"),
        of_one(F.col("_saved"), F.lit(0)).alias("saved_tokens"),
        F.when(several, F.coalesce("ends", no_ids)).when(ended, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(no_ids).alias("ends_sha256"),
    )
