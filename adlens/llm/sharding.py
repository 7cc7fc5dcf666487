"""Placement of rows on storage shards by a hierarchical weighted hash tree.

Shards hang below racks, racks below regions.  A row descends the tree: on each
level every child draws ``-ln(u) / weight`` with ``u`` hashed from the row's key
and the child's name, and the smallest draw wins.  A child is thus chosen in
proportion to its weight (the sum of the shards below it), and a change of
weights moves rows only into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.storage import hash_unit


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """``shards`` equal shards, filled rack by rack and region by region."""
    return [
        Shard(f"region-{n // (per_rack * racks_per_region)}", f"rack-{n // per_rack}", n)
        for n in range(shards)
    ]


def grown_tree(shards: int, founded: int = 8) -> list[Shard]:
    """The tree of a store with ``shards`` shards that began with ``founded``.

    The first ones fill racks and regions evenly.  Each later one is a region of
    its own, so no other region changes its weight and rows move into the new
    shard and nowhere else.
    """
    tree = even_tree(min(shards, founded))
    return tree + [Shard(f"region-of-{n}", f"rack-of-{n}", n) for n in range(len(tree), shards)]


def _winner(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """What the winning child holds; ``children`` maps a name to weight and content."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = [
        F.struct((-F.log(hash_unit(key, F.lit(name))) / F.lit(float(weight))).alias("draw"), F.lit(i).alias("child"))
        for i, (name, (weight, _)) in enumerate(children.items())
    ]
    child = F.least(*draws)["child"]
    choice = F.element_at(F.array(*(content for _, content in children.values())), child + 1)
    return choice


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number for a key: a plain column expression, no shuffle.

    A null key hashes like any other value, so all rows without a key meet on
    one shard.  Shards of weight 0 receive nothing.
    """
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")
    regions: dict[str, dict[str, list[Shard]]] = {}
    for s in live:
        regions.setdefault(s.region, {}).setdefault(s.rack, []).append(s)

    def weight(shards: Sequence[Shard]) -> float:
        return math.fsum(s.weight for s in shards)

    return _winner(key, {
        region: (
            weight([s for shards in racks.values() for s in shards]),
            _winner(key, {
                f"{region}/{rack}": (
                    weight(shards),
                    _winner(key, {f"{region}/{rack}/{s.number}": (s.weight, F.lit(s.number)) for s in shards}),
                )
                for rack, shards in racks.items()
            }),
        )
        for region, racks in regions.items()
    })


def number_slots(rows: DataFrame, key: str, shard: str = "shard", slot: str = "slot", rows_per_slice: int = 50_000) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in a column ``slot``.

    A shard may be far larger than one task should sort.  Its rows are dealt by
    hash into slices of about ``rows_per_slice``; slices are numbered on their
    own and start where the ones before them end.  Rows that repeat a key get
    slots of their own.  ``rows`` is read twice.
    """
    slices = max(1, math.ceil(rows.count() / rows_per_slice))
    # The number of rows that repeat one key has no bound, so the whole row takes part.
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(F.lit("slice"), *rows.columns), F.lit(slices)).cast("int"))
    sizes = dealt.groupBy(F.col(shard).alias("_shard"), F.col("_slice").alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_slice").orderBy(key)
    return (
        dealt.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(starts, on=(F.col(shard) == F.col("_shard")) & (F.col("_slice") == F.col("_part")))
        .select(*rows.columns, (F.col("_start") + F.col("_rank")).cast("long").alias(slot))
    )


def place_documents(documents: DataFrame, shards: int, founded: int = 8) -> DataFrame:
    """A placement list for ``documents`` (``doc_id``, ``text``) on equal shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``
    (a null text counts as empty), ``law`` (``key``: only doc_id and the number
    of shards decide), ``shard``, ``slot`` within the shard and ``grown_shard``,
    the shard after one more is added: the same one that ``shards + 1`` gives.

    ``founded`` is the number of shards the store began with, if that is not more
    than ``shards``; a smaller store counts as just founded.
    """
    founded = min(founded, shards)
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), grown_tree(shards, founded)).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), grown_tree(shards + 1, founded)).cast("int").alias("grown_shard"),
    )
    return number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
