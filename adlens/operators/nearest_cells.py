"""Business areas for cells that the cache cannot answer, from the nearest cell it can.

The nearest one is looked for in a grid of square blocks: first in the cell's own
block and the eight around it.  What lies outside them is at least one block
away, so an answer nearer than that is final.  The other cells go on with blocks
four times as wide, where few are left.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import non_blank
from adlens.schema import GEOHASH_ALPHABET, GEOHASH_LENGTH
from adlens.session import stored

EARTH_RADIUS = 6_371_000.0
#: A geohash of six characters numbers 2 ** 15 columns and as many rows.
_BITS = 15
_FIRST_BLOCK = 5


def _with_centre(cells: DataFrame) -> DataFrame:
    """Add the cell's column ``x`` and row ``y``, and its centre ``lon`` and ``lat`` in radians."""
    code: Column = F.lit(0).cast("long")
    for i in range(1, GEOHASH_LENGTH + 1):
        code = code * 32 + F.position(F.substring("geohash", i, 1), F.lit(GEOHASH_ALPHABET)) - 1

    def every_other_bit(first: int) -> Column:
        bits = [F.shiftleft(F.shiftright("code", 2 * i + first).bitwiseAND(F.lit(1).cast("long")), i) for i in range(_BITS)]
        return sum(bits[1:], bits[0])

    def centre(index: str, degrees: float) -> Column:
        return F.radians((F.col(index) + 0.5) * (degrees / 2**_BITS) - degrees / 2)

    placed = cells.withColumn("code", code).withColumns({"x": every_other_bit(1), "y": every_other_bit(0)})
    return placed.withColumns({"lon": centre("x", 360.0), "lat": centre("y", 180.0)}).drop("code")


def _distance() -> Column:
    """Great-circle distance in whole metres between the centres of a cell and a source."""
    half = F.pow(F.sin((F.col("lat") - F.col("source_lat")) / 2), 2)
    half += F.cos("lat") * F.cos("source_lat") * F.pow(F.sin((F.col("lon") - F.col("source_lon")) / 2), 2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def nearest_areas(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """``(geohash, source_geohash, areas, distance_m)``: for each cell the nearest ``cache`` row with areas.

    Of equally near ones the first ``geohash`` counts.  There is no greatest
    distance.  Cache rows without areas, or whose ``geohash`` is no lower-case
    one of six characters, are never used; without any other there is no result.
    """
    valid = F.col("geohash").rlike(f"^[{GEOHASH_ALPHABET}]{{{GEOHASH_LENGTH}}}\\z") & non_blank("areas")
    known = _with_centre(cache.where(valid).select("geohash", "areas"))
    sources = stored(known.select(F.struct("geohash", "areas").alias("source"), "x", "y", F.col("lon").alias("source_lon"), F.col("lat").alias("source_lat")), "cell-sources")
    left = stored(_with_centre(cells.select("geohash").distinct()), "unanswered-cells")
    answers = []
    for size in range(_FIRST_BLOCK, _BITS + 1, 2):
        across = 2 ** (_BITS - size)
        around = F.array(*[F.lit(i).cast("long") for i in (-1, 0, 1)])
        # The columns close around the globe; the same block must not count twice.
        columns = F.array_distinct(F.transform(around, lambda i: F.pmod(F.shiftright("x", size) + i, F.lit(across))))
        asked = left.withColumn("bx", F.explode(columns)).withColumn("by", F.explode(F.transform(around, lambda i: F.shiftright("y", size) + i)))
        blocks = sources.select("source", "source_lon", "source_lat", F.shiftright("x", size).alias("bx"), F.shiftright("y", size).alias("by"))
        found = asked.join(blocks, ["bx", "by"]).groupBy("geohash").agg(F.min(F.struct(_distance().alias("distance_m"), "source")).alias("best"))
        # Whatever is not in these blocks lies beyond one more row, or beyond one more column at this latitude.
        row = math.radians(180.0 * 2**size / 2**_BITS)
        column = F.asin(F.cos("lat") * math.sin(min(2 * row, math.pi / 2)))
        reach = EARTH_RADIUS * F.least(F.lit(row), column)
        final = F.lit(True) if size == _BITS else F.coalesce(F.col("best.distance_m") + 1 < reach, F.lit(False))
        judged = stored(left.join(found, "geohash", "left").withColumn("final", final), "nearest-cells")
        answers.append(judged.where("final and best is not null"))
        left = judged.where("not final").drop("best", "final")
        if left.isEmpty():
            break
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    return out.select("geohash", F.col("best.source.geohash").alias("source_geohash"), F.col("best.source.areas").alias("areas"), F.col("best.distance_m").alias("distance_m"))
