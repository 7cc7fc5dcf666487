"""Coordinates and 6-character geohash cells without a UDF.

Each coordinate becomes a 15-bit cell index, the two indices are interleaved
(longitude bit first) and the 30 bits are read as six base-32 characters.
The index equals the bisection definition exactly (a value on a boundary
goes to the upper half): a first estimate from floating-point scaling is
corrected against the exact dyadic cell boundaries.

The steps are separate projections over named columns, so each intermediate
value is computed once per row and the generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.schema import GEOHASH_ALPHABET, LAT_MAX, LAT_MIN, LON_MAX, LON_MIN

_BITS_PER_AXIS = 15


def in_area(lon: Column, lat: Column) -> Column:
    """Inside the looked-up area, bounds inclusive; NULL and NaN are outside."""
    return F.coalesce(
        lon.between(F.lit(LON_MIN), F.lit(LON_MAX)) & lat.between(F.lit(LAT_MIN), F.lit(LAT_MAX)),
        F.lit(False),
    )


def _guess(v: Column, low: float, span: float) -> Column:
    cells = 1 << _BITS_PER_AXIS
    return F.floor((v - F.lit(low)) / F.lit(span) * F.lit(cells)).cast("long")


def _exact(v: Column, guess: Column, low: float, span: float) -> Column:
    cells = 1 << _BITS_PER_AXIS
    width = span / cells  # exact: a power-of-two fraction of 360 or 180

    def boundary(k: Column) -> Column:
        return F.lit(low) + k.cast("double") * F.lit(width)

    index = (
        guess
        - F.when(v < boundary(guess), 1).otherwise(0)
        + F.when(v >= boundary(guess + 1), 1).otherwise(0)
    )
    return F.least(F.greatest(index, F.lit(0)), F.lit(cells - 1)).cast("long")


# Bit spreading for the interleave: after these four steps bit i of a
# 16-bit value sits at bit 2i (shift, then mask).
_SPREAD_STEPS = [(8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)]


def with_geohash(
    df: DataFrame, lon: str, lat: str, out: str = "geohash", within_area: bool = True
) -> DataFrame:
    """Add the 6-character geohash of (lon, lat) as ``out``.

    With ``within_area`` the cell is NULL for points outside the looked-up
    area (and for NULL or NaN coordinates).
    """
    ok = in_area(F.col(lon), F.col(lat)) if within_area else F.lit(True)
    staged = df.withColumns(
        {
            "__gh_lon": F.when(ok, F.col(lon)),
            "__gh_lat": F.when(ok, F.col(lat)),
        }
    )
    staged = staged.withColumns(
        {
            "__gh_x0": _guess(F.col("__gh_lon"), -180.0, 360.0),
            "__gh_y0": _guess(F.col("__gh_lat"), -90.0, 180.0),
        }
    )
    staged = staged.withColumns(
        {
            "__gh_x": _exact(F.col("__gh_lon"), F.col("__gh_x0"), -180.0, 360.0),
            "__gh_y": _exact(F.col("__gh_lat"), F.col("__gh_y0"), -90.0, 180.0),
        }
    )
    for shift, mask in _SPREAD_STEPS:
        staged = staged.withColumns(
            {
                c: F.col(c).bitwiseOR(F.shiftleft(F.col(c), shift)).bitwiseAND(F.lit(mask).cast("long"))
                for c in ("__gh_x", "__gh_y")
            }
        )
    # Longitude bits take the odd positions, latitude bits the even ones.
    code = F.shiftleft(F.col("__gh_x"), 1).bitwiseOR(F.col("__gh_y"))
    staged = staged.withColumn("__gh_code", code)
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = [
        alphabet.substr(
            F.shiftright(F.col("__gh_code"), 25 - 5 * j).bitwiseAND(F.lit(31).cast("long")).cast("int")
            + F.lit(1),
            F.lit(1),
        )
        for j in range(6)
    ]
    inside = F.col("__gh_lon").isNotNull() & F.col("__gh_lat").isNotNull()
    return staged.withColumn(out, F.when(inside, F.concat(*chars))).drop(
        "__gh_lon", "__gh_lat", "__gh_x0", "__gh_y0", "__gh_x", "__gh_y", "__gh_code"
    )
