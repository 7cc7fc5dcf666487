"""Numbers drawn by hash, and stored tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.session import stored

__all__ = ["hash_unit", "stored"]


def hash_unit(*cols: Column | str) -> Column:
    """A number in (0, 1) that depends only on the given values."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(2**53))
