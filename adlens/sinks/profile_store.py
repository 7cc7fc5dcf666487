"""The daily profile store: a Parquet table partitioned by day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.profiles import merge_day, merge_days
from adlens.session import remove_own_folder, stored, work_folder

STORE_SCHEMA = "user_id string, tags string, day string"


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows, or None when the store does not exist yet.

    Read with an explicit schema so that ``day`` stays text.
    """
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def upsert_day(spark: SparkSession, packed: DataFrame, day: str, path: str, key: str = "user_id") -> None:
    """Write ``packed`` profiles for ``day``, replacing only those users' entries of that day.

    Creates the store when absent.  The merged day is staged under the
    checkpoint root first (the store cannot be overwritten while it is being
    read), then swapped in with a dynamic partition overwrite that touches the
    ``day`` partition only.  Re-running with the same input gives the same
    store.
    """
    rows = packed.select(F.col(key).alias("user_id"), "tags")
    store = read_store(spark, path)
    if store is None:
        rows.withColumn("day", F.lit(day)).write.partitionBy("day").parquet(path)
        return
    _replace_days(spark, merge_day(store.where(F.col("day") == F.lit(day)), rows, day), path)


def upsert_days(spark: SparkSession, packed: DataFrame, path: str) -> None:
    """Like :func:`upsert_day` for ``packed`` profiles of several days, named in its ``day`` column.

    All days are written together: one day's rows never depend on another's.
    """
    rows = stored(packed.select("user_id", "day", "tags"), "profile-days")
    store = read_store(spark, path)
    if store is None:
        rows.write.partitionBy("day").parquet(path)
        return
    days = [r["day"] for r in rows.select("day").distinct().collect()]  # one row per calendar day
    _replace_days(spark, merge_days(store.where(F.col("day").isin(days)), rows), path)


def _replace_days(spark: SparkSession, merged: DataFrame, path: str) -> None:
    staging = work_folder(spark, "profile-day")
    merged.write.parquet(staging)
    (
        spark.read.parquet(staging)
        .select("user_id", "tags", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    remove_own_folder(spark, staging)
