"""Reading named Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes it to the columns used."""
    return spark.read.parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Read the typed ad event table, optionally exposing it to SQL under ``view``."""
    events = spark.read.parquet(path)
    if view:
        events.createOrReplaceTempView(view)
    return events
