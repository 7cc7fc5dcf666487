"""Quality and reach jobs over the ad events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import quality as qa
from adlens.operators.events import region_keys
from adlens.operators.reports import app_key
from adlens.schema import AD_EVENTS, APP_DICTIONARY
from adlens.session import work_folder
from adlens.sources.lookups import app_dictionary
from adlens.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS)


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows delivered more than once, with their number of copies."""
    return qa.duplicate_rows(_events(spark, data_dir))


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of events breaking each code-set and field rule."""
    return qa.validation_counts(_events(spark, data_dir))


def region_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct identified users per province and city."""
    return qa.distinct_users(_events(spark, data_dir), region_keys())


def region_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified users per province and city."""
    return qa.approx_distinct_users(_events(spark, data_dir), region_keys())


def app_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified users per app."""
    keyed = app_key(app_dictionary(read_table(spark, data_dir, APP_DICTIONARY)), _events(spark, data_dir))
    return qa.approx_distinct_users(keyed, {"app": F.col("app_key")})


def region_rolling_reach(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Estimated users reached per province and city on each day and in the week up to it.

    One summary per region and day is written to the new folder ``summaries``;
    any other period can be answered from it without the events.
    """
    path = summaries or work_folder(spark, "daily-reach")
    qa.daily_reach(_events(spark, data_dir)).write.parquet(path)
    return qa.rolling_reach(spark.read.parquet(path))


def winprice_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile winning price per province and city."""
    return qa.winprice_quantiles(_events(spark, data_dir))
