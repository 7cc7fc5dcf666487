"""Per-event derived columns: identifiers, measures, app names and places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geo import with_geohash
from adlens.functions.numbers import parse_decimal_number
from adlens.functions.ids import device_ids, primary_id
from adlens.functions.measures import MONEY_SUFFIX, measure_columns
from adlens.functions.text import non_blank, text_or_empty
from adlens.schema import MONEY_MEASURES


def region_keys() -> dict[str, Column]:
    """Province and city with NULL read as the empty string; blank keys stay groups."""
    return {
        "provincename": text_or_empty("provincename"),
        "cityname": text_or_empty("cityname"),
    }


def event_user_ids(events: DataFrame) -> DataFrame:
    """``(sessionid, user_id, ids)`` for every event, repeats kept."""
    ids = device_ids()
    return events.select("sessionid", ids.alias("ids")).select(
        "sessionid", primary_id(F.col("ids")).alias("user_id"), "ids"
    )


def event_measures(events: DataFrame) -> DataFrame:
    """The nine indicators of every event (money as doubles), repeats kept."""
    cols = measure_columns()
    per = events.select(
        "sessionid",
        F.coalesce("requestmode", F.lit(0)).alias("requestmode"),
        F.coalesce("processnode", F.lit(0)).alias("processnode"),
        *[c.alias(n) for n, c in cols.items()],
    )
    return per.select(
        "sessionid",
        "requestmode",
        "processnode",
        *[F.col(n) for n in cols if not n.endswith(MONEY_SUFFIX)],
        *[
            (F.col(m + MONEY_SUFFIX).cast("double") / F.lit(1000.0)).alias(m)
            for m in MONEY_MEASURES
        ],
    )


def with_app(events: DataFrame, dictionary: DataFrame, column: str = "app") -> DataFrame:
    """Add the resolved app name: own non-blank name, else the dictionary's, else NULL."""
    joined = events.join(dictionary, on="appid", how="left")
    return joined.withColumn(
        column,
        F.when(non_blank("appname"), F.col("appname")).otherwise(F.col("app_name")),
    ).drop("app_name")


def event_app_names(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(sessionid, appid, app)`` for every event, repeats kept."""
    return with_app(events.select("sessionid", "appid", "appname"), dictionary).select(
        "sessionid", "appid", "app"
    )


def located_events(events: DataFrame) -> DataFrame:
    """Events with usable coordinates inside the area, with their geohash cell."""
    return with_location(events.select("sessionid", "long", "lat")).where(
        F.col("geohash").isNotNull()
    ).select("sessionid", "lon", F.col("lat_value").alias("lat"), "geohash")


def with_location(events: DataFrame) -> DataFrame:
    """Add ``lon``, ``lat_value`` (parsed coordinates) and ``geohash`` (NULL: no cell).

    Coordinates are parsed in one projection and the cell computed from the
    parsed columns in the next, so the parsing is not repeated inside the
    geohash expression.
    """
    parsed = events.withColumn("lon", parse_decimal_number("long")).withColumn(
        "lat_value", parse_decimal_number("lat")
    )
    return with_geohash(parsed, "lon", "lat_value", "geohash")
