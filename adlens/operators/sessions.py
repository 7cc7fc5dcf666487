"""How ad sessions move from request to impression to click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.measures import measure_columns
from adlens.functions.times import event_seconds


def session_funnel(events: DataFrame) -> DataFrame:
    """``(sessionid, seconds_to_impression, seconds_to_click)`` for sessions with a timed request.

    A session starts at its earliest request.  Its impression is the earliest
    one from then on, its click the earliest from the impression on; a missing
    step gives NULL.  One aggregation keeps the distinct seconds of each step,
    so repeated rows cost nothing and a session id that many events share stays
    as small as the time they span.
    """
    measures = measure_columns()
    timed = events.select(
        "sessionid",
        event_seconds("requestdate").alias("at"),
        *[(measures[m] == 1).alias(m) for m in ("raw_requests", "impressions", "clicks")],
    ).where("at is not null and (raw_requests or impressions or clicks)")
    steps = timed.groupBy("sessionid").agg(
        F.min(F.when(F.col("raw_requests"), F.col("at"))).alias("request"),
        F.collect_set(F.when(F.col("impressions"), F.col("at"))).alias("impressions"),
        F.collect_set(F.when(F.col("clicks"), F.col("at"))).alias("clicks"),
    ).where("request is not null")
    shown = steps.withColumn("impression", F.array_min(F.filter("impressions", lambda t: t >= F.col("request"))))
    clicked = shown.withColumn("click", F.array_min(F.filter("clicks", lambda t: t >= F.col("impression"))))
    return clicked.select(
        "sessionid",
        (F.col("impression") - F.col("request")).alias("seconds_to_impression"),
        (F.col("click") - F.col("impression")).alias("seconds_to_click"),
    )
