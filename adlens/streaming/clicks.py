"""Clicks credited to the impression that led to them, while both arrive as a stream.

The two sides meet in a stream-stream join on the session within a time range.
Watermarks on both tell Spark when an event can find no partner any more, so
that its state can go.  The join emits every impression that a click may belong
to; each batch keeps the latest one per click, and so does the reader of all
batches, because a late impression can replace an earlier answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.measures import measure_columns
from adlens.functions.text import number_or_zero
from adlens.functions.times import event_seconds, written_time
from adlens.streaming.running_totals import run_to_folder

WEEK = 7 * 86_400


def _latest_impression(pairs: DataFrame) -> DataFrame:
    """One row per click: its latest impression, the smallest creative if several share that second."""
    best = F.max_by(F.struct("impression", "adcreativeid"), F.struct("impression", -F.col("adcreativeid")))
    return pairs.groupBy("sessionid", "click").agg(best.alias("best")).select("sessionid", "click", "best.*")


def candidates(events: DataFrame, wait: str, longest: int = WEEK) -> DataFrame:
    """Every click in a stream of events with each impression of its session up to ``longest`` seconds before it.

    An event that comes more than ``wait`` (such as ``"2 hours"``) after later
    ones is too late and may be ignored.  Events without a time are left out.
    """
    measures = measure_columns()
    timed = events.select(
        "sessionid", event_seconds("requestdate").alias("at"), number_or_zero("adcreativeid").cast("long").alias("adcreativeid"),
        *[(measures[m] == 1).alias(m) for m in ("impressions", "clicks")],
    ).where("at is not null")

    def side(flag: str, name: str, *more: str) -> DataFrame:
        rows = timed.where(flag).select(F.col("sessionid").alias(f"{name}_session"), F.col("at").alias(name), F.timestamp_seconds("at").alias(f"{name}_time"), *more)
        return rows.withWatermark(f"{name}_time", wait)

    met = F.expr(f"click_session = impression_session and click_time >= impression_time and click_time <= impression_time + interval {int(longest)} seconds")
    pairs = side("clicks", "click").join(side("impressions", "impression", "adcreativeid"), met)
    return pairs.select(F.col("click_session").alias("sessionid"), "click", "impression", "adcreativeid")


def attribute_clicks(spark: SparkSession, events: DataFrame, checkpoint: str, output: str, wait: str, longest: int = WEEK) -> DataFrame:
    """Run the join over what has arrived since the last run, and return all credited clicks so far.

    One row per session and second with a click: ``sessionid``, ``click_time``,
    ``impression_time`` and the impression's ``adcreativeid``.
    """
    run_to_folder(candidates(events, wait, longest), "append", checkpoint, output, "click_attribution", reduce=_latest_impression)
    found = spark.read.schema("sessionid string, click long, impression long, adcreativeid long, batch_id long").parquet(output)
    return _latest_impression(found).select(
        "sessionid", written_time("click").alias("click_time"), written_time("impression").alias("impression_time"), F.col("adcreativeid").cast("int")
    )
