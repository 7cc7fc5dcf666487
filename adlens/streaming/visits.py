"""Visits: a user's events without a long break between them, kept up to date as events arrive.

Time is divided into slots as long as the break.  Two events in one slot are
closer than that, so they belong to one visit whatever else arrives.  The stream
therefore keeps only four numbers per user and slot, in any order of arrival, and
a slot leaves the state once no row for it can come any more.  Visits are put
together from their slots when they are read, the unfinished ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.measures import measure_columns
from adlens.functions.times import event_seconds, written_time
from adlens.operators.quality import identified_user
from adlens.streaming.running_totals import current_totals, run_running_totals

HALF_HOUR = 1_800
_TOTALS = ["first", "last", "events", "clicks"]


def count_slots(spark: SparkSession, events: DataFrame, checkpoint: str, output: str, wait: str, gap: int = HALF_HOUR) -> None:
    """Add the events that have arrived since the last run to the totals per user and slot.

    Rows that come more than ``wait`` (such as ``"2 hours"``) after later ones
    may be ignored.  Events without an identifier or a time are left out.
    """
    timed = events.select(
        identified_user().alias("user_id"), event_seconds("requestdate").alias("at"), measure_columns()["clicks"].alias("click")
    ).where("user_id is not null and at is not null")
    slotted = timed.withColumn("time", F.timestamp_seconds("at")).withWatermark("time", wait)
    run_running_totals(
        spark, slotted, ["user_id", F.window("time", f"{int(gap)} seconds").alias("slot")],
        [F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"), F.sum("click").alias("clicks")],
        checkpoint, output, "user_visits",
    )


def visits(slots: DataFrame, gap: int = HALF_HOUR) -> DataFrame:
    """One row per visit from the totals of its slots; ``gap`` seconds or more without events begin a new one."""
    so_far = Window.partitionBy("user_id").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(so_far) >= gap, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("long")).withColumn("visit", F.sum("begins").over(so_far))
    return numbered.groupBy("user_id", "visit").agg(
        written_time(F.min("first")).alias("visit_start"), written_time(F.max("last")).alias("visit_end"),
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"),
    ).drop("visit")


def read_slots(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals of every user and slot."""
    return current_totals(spark, output, ["user_id", "slot"], _TOTALS)
