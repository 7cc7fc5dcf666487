"""How much each ad channel contributes to clicks, by its removal from the users' journeys.

Journeys form a Markov chain: from the start, and from each channel, the next
impression, a click or the end follows with the share it has in all journeys.  A
channel's effect is the chance of a click that is lost when every step to it ends
the journey instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.measures import measure_columns
from adlens.functions.text import number_or_zero
from adlens.functions.times import event_seconds
from adlens.operators.quality import identified_user


def journey_steps(events: DataFrame) -> DataFrame:
    """``(from, to, clicked, steps)``: how often one channel follows another.

    ``from`` is null for the start, ``to`` for the end of a journey, where
    ``clicked`` tells whether a click ended it.  A click ends the journey of the
    impressions since the previous click.  Impressions equal in user, second and
    channel count once.  Events without a user or a time are left out.
    """
    measures = measure_columns()
    timed = events.select(
        identified_user().alias("user"), event_seconds("requestdate").alias("at"), measures["clicks"].alias("click"), measures["impressions"].alias("impression"),
        F.when(measures["impressions"] == 1, number_or_zero("adplatformproviderid")).alias("channel"),
    ).where("user is not null and at is not null and (click = 1 or impression = 1)").select("user", "at", "channel").distinct()
    # The click that ends a journey is the first at or after an impression.
    from_now = Window.partitionBy("user").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    shown = timed.withColumn("ends", F.min(F.when(F.col("channel").isNull(), F.col("at"))).over(from_now)).where("channel is not null")
    journey = Window.partitionBy("user", "ends").orderBy("at", "channel")
    linked = shown.select("channel", F.lag("channel").over(journey).alias("before"), F.lead("channel").over(journey).isNull().alias("last"), F.col("ends").isNotNull().alias("clicked"))
    step = F.struct(F.col("before").alias("from"), F.col("channel").alias("to"), F.lit(False).alias("clicked"))
    end = F.struct(F.col("channel").alias("from"), F.lit(None).cast("int").alias("to"), F.col("clicked"))
    steps = linked.select(F.explode(F.when(F.col("last"), F.array(step, end)).otherwise(F.array(step))).alias("s")).select("s.*")
    return steps.groupBy("from", "to", "clicked").agg(F.count(F.lit(1)).alias("steps"))


def channel_credit(events: DataFrame) -> DataFrame:
    """``(adplatformproviderid, credit)``: the clicks shared among the channels by their effects.

    Only counts per pair of channels reach the driver; their number depends on
    the ad platforms, not on the events.
    """
    counts = journey_steps(events).collect()
    channels = sorted({r["to"] for r in counts if r["to"] is not None})
    place = {c: i for i, c in enumerate(channels)}
    start, follow, click, total = np.zeros(len(place)), np.zeros((len(place), len(place))), np.zeros(len(place)), np.zeros(len(place))
    for r in counts:
        if r["from"] is None:
            start[place[r["to"]]] += r["steps"]
            continue
        origin = place[r["from"]]
        total[origin] += r["steps"]
        if r["to"] is not None:
            follow[origin, place[r["to"]]] += r["steps"]
        elif r["clicked"]:
            click[origin] += r["steps"]
    credit = np.zeros(len(place))
    if click.sum():
        visits = np.linalg.inv(np.eye(len(place)) - follow / total[:, None])
        # The clicks lost with a channel are those of journeys that would have reached it.
        effect = (start / start.sum()) @ visits / np.diag(visits) * (visits @ (click / total))
        credit = click.sum() * effect / effect.sum()
    return events.sparkSession.createDataFrame([(c, float(v)) for c, v in zip(channels, credit)], "adplatformproviderid int, credit double")
