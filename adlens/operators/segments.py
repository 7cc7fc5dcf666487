"""Audience segments: users divided by k-means over their scaled tag profiles.

Users with the same profile are one point with a weight.  Starting centres come
from a small sample of the profiles; all rounds after that cover every profile.
Centres are a table with one row per tag, so they may have any number of tags.
The profiles' tags are stored dealt by profile; a round moves one row per profile
and the centres, not the tags.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.profiles import identified
from adlens.session import stored, stored_by

log = logging.getLogger(__name__)

#: Centres of up to this many tags (about 100 bytes each) are sent to every executor; of more, Spark picks the join.
SENT_TAGS = 1_000_000


def _scaled_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(user_id, profile)`` and ``(profile, users, tags)``; equal profiles of length 1 share the key ``profile``."""
    length = F.sqrt(F.aggregate("tags", F.lit(0.0), lambda total, t: total + t["weight"] * t["weight"]))
    # Rounding makes profiles equal whose weights differ by a factor only.
    unit = F.transform("tags", lambda t: F.struct(t["tag"].alias("tag"), F.round(t["weight"] / F.col("length"), 9).alias("weight")))
    users = (
        identified(profiles).groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("tag", F.col("weight").cast("double").alias("weight")))).alias("tags"))
        .withColumn("length", length).select("user_id", F.when(F.col("length") > 0, unit).otherwise(F.col("tags")).alias("tags"))
        .withColumn("profile", F.md5(F.to_json("tags")))
    )
    users = stored(users, "scaled-profiles")
    points = users.groupBy("profile").agg(F.count(F.lit(1)).alias("users"), F.first("tags").alias("tags"))
    return users.select("user_id", "profile"), stored(points, "distinct-profiles")


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = (centres**2).sum(1) - 2 * points @ centres.T + (points**2).sum(1)[:, None]
    return distance.argmin(1), np.maximum(distance.min(1), 0)


def _starting_centres(sample: pd.DataFrame, segments: int, rounds: int = 20) -> tuple[list[str], np.ndarray]:
    """Tags and centres, one row per segment, from a sample: distant profiles first, then a few rounds of k-means."""
    tags = sorted({t["tag"] for row in sample["tags"] for t in row})
    place = {tag: i for i, tag in enumerate(tags)}
    points = np.zeros((len(sample), len(tags)))
    for i, row in enumerate(sample["tags"]):
        for t in row:
            points[i, place[t["tag"]]] = t["weight"]
    weight, draw = sample["users"].to_numpy(float), np.random.default_rng(0)
    chosen = [int(weight.argmax())]
    while len(chosen) < min(segments, len(points)):
        chance = _nearest(points, points[chosen])[1] * weight
        chance[chosen] = 0
        if not chance.any():  # the rest differs from the chosen ones by rounding only
            break
        chosen.append(int(draw.choice(len(points), p=chance / chance.sum())))
    centres = points[chosen]
    for _ in range(rounds):
        own, _ = _nearest(points, centres)
        for s in np.unique(own):
            centres[s] = np.average(points[own == s], axis=0, weights=weight[own == s])
    return tags, centres


def _assigned(entries: DataFrame, centres: DataFrame, segments: int) -> DataFrame:
    """``(profile, users, segment, distance)``: the nearest centre of every profile."""
    tags, *squares = centres.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(F.col("centre")[s] * F.col("centre")[s]), F.lit(0.0)) for s in range(segments)]).first()
    if tags <= SENT_TAGS:
        centres = F.broadcast(centres)
    dots = [F.coalesce(F.sum(F.col("weight") * F.col("centre")[s]), F.lit(0.0)) for s in range(segments)]
    distances = [F.struct((F.lit(float(square)) - 2 * dot).alias("distance"), F.lit(s).alias("segment")) for s, (square, dot) in enumerate(zip(squares, dots, strict=True))]
    nearest = entries.join(centres, "tag", "left").groupBy("profile", "users").agg(F.array_min(F.array(*distances)).alias("nearest"))
    return stored(nearest.select("profile", "users", "nearest.segment", "nearest.distance"), "segments")


def _filled(assigned: DataFrame, segments: int) -> DataFrame:
    """Give each empty segment the profile that is farthest from its own centre."""
    empty = sorted(set(range(segments)) - {r[0] for r in assigned.select("segment").distinct().collect()})
    if not empty:
        return assigned
    far = assigned.orderBy(F.desc("distance"), "profile").limit(len(empty)).collect()
    moved = F.col("segment")
    for segment, row in zip(empty, far, strict=True):
        moved = F.when(F.col("profile") == row["profile"], F.lit(segment)).otherwise(moved)
    return assigned.withColumn("segment", moved)


def audience_segments(profiles: DataFrame, segments: int = 8, unsettled: float = 0.01, sample: int = 500, max_rounds: int = 50) -> DataFrame:
    """``(user_id, segment)``: every identified user in one of ``segments`` groups of similar profiles.

    Profiles are scaled to length 1 and users with equal ones stay together.  The
    division is final once at most the share ``unsettled`` of the users is nearer
    to another segment's centre than to that of their own.  No segment is empty
    unless there are fewer different profiles than segments.  At most ``sample``
    profiles, drawn by hash, give the starting centres.
    """
    spark = profiles.sparkSession
    members, points = _scaled_profiles(profiles)
    drawn = points.orderBy("profile").limit(sample).toPandas()
    if not len(drawn):
        return members.select("user_id", F.lit(0).alias("segment"))
    tags, start = _starting_centres(drawn, segments)
    segments = len(start)
    entries = stored_by(points.select("profile", "users", F.inline("tags")), "profile-tags", "profile")
    centres = spark.createDataFrame(list(zip(tags, start.T.tolist(), strict=True)), "tag string, centre array<double>")
    current = _filled(_assigned(entries, centres, segments), segments)
    for _ in range(max_rounds):
        sizes = {r["segment"]: r["users"] for r in current.groupBy("segment").agg(F.sum("users").alias("users")).collect()}
        mean = [F.sum(F.when(F.col("segment") == s, F.col("weight") * F.col("users")).otherwise(0.0)) / sizes.get(s, 1) for s in range(segments)]
        centres = stored(entries.join(current.select("profile", "segment").hint("shuffle_hash"), "profile").groupBy("tag").agg(F.array(*mean).alias("centre")), "centres")
        following = _assigned(entries, centres, segments)
        moved = F.sum(F.when(F.col("segment") != F.col("before"), F.col("users")).otherwise(0)) / F.sum("users")
        share = following.join(current.select("profile", F.col("segment").alias("before")), "profile").agg(moved).first()[0]
        if share <= unsettled and len(sizes) == segments:
            break
        current = _filled(following, segments)
    else:
        log.warning("%.1f %% of the users are still nearer to another segment", 100 * share)
    return members.join(current.select("profile", "segment"), "profile").select("user_id", "segment")
