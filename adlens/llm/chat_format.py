"""Chat formatting: a dialogue rendered from every participant's point of view.

For each participant, the dialogue becomes a training text in which that
speaker is the assistant and everybody else is a named user.  Only the
assistant's own words (and the marker that ends them) carry loss.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.storage import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
UNNAMED = "unknown"


def _plain(text: Column) -> Column:
    """Text in which no turn marker can be read, so that a message can't open a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _numbered(given: DataFrame, rows_per_slice: int) -> DataFrame:
    """``given`` with ``place``, the position of a message in its dialogue from 0.

    A dialogue may be larger than one task should sort, so the ordered messages
    are cut into slices, which are numbered on their own and start where the
    ones before them end.
    """
    slices = max(1, math.ceil(given.count() / rows_per_slice))
    # Long texts stay out of the order; the row number only parts equal messages, which may trade places.
    keys = {
        "_late": F.col("turn").isNull(), "_name": F.coalesce("speaker", F.lit("")), "_start": F.substring("text", 1, 32),
        "_hash": F.xxhash64("text"), "_row": F.monotonically_increasing_id(),
    }
    order = ["_late", "turn", "_name", "_start", "_hash", "_row"]
    dealt = stored(
        given.withColumns(keys).repartitionByRange(slices, "conv_id", *order).withColumn("_slice", F.spark_partition_id()), "messages"
    )
    sizes = dealt.groupBy(F.col("conv_id").alias("_conv"), F.col("_slice").alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_conv", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("conv_id", "_slice").orderBy(*order)
    return (
        dealt.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(starts, on=F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_slice") == F.col("_part")))
        .select(*given.columns, (F.col("_first") + F.col("_rank")).alias("place"))
    )


def rotate_perspectives(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    context_speakers: Sequence[str] = ("system",),
    turns_per_part: int = 64,
    rows_per_slice: int = 20_000,
) -> DataFrame:
    """Render every dialogue once for each of its participants.

    Returns one row for each ``conv_id``, ``perspective`` (the speaker who
    becomes the assistant) and ``part`` with ``messages`` (their number), the
    rendered ``text`` and ``loss_spans``: character ranges ``[start, stop)`` of
    that text, counted from 0, that carry loss.  A part holds
    ``turns_per_part`` messages, the last one the rest, which bounds the size of
    a row; parts in ascending order, joined, are the whole dialogue.

    Speakers in ``context_speakers`` give instructions: they keep the role
    ``system`` and get no perspective of their own, so a dialogue without other
    speakers has no rendering.  A message without a speaker belongs to the user
    ``unknown``, who gets none either.  A null text is an empty message.
    Messages without a turn number come last; equal turn numbers are ordered by
    speaker and the start of the text.  Every row is a message, also one that
    repeats another; callers whose tables repeat rows remove them first.  Rows
    without a conversation id form one dialogue.
    """
    context = F.col("speaker").isin(list(context_speakers)) if context_speakers else F.lit(False)
    given = messages.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.when(F.trim(speaker) != "", F.col(speaker)).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    part = F.floor(F.col("place") / turns_per_part).alias("part")
    parts = _numbered(given, rows_per_slice).groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("speaker", F.lit(UNNAMED)).alias("speaker"), "text"))).alias("said")
    )
    participants = (
        given.where(F.col("speaker").isNotNull() & ~context & (F.col("speaker") != UNNAMED))
        .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective"))
        .distinct()
    )

    def piece(m: Column) -> Column:
        own = m["speaker"] == F.col("perspective")
        head = (
            F.when(own, F.lit(f"{OPEN}assistant\n"))
            .when(m["speaker"].isin(list(context_speakers)), F.lit(f"{OPEN}system\n"))
            .otherwise(F.concat(F.lit(f"{OPEN}user name="), F.regexp_replace(_plain(m["speaker"]), r"\s+", "_"), F.lit("\n")))
        )
        return F.struct(own.alias("own"), head.alias("head"), F.concat(_plain(m["text"]), F.lit(CLOSE)).alias("body"))

    def add(done: Column, p: Column) -> Column:
        start = F.char_length(done["text"]) + F.char_length(p["head"])
        span = F.struct(start.cast("int").alias("start"), (start + F.char_length(p["body"])).cast("int").alias("stop"))
        return F.struct(
            F.concat(done["text"], p["head"], p["body"], F.lit("\n")).alias("text"),
            F.when(p["own"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    empty = F.struct(F.lit("").alias("text"), F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("spans"))
    return (
        parts.join(participants, on=F.col("conv_id").eqNullSafe(F.col("_conv")))
        .select("conv_id", "perspective", "part", F.size("said").alias("messages"), F.aggregate(F.transform("said", piece), empty, add).alias("r"))
        .select("conv_id", "perspective", "part", "messages", F.col("r.text").alias("text"), F.col("r.spans").alias("loss_spans"))
    )
