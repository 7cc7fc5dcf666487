"""Fixed-size lookups: app dictionary, stop words and the geo-cell cache."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import DICTIONARY_SEPARATOR, non_blank

_MIN_DICTIONARY_FIELDS = 5
_NAME_FIELD = 1
_ID_FIELD = 4


def read_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary files as ``(line_no, line)``; ``line_no`` sorts lines by file name and position."""
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return spark.read.text(path).select(place.alias("line_no"), F.col("value").alias("line"))


def read_stopword_text(spark: SparkSession, path: str) -> DataFrame:
    """Stop-word files as one ``word`` per line, untrimmed."""
    return spark.read.text(path).withColumnRenamed("value", "word")


def dictionary_lines(lines: DataFrame) -> DataFrame:
    """Usable dictionary lines as ``(line_no, appid, app_name)``.

    Lines are split at each single white-space character with empty fields
    kept; lines with at least five fields map field 4 (the app id) to field 1
    (the name), both untrimmed.
    """
    fields = F.split(F.col("line"), DICTIONARY_SEPARATOR, -1)
    return (
        lines.select("line_no", fields.alias("f"))
        .where(F.size("f") >= _MIN_DICTIONARY_FIELDS)
        .select(
            "line_no",
            F.col("f")[_ID_FIELD].alias("appid"),
            F.col("f")[_NAME_FIELD].alias("app_name"),
        )
    )


def app_dictionary(lines: DataFrame) -> DataFrame:
    """One ``(appid, app_name)`` per id; the line with the largest ``line_no`` wins."""
    return (
        dictionary_lines(lines)
        .groupBy("appid")
        .agg(F.max_by("app_name", "line_no").alias("app_name"))
    )


def dictionary_conflicts(lines: DataFrame) -> DataFrame:
    """App ids mapped to two or more distinct names, with the winning name."""
    return (
        dictionary_lines(lines)
        .groupBy("appid")
        .agg(
            F.count_distinct("app_name").alias("name_count"),
            F.max_by("app_name", "line_no").alias("kept_name"),
        )
        .where(F.col("name_count") >= 2)
    )


def stopword_set(words: DataFrame) -> DataFrame:
    """Distinct stop words, compared exactly (no trimming or case folding)."""
    return words.select("word").distinct()


def split_area_names(areas: Column) -> Column:
    """Names of a cached cell value: split on ',', blank names dropped, kept exactly."""
    return F.filter(F.split(areas, ",", -1), lambda n: non_blank(n))


def geo_cell_areas(cells: DataFrame) -> DataFrame:
    """Cache rows as ``(geohash, areas array)``; blank values give an empty list."""
    return cells.select("geohash", split_area_names(F.col("areas")).alias("area_names"))
