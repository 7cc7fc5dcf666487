"""Streaming jobs: restart without loss or double counting."""

from __future__ import annotations
from adlens.plans.profiles import user_profiles_daily
from adlens.streaming import jobs
from adlens.streaming.running_totals import compact_totals
from tests.conftest import rows_of, same_bag


def _split_events(spark, data_dir, folder, parts=4):
    events = spark.read.parquet(f"{data_dir}/ad_events.parquet")
    paths = []
    for i, piece in enumerate(events.randomSplit([1.0] * parts, seed=11)):
        path = f"{folder}/part-{i}"
        piece.write.parquet(path)
        paths.append(path)
    return paths


def test_user_profile_stream_restart_and_compaction(spark, sf0001, tmp_path):
    parts = _split_events(spark, sf0001, str(tmp_path / "staged"), parts=3)
    source, ckpt = str(tmp_path / "incoming"), str(tmp_path / "ckpt")
    first, second = str(tmp_path / "totals"), str(tmp_path / "compacted")
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(source)
        before = rows_of(jobs.user_profiles_stream(spark, sf0001, source=source, checkpoint=ckpt, output=first))
    compact_totals(spark, first, ["user_id", "tag"], second)
    assert spark.read.parquet(second).count() == len(before) < spark.read.parquet(first).count()
    # Nothing new, then the last piece: the stream goes on from the compacted folder.
    same_bag(rows_of(jobs.user_profiles_stream(spark, sf0001, source=source, checkpoint=ckpt, output=second)), before)
    spark.read.parquet(parts[2]).write.mode("append").parquet(source)
    result = jobs.user_profiles_stream(spark, sf0001, source=source, checkpoint=ckpt, output=second)
    same_bag(rows_of(result), rows_of(user_profiles_daily(spark, sf0001)))


def test_user_profile_stream_matches_batch(spark, sf0001, tmp_path):
    result = jobs.user_profiles_stream(
        spark, sf0001, checkpoint=str(tmp_path / "ckpt"), output=str(tmp_path / "out")
    )
    same_bag(rows_of(result), rows_of(user_profiles_daily(spark, sf0001)))
