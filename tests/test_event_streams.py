"""Credited clicks and visits against plain Python, with stops, restarts and late rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from adlens.functions.times import event_seconds
from adlens.operators.events import event_measures, event_user_ids
from adlens.streaming import jobs


def _timed(spark, data_dir: str) -> list[tuple]:
    """User, session, seconds, creative and measures of every timed event."""
    events = spark.read.parquet(f"{data_dir}/ad_events.parquet").coalesce(1)
    users = event_user_ids(events).select("user_id").collect()
    measured = event_measures(events).select("impressions", "clicks").collect()
    plain = events.select("sessionid", event_seconds("requestdate").alias("at"), "adcreativeid").collect()
    return [(u.user_id, e.sessionid, e["at"], e.adcreativeid or 0, m.impressions, m.clicks) for u, e, m in zip(users, plain, measured, strict=True) if e["at"] is not None]


def _text(seconds: int) -> str:
    return datetime.fromtimestamp(seconds, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _in_parts(spark, job, data_dir: str, tmp_path) -> set[tuple]:
    """Run ``job`` after each of three pieces of the events arrives, and once more with nothing new."""
    pieces = spark.read.parquet(f"{data_dir}/ad_events.parquet").randomSplit([1.0, 1.0, 1.0], seed=5)
    folders = {"source": str(tmp_path / "in"), "checkpoint": str(tmp_path / "state"), "output": str(tmp_path / "out")}
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(folders["source"])
        job(spark, data_dir, **folders).count()
    rows = [tuple(r) for r in job(spark, data_dir, **folders).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clicks_are_credited_to_the_latest_impression(spark, data_root, tmp_path, scale):
    data_dir = f"{data_root}/{scale}"
    shown: dict[str, list] = {}
    for _, session, at, creative, impression, _ in (rows := _timed(spark, data_dir)):
        if impression:
            shown.setdefault(session, []).append((at, -creative))
    want = set()
    for _, session, at, _, _, click in rows:
        before = [i for i in shown.get(session, []) if 0 <= at - i[0] <= 604_800]
        if click and before:
            want.add((session, _text(at), _text(max(before)[0]), -max(before)[1]))
    assert want
    assert _in_parts(spark, jobs.click_attribution_stream, data_dir, tmp_path) == want
    assert set(map(tuple, jobs.click_attribution_stream(spark, data_dir).collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_visits_end_after_half_an_hour(spark, data_root, tmp_path, scale):
    data_dir = f"{data_root}/{scale}"
    events: dict[str, list] = {}
    for user, _, at, _, _, click in _timed(spark, data_dir):
        if user != "其他":
            events.setdefault(user, []).append((at, click))
    want = set()
    for user, times in events.items():
        visit: list = []
        for at, click in [*sorted(times), (None, 0)]:
            if visit and (at is None or at - visit[-1][0] >= 1800):
                want.add((user, _text(visit[0][0]), _text(visit[-1][0]), len(visit), sum(c for _, c in visit)))
                visit = []
            visit.append((at, click))
    assert want
    assert _in_parts(spark, jobs.user_visits_stream, data_dir, tmp_path) == want


def test_rows_that_come_too_late_are_left_out(spark, tmp_path):
    """Made-up events: the second file holds one from a day before, when only an hour is waited for."""
    blank = spark.createDataFrame([("s",)], "sessionid string")

    def event(at: str, mode: int):
        values = {"requestdate": at, "requestmode": mode, "iseffective": 1, "adcreativeid": 5, "imei": "i1"}
        columns = ["mac", "idfa", "openudid", "androidid"]
        columns += [f"{c}{h}" for h in ("md5", "sha1") for c in ("imei", *columns)]
        texts = [F.lit("").alias(c) for c in columns]
        rest = [F.lit(0).alias(c) for c in ("processnode", "isbilling", "isbid", "iswin", "adorderid")]
        money = [F.lit(0.0).alias(c) for c in ("winprice", "adpayment")]
        return blank.select("sessionid", *[F.lit(v).alias(k) for k, v in values.items()], *texts, *rest, *money)

    folders = {"source": str(tmp_path / "in"), "checkpoint": str(tmp_path / "state"), "output": str(tmp_path / "out"), "wait": "1 hour"}
    for at in ("2026-12-05 10:00:00", "2026-12-05 10:10:00", "2026-12-04 10:00:00", "2026-12-05 10:39:59", "2026-12-05 11:09:59"):
        event(at, 3).coalesce(1).write.mode("append").parquet(folders["source"])
        got = {tuple(r) for r in jobs.user_visits_stream(spark, "unused", **folders).collect()}
    assert got == {("IMi1", "2026-12-05 10:00:00", "2026-12-05 10:39:59", 3, 3), ("IMi1", "2026-12-05 11:09:59", "2026-12-05 11:09:59", 1, 1)}
