"""Jobs that follow identities, profiles and reach over days, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from adlens.functions.ids import id_columns
from adlens.functions.times import leading_date
from adlens.operators.events import event_user_ids, region_keys
from adlens.operators.identity_updates import read_labels, update_labels
from adlens.plans import profiles, quality
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def events(spark, data_dir) -> list:
    """Every event with its identifiers, day, region and identifier columns."""
    table = spark.read.parquet(f"{data_dir}/ad_events.parquet").coalesce(1)
    keys = region_keys()
    plain = table.select(
        "sessionid", "requestmode", "requestdate", leading_date("requestdate").alias("date"), *[c.alias(f"_{k}") for k, c in keys.items()], *id_columns()
    ).collect()
    return [(e, u.ids, u.user_id) for e, u in zip(plain, event_user_ids(table).collect(), strict=True)]


def _labels(groups: list[list[str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def top(i: str) -> str:
        while parent.setdefault(i, i) != i:
            i = parent[i]
        return i

    for ids in groups:
        for i in ids:
            a, b = sorted((top(ids[0]), top(i)), key=str.encode)
            parent[b] = a
    return {i: top(i) for i in list(parent)}


def test_labels_follow_the_days(spark, data_dir, events, tmp_path):
    days, groups, since = defaultdict(list), [], {}
    for e, ids, _ in events:
        if ids and e.date:
            days[f"{e.date:%Y%m%d}"].append(ids)
    for day in sorted(days):
        groups += days[day]
        for i, label in _labels(groups).items():
            if since.get(i, ("",))[0] != label:
                since[i] = (label, day)
    store = str(tmp_path / "labels")
    want = {(i, *v) for i, v in since.items()}
    assert set(rows_of(profiles.identity_updates_daily(spark, data_dir, store))) == want
    again = spark.createDataFrame([(ids[0], i) for ids in days[min(days)] for i in ids], "src string, dst string")
    update_labels(spark, again, "20991231", store)
    labels, version = read_labels(spark, store)
    assert set(rows_of(labels)) == want and labels.count() == len(want) and version == len(days) + 1


def test_placeholders_link_no_one(spark, data_dir, events):
    values = defaultdict(set)
    for e, ids, _ in events:
        for i in ids:
            for c in id_columns():
                if e[c] and e[c].strip():
                    values[i, c].add(e[c])
    shared = {i for (i, _), v in values.items() if len(v) >= 3}
    fused = _labels([ids for _, ids, _ in events if ids])
    own = _labels([kept for _, ids, _ in events if (kept := [i for i in ids if i not in shared])])
    got = rows_of(profiles.split_fused_identities(spark, data_dir))
    assert shared and len(got) == len(fused)
    assert set(got) == {(i, own.get(i), label) for i, label in fused.items()}


def test_profiles_are_older_than_the_event(spark, data_dir, events):
    store = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/profile_history.parquet").collect():
        store[r.user_id].append((r.day, r.tags))
    want = []
    for e, ids, user in events:
        if ids and e.date:
            before = [p for p in store[user] if p[0] < f"{e.date:%Y%m%d}"]
            want.append((e.sessionid, e.requestmode, e.requestdate, user, *max(before, default=(None, None))))
    got = rows_of(profiles.profiles_at_event(spark, data_dir))
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(w[4] for w in want)


def test_rolling_reach_is_close(spark, data_dir, events, tmp_path):
    seen = defaultdict(set)
    for e, ids, user in events:
        if e.date:
            seen[e._provincename, e._cityname, e.date] |= {user} if ids else set()
    folder = str(tmp_path / "reach")
    got = quality.region_rolling_reach(spark, data_dir, folder).collect()
    assert {(r.provincename, r.cityname, r.day) for r in got} == {(p, c, f"{d:%Y%m%d}") for p, c, d in seen} and len(got) == len(seen)
    for r in got:
        day = date(int(r.day[:4]), int(r.day[4:6]), int(r.day[6:]))
        week = set().union(*[seen.get((r.provincename, r.cityname, day - timedelta(i)), set()) for i in range(7)])
        for estimate, exact in ((r.users_1d, len(seen[r.provincename, r.cityname, day])), (r.users_7d, len(week))):
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
    everyone = spark.read.parquet(folder).agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0]
    exact = len(set().union(*seen.values()))
    assert abs(everyone - exact) <= max(1, 0.05 * exact)
