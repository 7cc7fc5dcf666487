"""Weighted rules, resemblance to an audience, several days at once and text input, against the plain-Python model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from adlens.operators import segments
from adlens.plans import profiles as jobs
from tests import bruteforce as bf
from tests.conftest import rows_of, same_bag

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_with_weights(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    names, want = bf.dictionary(d), Counter()
    for r in bf.rows(d, "ad_events"):
        if r["requestmode"] in (1, 2, 3):
            app = bf.app_of(r, names)
            want[(bf.user_of(r), "APP" + (bf.NO_ID if app is None else app))] += r["requestmode"]
    got = {(r.user_id, r.tag): r.weight for r in jobs.engagement_profiles(spark, d).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookalikes(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    vectors = defaultdict(dict)
    for (user, tag), weight in bf.profiles(d).items():
        if user != bf.NO_ID:
            vectors[user][tag] = weight
    seed = {bf.user_of(r) for r in bf.rows(d, "ad_events") if bf.num(r["requestmode"]) == 3 and bf.num(r["iseffective"]) == 1}
    total = Counter()
    for user in seed & set(vectors):
        total.update(vectors[user])
    norm = math.sqrt(sum(w * w for w in total.values()))
    want = [
        (u, sum(w * total[t] for t, w in v.items()) / (norm * math.sqrt(sum(w * w for w in v.values()))) if norm else 0.0)
        for u, v in vectors.items() if u not in seed
    ]
    same_bag(rows_of(jobs.lookalike_users(spark, d)), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segments_hold_their_nearest_users(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    users = defaultdict(dict)
    for (user, tag), weight in bf.profiles(d).items():
        if user != bf.NO_ID:
            users[user][tag] = weight
    scaled = {u: {t: w / math.sqrt(sum(x * x for x in v.values())) for t, w in v.items()} for u, v in users.items()}
    got = {r.user_id: r.segment for r in jobs.audience_segments(spark, d).collect()}
    assert got.keys() == scaled.keys() and set(got.values()) == set(range(8))
    centres = [Counter() for _ in range(8)]
    sizes = Counter(got.values())
    for u, v in scaled.items():
        for t, w in v.items():
            centres[got[u]][t] += w / sizes[got[u]]
    lengths = [sum(w * w for w in c.values()) for c in centres]
    near = 0
    for u, v in scaled.items():
        far = [n - 2 * sum(w * c[t] for t, w in v.items()) for n, c in zip(lengths, centres, strict=True)]
        near += far[got[u]] <= min(far) + 1e-7
    assert near >= 0.98 * len(scaled)


def test_segments_of_few_profiles(spark):
    rows = [("a", "x", 1), ("a", "y", 3), ("b", "x", 2), ("b", "y", 6), ("c", "x", 1), ("d", "z", 5)]
    frame = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    got = {r.user_id: r.segment for r in segments.audience_segments(frame).collect()}
    assert got["a"] == got["b"] and len(set(got.values())) == 3
    assert segments.audience_segments(frame.limit(0)).count() == 0


def _day(text: str | None) -> str | None:
    head = (text or "")[:10]
    for mark in "-/":
        if len(head) == 10 and head[4] == head[7] == mark and head.replace(mark, "").isascii() and head.replace(mark, "").isdigit():
            try:
                return date(*map(int, head.split(mark))).strftime("%Y%m%d")
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_after_every_event_day(spark, data_root, folder, tmp_path, caplog):
    d = f"{data_root}/{folder}"
    names, stop, cells = bf.dictionary(d), bf.stopwords(d), bf.cells(d)
    days = defaultdict(Counter)
    for r in bf.rows(d, "ad_events"):
        if _day(r["requestdate"]):
            days[(bf.user_of(r), _day(r["requestdate"]))].update(bf.event_tags(r, names, stop, cells))
    new = {k: ",".join(f"({t},{w})" for t, w in sorted(v.items(), key=lambda e: e[0].encode())) for k, v in days.items() if v}
    history = {(r["user_id"], r["day"]): r["tags"] for r in bf.rows(d, "profile_history")}
    got = {(r.user_id, r.day): r.tags for r in jobs.profile_store_history_merge(spark, d).collect()}
    assert got == history | new
    missing = sum(_day(r["requestdate"]) is None for r in bf.rows(d, "ad_events"))
    assert (f"{missing} events have no usable date" in caplog.text) == (missing > 0)
    store = f"{tmp_path}/store"
    for _ in range(2):  # the first run creates the store, the second changes nothing
        written = jobs.profile_store_history_merge(spark, d, store_path=store).collect()
        assert len(written) == len(new) and {(r.user_id, r.day): r.tags for r in written} == new


def test_text_files_give_the_profiles_of_the_tables(spark, sf0001, tmp_path):
    for table, column in (("ad_log_lines", "line"), ("stopwords", "word")):
        spark.read.parquet(f"{sf0001}/{table}.parquet").select(column).coalesce(1).write.text(f"{tmp_path}/{table}")
    lines = [r["line"] for r in sorted(bf.rows(sf0001, "app_dictionary"), key=lambda r: r["line_no"])]
    (tmp_path / "apps.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    from_text = jobs.person_profiles_from_text(
        spark, sf0001, log_text=f"{tmp_path}/ad_log_lines", dictionary_text=f"{tmp_path}/apps.txt", stopword_text=f"{tmp_path}/stopwords",
        events_output=f"{tmp_path}/events", rejected_output=f"{tmp_path}/short",
    )
    same_bag(rows_of(from_text), rows_of(jobs.person_profiles_from_text(spark, sf0001)))
    lines = spark.read.parquet(f"{sf0001}/ad_log_lines.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/events").count() + spark.read.parquet(f"{tmp_path}/short").count() == lines


def test_business_areas_of_merged_identities(spark, sf0001):
    plain = jobs.unified_profiles_daily(spark, sf0001).agg(F.sum("weight")).first()[0]
    areas = jobs.unified_profiles_daily(spark, sf0001, business_areas=True).agg(F.sum("weight")).first()[0]
    names, stop, cells = bf.dictionary(sf0001), bf.stopwords(sf0001), bf.cells(sf0001)
    extra = sum(len(bf.event_tags(r, names, stop, cells, {"business_area"})) for r in bf.rows(sf0001, "ad_events") if bf.ids_of(r))
    assert areas - plain == extra > 0
