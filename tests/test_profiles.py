"""Tag families and profiles against the plain-Python model; store behaviour."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.plans import profiles as jobs
from tests import bruteforce as bf

FAMILY_JOBS = {
    "ad_slot": jobs.tags_ad_slot,
    "channel": jobs.tags_channel,
    "app": jobs.tags_app,
    "device": jobs.tags_device,
    "keyword": jobs.tags_keyword,
    "region": jobs.tags_region,
    "business_area": jobs.tags_business_area,
}


def _counter(df) -> Counter:
    return Counter({(r["user_id"], r["tag"]): r["weight"] for r in df.collect()})


@pytest.mark.parametrize("family", sorted(FAMILY_JOBS))
def test_family_matches_model_on_odd_rows(spark, data_root, family):
    odd = f"{data_root}/odd"
    assert _counter(FAMILY_JOBS[family](spark, odd)) == bf.profiles(odd, {family})


def test_user_profiles_match_model(spark, sf001):
    assert _counter(jobs.user_profiles_daily(spark, sf001)) == bf.profiles(sf001)


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned for lookups too large to broadcast."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_with_large_lookups(spark, data_root, folder, no_broadcast):
    d = f"{data_root}/{folder}"
    assert _counter(jobs.user_profiles_daily(spark, d)) == bf.profiles(d)


def test_tag_hand_cases(spark):
    from adlens.operators.tagging import ALL_FAMILIES, user_profiles
    from adlens.schema import EVENT_SCHEMA

    names = [f.name for f in EVENT_SCHEMA.fields]

    def event(**kw):
        r = {n: None for n in names}
        r.update(kw)
        return tuple(r[n] for n in names)

    events = spark.createDataFrame(
        [
            event(imei="a", adspacetype=5, adspacetypename="banner", client=9, networkmannername="WIFI",
                  ispname="联通", keywords="tv|news|news|ninechars|stop|a😀", provincename="P1", cityname="\t",
                  appid="x1", appname=" ", adplatformproviderid=None),
            event(imei="a", adspacetype=123, adspacetypename="", appid="x2", appname="Own"),
            event(imei="a", adspacetype=0, appid="nope", appname=None),
        ],
        EVENT_SCHEMA,
    )
    dictionary = spark.createDataFrame([("x1", "Dict"), ("x2", "Ignored")], "appid string, app_name string")
    stop = spark.createDataFrame([("stop",)], "word string")
    cells = spark.createDataFrame([], "geohash string, areas string")
    got = _counter(user_profiles(events, ALL_FAMILIES, dictionary, stop, cells))
    want = Counter({
        ("IMa", "LC05"): 1, ("IMa", "LNbanner"): 1, ("IMa", "LC123"): 1,
        ("IMa", "CN0"): 3, ("IMa", "APPDict"): 1, ("IMa", "APPOwn"): 1, ("IMa", "APP其他"): 1,
        ("IMa", "D00010004"): 3, ("IMa", "D00020005"): 3, ("IMa", "D00030002"): 1, ("IMa", "D00030004"): 2,
        ("IMa", "Knews"): 2, ("IMa", "Ka😀"): 1, ("IMa", "ZPP1"): 1,
    })
    assert got == want


def test_profile_store_upsert_reruns(spark, tmp_path):
    from adlens.sinks.profile_store import read_store, upsert_day

    store = str(tmp_path / "store")

    def packed(rows):
        return spark.createDataFrame(rows, "user_id string, tags string")

    upsert_day(spark, packed([("a", "(x,1)"), ("b", "(y,2)")]), "20260101", store)
    upsert_day(spark, packed([("a", "(x,5)")]), "20260102", store)
    upsert_day(spark, packed([("a", "(z,9)")]), "20260101", store)
    upsert_day(spark, packed([("a", "(z,9)")]), "20260101", store)
    got = sorted(tuple(r) for r in read_store(spark, store).select("user_id", "day", "tags").collect())
    assert got == [("a", "20260101", "(z,9)"), ("a", "20260102", "(x,5)"), ("b", "20260101", "(y,2)")]


def test_profile_store_upsert_job_keeps_history(spark, sf001):
    out = jobs.profile_store_upsert(spark, sf001)
    history = spark.read.parquet(f"{sf001}/profile_history.parquet")
    profiles = jobs.user_profiles_daily(spark, sf001)
    users = {r[0] for r in profiles.select("user_id").distinct().collect()}
    got = {(r["user_id"], r["day"]): r["tags"] for r in out.collect()}
    for r in history.collect():
        if not (r["day"] == "20261130" and r["user_id"] in users):
            assert got[(r["user_id"], r["day"])] == r["tags"]
    weights = {}
    for r in profiles.collect():
        weights.setdefault(r["user_id"], []).append((r["tag"], r["weight"]))
    for u, entries in weights.items():
        entries.sort(key=lambda e: e[0].encode("utf-8"))
        assert got[(u, "20261130")] == ",".join(f"({t},{w})" for t, w in entries)
    assert out.count() == len(got)


def _parse_value(v: str):
    entries = (e.rpartition(",") for e in v[1:-1].split("),(") if e)
    return [(tag, int(weight)) for tag, _, weight in entries]


def test_history_totals_and_latest(spark, data_root):
    odd = f"{data_root}/odd"
    hist = bf.rows(odd, "profile_history")
    weight, days = Counter(), {}
    for r in hist:
        for t, w in _parse_value(r["tags"]):
            weight[(r["user_id"], t)] += w
            days.setdefault((r["user_id"], t), set()).add(r["day"])
    got = {(r["user_id"], r["tag"]): (r["weight"], r["days"]) for r in jobs.profile_history_totals(spark, odd).collect()}
    assert got == {k: (weight[k], len(days[k])) for k in weight}
    latest = {}
    for r in hist:
        if r["user_id"] not in latest or r["day"] > latest[r["user_id"]][0]:
            latest[r["user_id"]] = (r["day"], r["tags"])
    got = {r["user_id"]: (r["day"], r["tags"]) for r in jobs.latest_profiles(spark, odd).collect()}
    assert got == latest


def test_audience_queries(spark, sf001):
    model = bf.profiles(sf001)
    ident = {k: v for k, v in model.items() if k[0] != "其他"}
    by_tag = Counter(t for (_, t) in ident)
    assert {r["tag"]: r["users"] for r in jobs.tag_user_counts(spark, sf001).collect()} == dict(by_tag)
    per_user = {}
    for (u, t), w in ident.items():
        per_user.setdefault(u, {})[t] = w
    want = {u: tags["D00010001"] + tags["D00020001"] for u, tags in per_user.items()
            if "D00010001" in tags and "D00020001" in tags}
    assert {r["user_id"]: r["weight"] for r in jobs.tag_audience(spark, sf001).collect()} == want
    top = {}
    for u, tags in per_user.items():
        ranked = sorted(tags.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
        for i, (t, w) in enumerate(ranked, 1):
            top[(u, i)] = (t, w)
    got = {(r["user_id"], r["rank"]): (r["tag"], r["weight"]) for r in jobs.user_top_tags(spark, sf001).collect()}
    assert got == top


def test_top_keywords(spark, sf001):
    stop = bf.stopwords(sf001)
    c = Counter()
    for r in bf.rows(sf001, "ad_events"):
        if r["keywords"] is not None:
            for tok in r["keywords"].split("|"):
                if 3 <= bf.utf16_len(tok) <= 8 and tok not in stop:
                    c[tok] += 1
    want = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r["keyword"], r["occurrences"]) for r in jobs.top_keywords(spark, sf001).orderBy("rank").collect()]
    assert got == want


def test_custom_rule(spark, sf0001):
    def rule(events):
        return F.array(F.concat(F.lit("RM"), F.coalesce("requestmode", F.lit(0)).cast("string")))

    got = _counter(jobs.custom_tag_profiles(spark, sf0001, rule))
    want = Counter()
    for r in bf.rows(sf0001, "ad_events"):
        want[(bf.user_of(r), "RM" + str(bf.num(r["requestmode"])))] += 1
    assert got == want
