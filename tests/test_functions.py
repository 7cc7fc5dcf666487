"""Column functions on hand-built rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.functions.geo import with_geohash
from adlens.functions.numbers import parse_double, parse_int
from adlens.functions.text import non_blank, utf16_length
from adlens.operators.events import event_user_ids
from adlens.schema import EVENT_SCHEMA, ID_COLUMNS
from tests import bruteforce as bf


def test_geohash_known_points(spark):
    pts = [(116.310003, 39.991957, "wx4ew8"), (73.0, 3.0, "t8ecj4"), (136.0, 53.0, "z12twb"), (90.0, 45.0, "y00000")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lon double, lat double")
    got = [r["g"] for r in with_geohash(df, "lon", "lat", "g").collect()]
    assert got == [c for _, _, c in pts]


def test_geohash_outside_area_is_null(spark):
    df = spark.createDataFrame([(72.999, 30.0), (None, 30.0), (float("nan"), 30.0), (100.0, 53.0001)], "lon double, lat double")
    assert [r["g"] for r in with_geohash(df, "lon", "lat", "g").collect()] == [None] * 4


def test_geohash_matches_bisection_on_many_points(spark):
    import random

    rnd = random.Random(7)
    pts = [(round(rnd.uniform(73, 136), rnd.choice([0, 3, 6, 9])), round(rnd.uniform(3, 53), rnd.choice([0, 3, 6]))) for _ in range(3000)]
    # points exactly on cell boundaries
    pts += [(-180 + k * 360 / 32768, -90 + k * 180 / 32768) for k in range(23000, 23100)]
    pts = [(x, y) for x, y in pts if 73 <= x <= 136 and 3 <= y <= 53]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [r["g"] for r in with_geohash(df, "lon", "lat", "g").collect()]
    assert got == [bf.geohash(x, y) for x, y in pts]


def test_blank_and_length(spark):
    values = ["", " ", "\t", "　", " ", "a", " a ", None, " ", "\x1c"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(non_blank("s")).collect()]
    assert got == [not bf.blank(v) for v in values]
    words = ["tv", "news", "ninechars", "a😀", "全角ＡＢ"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [bf.utf16_len(w) for w in words]


@pytest.mark.parametrize(
    "text,expected",
    [("+1", 1), (" 1", None), ("1.0", None), ("abc", None), ("2147483648", None), ("-0", 0), ("", None), ("12", 12), ("1\n", None)],
)
def test_parse_int(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(parse_int("s")).collect()[0][0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [(" 1.5 ", 1.5), ("1e3", 1000.0), ("abc", None), ("", None), ("1,5", None), ("-2", -2.0), (".5", 0.5)],
)
def test_parse_double(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(parse_double("s")).collect()[0][0] == expected


def test_parse_double_nan(spark):
    v = spark.createDataFrame([("NaN",)], "s string").select(parse_double("s")).collect()[0][0]
    assert v != v


def test_identifier_priority_covers_all_columns(spark):
    names = [f.name for f in EVENT_SCHEMA.fields]
    rows = []
    # one event per identifier column, holding that column and every later one
    for i in range(len(ID_COLUMNS)):
        r = {n: None for n in names}
        r["sessionid"] = f"s{i}"
        for j, (c, _) in enumerate(ID_COLUMNS):
            if j >= i:
                r[c] = f"v{j}"
        rows.append(tuple(r[n] for n in names))
    empty = {n: None for n in names}
    empty.update(sessionid="none", imei=" ", mac="　", idfa="")
    rows.append(tuple(empty[n] for n in names))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {r["sessionid"]: (r["user_id"], r["ids"]) for r in event_user_ids(df).collect()}
    for i, (c, p) in enumerate(ID_COLUMNS):
        user, ids = got[f"s{i}"]
        assert user == p + f"v{i}"
        assert ids == [q + f"v{j}" for j, (_, q) in enumerate(ID_COLUMNS) if j >= i]
    assert got["none"] == ("其他", [])


def test_event_user_ids_match_bruteforce(spark, sf001):
    from adlens.plans.reports import event_user_ids as job

    got = sorted((r["sessionid"], r["user_id"], tuple(r["ids"])) for r in job(spark, sf001).collect())
    want = sorted((r["sessionid"], bf.user_of(r), tuple(bf.ids_of(r))) for r in bf.rows(sf001, "ad_events"))
    assert got == want


def test_located_events_match_bruteforce(spark, data_root):
    from adlens.plans.reports import located_events as job

    odd = f"{data_root}/odd"
    got = sorted((r["sessionid"], r["geohash"]) for r in job(spark, odd).collect())
    want = sorted((r["sessionid"], bf.cell_of(r)) for r in bf.rows(odd, "ad_events") if bf.cell_of(r))
    assert got == want


def test_event_app_names_match_bruteforce(spark, data_root):
    from adlens.plans.reports import event_app_names as job

    odd = f"{data_root}/odd"
    d = bf.dictionary(odd)
    got = sorted((r["sessionid"], r["appid"], r["app"] or "\0") for r in job(spark, odd).collect())
    want = sorted((r["sessionid"], r["appid"], bf.app_of(r, d) or "\0") for r in bf.rows(odd, "ad_events"))
    assert got == want
