"""Geocode responses, POI counts and the geo-cell cache."""

from __future__ import annotations

from collections import Counter
from adlens.sources import geocode as gc
from tests import bruteforce as bf

# Made-up geocoding responses for the test, including malformed ones.
POI_CASE = [
    '{"status":"0"}',
    '{"status":"1","regeocode":{"pois":[1,2',
    '{"status":"1","regeocode":{"pois":[{"businessarea":"A","type":"x;y"},7,'
    '{"businessarea":[],"type":"x;;z"},{"type":[]}]}}',
]


def _responses(spark, docs):
    return spark.createDataFrame([(100.0, 30.0, d) for d in docs], "lon double, lat double, response string")


def test_response_check_odd_documents(spark):
    docs = [
        '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[],{"name":" "},{"name":"n1"},{"id":1}]},'
        '"pois":[{"a":1},3]}}',
        "not json",
        "[1,2]",
        '{"regeocode":{}}',
    ]
    got = [(r["parsed"], r["status"], r["poi_objects"], r["area_names"])
           for r in gc.response_check(_responses(spark, docs)).collect()]
    assert got == [(True, 1, 1, 1), (False, None, 0, 0), (False, None, 0, 0), (True, 0, 0, 0)]


def _cache_model(data_dir):
    cache = bf.cells(data_dir)
    states, per_cell = Counter(), Counter()
    for r in bf.rows(data_dir, "ad_events"):
        c = bf.cell_of(r)
        if c is None:
            continue
        state = "missing" if c not in cache else ("empty" if bf.blank(cache[c]) else "cached")
        states[state] += 1
        per_cell[(state, c)] += 1
    return cache, states, per_cell
