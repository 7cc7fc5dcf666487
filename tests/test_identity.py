"""Connected components and identity resolution against union-find."""

from __future__ import annotations

from collections import Counter

import pytest

from adlens.operators.components import connected_components
from adlens.plans import profiles as jobs
from tests import bruteforce as bf


def _labels(df) -> dict:
    return {r["id"]: r["component"] for r in df.collect()}


def _edges(spark, pairs, kind="long"):
    return spark.createDataFrame(pairs, f"src {kind}, dst {kind}")


def test_demo_graph(spark):
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (21, 138), (44, 138), (5, 158), (7, 158)]
    vertices = spark.createDataFrame([(v,) for v in [1, 2, 6, 9, 133, 138, 158, 16, 44, 21, 5, 7]], "id long")
    got = _labels(connected_components(spark, _edges(spark, edges), vertices))
    for v in [1, 2, 6, 9, 16, 21, 44, 133, 138]:
        assert got[v] == 1
    for v in [5, 7, 158]:
        assert got[v] == 5


@pytest.mark.parametrize(
    "pairs,isolated",
    [
        ([], [3]),
        ([(4, 4)], []),
        ([(1, 2), (2, 3), (3, 1), (3, 1), (2, 1)], [9]),
        ([(i, i + 1) for i in range(256)], []),
        ([(i + 1, i) for i in range(100, 0, -1)] + [(500, 7)], [1000]),
    ],
)
def test_small_graphs(spark, pairs, isolated):
    vertices = spark.createDataFrame([(v,) for v in isolated], "id long")
    got = _labels(connected_components(spark, _edges(spark, pairs), vertices))
    assert got == bf.components(pairs, isolated)


def test_string_ids_use_binary_order(spark):
    pairs = [("b", "é"), ("é", "Z"), ("a", "a"), ("IMAa", "x"), ("IMBB", "y")]
    got = _labels(connected_components(spark, _edges(spark, pairs, "string")))
    assert got == bf.components(pairs)
    assert got["é"] == "Z"


def test_graph_components_match_union_find(spark, data_root):
    odd = f"{data_root}/odd"
    pairs = [(r["src"], r["dst"]) for r in bf.rows(odd, "graph_edges")]
    nodes = [r["id"] for r in bf.rows(odd, "graph_vertices")]
    assert _labels(jobs.graph_components(spark, odd)) == bf.components(pairs, nodes)


def test_graph_component_members(spark, sf001):
    vertices = bf.rows(sf001, "graph_vertices")
    pairs = [(r["src"], r["dst"]) for r in bf.rows(sf001, "graph_edges")]
    labels = bf.components(pairs, [v["id"] for v in vertices])
    want = {}
    for v in vertices:
        want.setdefault(labels[v["id"]], []).append((v["id"], v["name"], v["age"]))
    got = {r["component"]: [tuple(m) for m in r["members"]] for r in jobs.graph_component_members(spark, sf001).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_identity_components_and_sizes(spark, sf001):
    labels = bf.identity_labels(sf001)
    assert _labels(jobs.identity_components(spark, sf001)) == labels
    events = Counter()
    for r in bf.rows(sf001, "ad_events"):
        ids = bf.ids_of(r)
        if ids:
            events[labels[ids[0]]] += 1
    ids_per = Counter(labels.values())
    got = {r["component"]: (r["id_count"], r["event_count"]) for r in jobs.component_sizes(spark, sf001).collect()}
    assert got == {c: (ids_per[c], events[c]) for c in ids_per}
    top = sorted(got.items(), key=lambda kv: (-kv[1][0], kv[0].encode("utf-8")))[:20]
    largest = jobs.largest_identity_components(spark, sf001).orderBy("rank").collect()
    assert [(r["component"], r["id_count"], r["event_count"]) for r in largest] == [(c, a, b) for c, (a, b) in top]
    members = {r["component"]: r["ids"] for r in jobs.identity_component_members(spark, sf001).collect()}
    want = {}
    for i, c in labels.items():
        want.setdefault(c, []).append(i)
    assert members == {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in want.items()}


def test_identity_edges_and_fanout(spark, sf001):
    edges, partners = set(), {}
    for r in bf.rows(sf001, "ad_events"):
        ids = list(dict.fromkeys(bf.ids_of(r)))
        for i in ids:
            if ids:
                edges.add((ids[0], i))
            partners.setdefault(i, set()).update(x for x in ids if x != i)
    got = {(r["src"], r["dst"]) for r in jobs.identity_edges(spark, sf001).collect()}
    assert got == edges
    fan = {r["id"]: r["linked_ids"] for r in jobs.identifier_fanout(spark, sf001).collect()}
    assert fan == {k: len(v) for k, v in partners.items()}


def test_identity_hand_cases(spark):
    from adlens.operators.identity import identity_components, identity_vertices, unified_profiles
    from adlens.schema import EVENT_SCHEMA

    names = [f.name for f in EVENT_SCHEMA.fields]

    def event(**kw):
        r = {n: None for n in names}
        r.update(adplatformproviderid=1, **kw)
        return tuple(r[n] for n in names)

    events = spark.createDataFrame(
        [
            event(imei="a", mac="b"),
            event(mac="b", idfa="c"),
            event(androidid="z", imeimd5="y"),
            event(),
            event(imei="Aa"),
            event(imei="BB"),
            event(imei="q", imeimd5="q"),
        ],
        EVENT_SCHEMA,
    )
    labels = identity_components(spark, events)
    got = _labels(labels)
    assert got == {"IMa": "IDc", "MCb": "IDc", "IDc": "IDc", "ADz": "ADz", "IMy": "ADz",
                   "IMAa": "IMAa", "IMBB": "IMBB", "IMq": "IMq"}
    dictionary = spark.createDataFrame([], "appid string, app_name string")
    stop = spark.createDataFrame([], "word string")
    unified = {(r["component"], r["tag"]): r["weight"]
               for r in unified_profiles(identity_vertices(events, dictionary, stop), labels).collect()}
    assert unified[("IDc", "CN1")] == 2
    assert unified[("IDc", "IDc")] == 0 and unified[("IDc", "IMa")] == 0 and unified[("IDc", "MCb")] == 0
    assert unified[("IMq", "CN1")] == 1


def test_unified_weight_law(spark, sf001):
    unified = jobs.unified_profiles_daily(spark, sf001)
    total = unified.groupBy().sum("weight").collect()[0][0]
    model = bf.profiles(sf001, {"ad_slot", "channel", "app", "device", "keyword", "region"})
    assert total == sum(w for (u, _), w in model.items() if u != "其他")
