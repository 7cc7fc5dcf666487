"""What the jobs move between tasks; all rows are made up for the tests."""

from __future__ import annotations

from adlens.operators import components, identity, segments
from adlens.schema import ID_COLUMNS
from adlens.session import stored_by


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rounds_move_numbers_in_the_order_of_the_texts(spark, monkeypatch):
    rounds, types = components._labels, []

    def checked(spark, edges, *rest):
        types.extend(t for _, t in edges.dtypes)
        return rounds(spark, edges, *rest)

    monkeypatch.setattr(components, "_labels", checked)
    edges = spark.createDataFrame([("é", "z"), ("b", "z"), ("B", "a"), ("10", "9"), ("x", "x")], "src string, dst string")
    vertices = spark.createDataFrame([("alone",), ("a",)], "id string")
    got = {tuple(r) for r in components.connected_components(spark, edges, vertices).collect()}
    assert got == {("é", "b"), ("z", "b"), ("b", "b"), ("a", "B"), ("B", "B"), ("9", "10"), ("10", "10"), ("x", "x"), ("alone", "alone")}
    assert types == ["bigint", "bigint"]


def test_links_without_placeholders_need_no_join_on_identifier_lists(spark, monkeypatch):
    plans = []

    def seen(spark, edges, *rest):
        plans.append(_plan(edges))
        return components.connected_components(spark, edges, *rest)

    monkeypatch.setattr(identity, "connected_components", seen)
    names = [column for column, _ in ID_COLUMNS]
    rows = [(f"a{i}", "shared", *[None] * (len(names) - 2)) for i in range(4)]
    events = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    got = {r.id: r.component for r in identity.split_identities(spark, events).collect()}
    assert sorted(v is None for v in got.values()) == [False] * 4 + [True]
    assert all(v in (None, k) for k, v in got.items())
    assert "hashpartitioning(ids" not in plans[1]


def test_segment_rounds_leave_the_tags_of_profiles_in_place(spark, monkeypatch):
    rows = [(f"p{i}", 1, f"t{j}", 0.5) for i in range(6) for j in (i % 2, 2, 3, 4)]
    entries = stored_by(spark.createDataFrame(rows, "profile string, users long, tag string, weight double"), "made-up-tags", "profile")
    centres = spark.createDataFrame([("t0", [1.0, 0.0]), ("t1", [0.0, 1.0])], "tag string, centre array<double>")
    plans = []
    monkeypatch.setattr(segments, "stored", lambda df, purpose: plans.append(_plan(df)) or df)
    got = {r.profile: r.segment for r in segments._assigned(entries, centres, 2).collect()}
    assert got == {f"p{i}": i % 2 for i in range(6)}
    assert "hashpartitioning" not in plans[0]
