"""Channel credit, tag rules, campaign reports and nearest cells against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from adlens.functions.times import event_seconds
from adlens.operators.events import event_measures, event_user_ids
from adlens.operators.nearest_cells import nearest_areas
from adlens.plans import profiles, reports
from adlens.schema import GEOHASH_ALPHABET
from tests.conftest import rows_of, same_bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_channel_credit(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/ad_events.parquet").coalesce(1)
    plain = events.select(event_seconds("requestdate").alias("at"), "adplatformproviderid").collect()
    shown, clicked = defaultdict(set), defaultdict(set)
    for u, e, m in zip(event_user_ids(events).collect(), plain, event_measures(events).collect(), strict=True):
        if u.ids and e["at"] is not None:
            if m.impressions:
                shown[u.user_id].add((e["at"], e.adplatformproviderid or 0))
            if m.clicks:
                clicked[u.user_id].add(e["at"])
    steps, won = Counter(), 0
    for user, seen in shown.items():
        paths = defaultdict(list)
        for at, channel in sorted(seen):
            paths[min((c for c in clicked[user] if c >= at), default=None)].append(channel)
        for click, path in paths.items():
            won += click is not None
            steps.update(zip(["start", *path], [*path, "end" if click is None else "click"]))
    channels = sorted({t for _, t in steps if isinstance(t, int)})

    def chance(without: int | None) -> float:
        """Solve for the chance of a click from the start, when steps to one channel are ends."""
        states = ["start", *channels]
        a, b = np.eye(len(states)), np.zeros(len(states))
        for i, s in enumerate(states):
            total = sum(n for (f, _), n in steps.items() if f == s)
            for (f, t), n in steps.items():
                if f == s and t == "click":
                    b[i] += n / total
                elif f == s and t != "end" and t != without:
                    a[i, states.index(t)] -= n / total
        return float(np.linalg.solve(a, b)[0])

    effects = {c: chance(None) - chance(c) for c in channels}
    want = [(c, won * e / sum(effects.values())) for c, e in effects.items()]
    assert won and len(want) > 1
    same_bag(rows_of(reports.channel_credit(spark, data_dir)), want)


def test_tag_rules(spark, data_dir):
    carried = defaultdict(set)
    for r in profiles.user_profiles_daily(spark, data_dir).collect():
        if r.user_id != "其他":
            carried[r.user_id].add(r.tag)
    users = len(carried)
    level = {frozenset([t]): n for t, n in Counter(t for tags in carried.values() for t in tags).items() if 10 * n >= users}
    counts = dict(level)
    while level:  # sets one tag larger, from those that are frequent
        grown = {a | b for a, b in combinations(level, 2) if len(a | b) == len(a) + 1}
        level = {s: n for s in grown if 10 * (n := sum(s <= tags for tags in carried.values())) >= users}
        counts |= level
    want = []
    for tags, n in counts.items():
        for then in tags:
            rest = tags - {then}
            if rest and 2 * n >= counts[rest]:
                want.append((sorted(rest), then, n, n / counts[rest], n / counts[rest] / (counts[frozenset([then])] / users)))
    assert any(len(w[0]) > 1 for w in want)
    same_bag(rows_of(profiles.tag_rules(spark, data_dir)), want)


def _centre(cell: str) -> tuple[float, float]:
    low, high = [-180.0, -90.0], [180.0, 90.0]
    for i, bit in enumerate(b for c in cell for b in f"{GEOHASH_ALPHABET.index(c):05b}"):
        middle = (low[i % 2] + high[i % 2]) / 2
        (low if bit == "1" else high)[i % 2] = middle
    return math.radians((low[0] + high[0]) / 2), math.radians((low[1] + high[1]) / 2)


def _nearest(cells: list[str], cache: list[tuple]) -> set[tuple]:
    sources = [(g, a, *_centre(g)) for g, a in cache if a and a.strip() and g and len(g) == 6 and set(g) <= set(GEOHASH_ALPHABET)]
    out = set()
    for cell in cells:
        lon, lat = _centre(cell)
        best = []
        for g, a, x, y in sources:
            half = math.sin((lat - y) / 2) ** 2 + math.cos(lat) * math.cos(y) * math.sin((lon - x) / 2) ** 2
            best.append((math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(half, 1))) + 0.5), g, a))
        if best:
            d, g, a = min(best)
            out.add((cell, g, a, d))
    return out


def test_nearest_cells_around_the_globe(spark):
    """Made-up cells: both sides of the date line, poles, far corners and unusable sources."""
    cells = ["xbpbpb", "800000", "zzzzzz", "bpbpbp", "000000", "pbpbpb", "s00000", "wx4g0b", "u4pruy", "ezs42e"]
    cache = [("8p0000", "a"), ("xzzzzz", "b"), ("bpbpbn", "c"), ("h00000", "d"), ("wx4g0c", "e"), ("WX4G0B", "upper"), ("wx4g", "short"), ("s00001", " "), (None, "x"), ("s00002", None)]
    table = spark.createDataFrame(cache, "geohash string, areas string")
    asked = spark.createDataFrame([(c, 1) for c in cells], "geohash string, areas int")
    assert set(rows_of(nearest_areas(asked, table))) == _nearest(cells, cache)
    assert nearest_areas(asked, table.limit(0)).count() == 0
    assert nearest_areas(asked.limit(0), table).count() == 0
