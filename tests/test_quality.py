"""Duplicates, validation, reach estimates and price quantiles."""

from __future__ import annotations

import math
from collections import Counter

from adlens.plans import quality as jobs
from tests import bruteforce as bf
from tests.conftest import duckdb_rows


def test_duplicates_match_duckdb(spark, data_root):
    odd = f"{data_root}/odd"
    cols = [r[0] for r in duckdb_rows(odd, "DESCRIBE ad_events")]
    sql = f"""SELECT sessionid, requestmode, requestdate, count(*)::BIGINT
              FROM ad_events GROUP BY {", ".join('"' + c + '"' for c in cols)} HAVING count(*) >= 2"""
    want = sorted(duckdb_rows(odd, sql), key=repr)
    got = sorted((tuple(r) for r in jobs.duplicate_event_rows(spark, odd).collect()), key=repr)
    assert got == want


def test_validation_matches_model(spark, data_root):
    odd = f"{data_root}/odd"

    def unusable(p):
        return p is not None and (math.isnan(p) or abs(p) >= 1e22)

    c = Counter()
    for r in bf.rows(odd, "ad_events"):
        c["requestmode_unknown"] += bf.num(r["requestmode"]) not in (1, 2, 3)
        c["processnode_unknown"] += bf.num(r["processnode"]) not in (1, 2, 3)
        c["client_unknown"] += bf.num(r["client"]) not in (1, 2, 3)
        c["no_identifier"] += not bf.ids_of(r)
        c["no_cell"] += bf.cell_of(r) is None
        c["province_blank"] += bf.blank(r["provincename"])
        c["price_unusable"] += unusable(r["winprice"]) or unusable(r["adpayment"])
        c["slot_type_nonpositive"] += bf.num(r["adspacetype"]) <= 0
    got = {r["check"]: r["failing_rows"] for r in jobs.event_validation(spark, odd).collect()}
    assert got == dict(c)


def _exact_users(data_dir, key):
    users = {}
    for r in bf.rows(data_dir, "ad_events"):
        k = key(r)
        users.setdefault(k, set())
        u = bf.user_of(r)
        if u != "其他":
            users[k].add(u)
    return {k: len(v) for k, v in users.items()}


def test_distinct_users_exact_and_approx(spark, sf001):
    exact = _exact_users(sf001, lambda r: (r["provincename"] or "", r["cityname"] or ""))
    got = {(r[0], r[1]): r[2] for r in jobs.region_distinct_users(spark, sf001).collect()}
    assert got == exact
    approx = {(r[0], r[1]): r[2] for r in jobs.region_distinct_users_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n), (k, n, approx[k])


def test_app_distinct_users_approx(spark, sf001):
    d = bf.dictionary(sf001)
    exact = _exact_users(sf001, lambda r: bf.app_of(r, d) if bf.app_of(r, d) is not None else "unknow")
    approx = {r["app"]: r["users"] for r in jobs.app_distinct_users_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n), (k, n, approx[k])


def test_winprice_quantiles_ranks(spark, data_root):
    odd = f"{data_root}/odd"
    prices = {}
    for r in bf.rows(odd, "ad_events"):
        win = (bf.num(r["iseffective"]) == 1 and bf.num(r["isbilling"]) == 1 and bf.num(r["isbid"]) == 1
               and bf.num(r["iswin"]) == 1 and bf.num(r["adorderid"]) != 0)
        p = r["winprice"]
        if win and p is not None and not math.isnan(p) and abs(p) < 1e22:
            prices.setdefault((r["provincename"] or "", r["cityname"] or ""), []).append(p)
    got = {(r[0], r[1]): (r["wins"], r["p50"], r["p90"]) for r in jobs.winprice_quantiles_by_region(spark, odd).collect()}
    assert got.keys() == prices.keys()
    for k, values in prices.items():
        values.sort()
        n = len(values)
        assert got[k][0] == n
        for q, v in ((0.5, got[k][1]), (0.9, got[k][2])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (k, q)
