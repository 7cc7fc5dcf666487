"""Reports against their reference SQL and against each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.plans import reports as jobs
from adlens.plans.sql import reference_sql
from adlens.schema import MEASURES
from tests.conftest import duckdb_rows, rows_of, same_bag


def test_region_report_matches_reference_sql(spark, sf001):
    got = rows_of(jobs.region_report(spark, sf001))
    want = duckdb_rows(sf001, reference_sql("region_report"))
    same_bag(got, want)


def test_region_report_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    got = rows_of(jobs.region_report(spark, odd))
    want = duckdb_rows(odd, reference_sql("region_report"))
    same_bag(got, want)



def test_report_laws_and_totals_agree(spark, sf001):
    region = jobs.region_report(spark, sf001)
    totals = jobs.report_totals(spark, sf001).collect()[0]
    sums = region.agg(*[F.sum(m).alias(m) for m in MEASURES]).collect()[0]
    for name in MEASURES:
        assert abs(float(sums[name]) - float(totals[name])) < 1e-6, name
    for other in (jobs.app_report(spark, sf001), jobs.device_report(spark, sf001),
                  jobs.channel_report(spark, sf001), jobs.region_app_report(spark, sf001)):
        s = other.agg(*[F.sum(m).alias(m) for m in MEASURES]).collect()[0]
        for name in MEASURES:
            assert abs(float(s[name]) - float(totals[name])) < 1e-6, name
    assert totals["raw_requests"] >= totals["valid_requests"] >= totals["ad_requests"]
    assert totals["wins"] <= totals["bids"]
    assert region.where("raw_requests < valid_requests or valid_requests < ad_requests or wins > bids").count() == 0


def test_top_apps_rank_order(spark, sf001):
    top = jobs.top_apps_by_clicks(spark, sf001).collect()
    app_rows = jobs.app_report(spark, sf001).select("app", "clicks").collect()
    expected = sorted(((-r["clicks"], r["app"].encode()) for r in app_rows))[:10]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert [(-r["clicks"], r["app"].encode()) for r in top] == expected


def test_region_counts_sum_to_rows(spark, sf001):
    counts = jobs.region_event_counts(spark, sf001)
    total = counts.agg(F.sum("event_count")).collect()[0][0]
    assert total == spark.read.parquet(f"{sf001}/ad_events.parquet").count()


def test_database_rows_are_the_region_counts(spark, sf001):
    # Without a connection the job only returns the rows one run would append.
    got = rows_of(jobs.region_counts_to_database(spark, sf001))
    want = duckdb_rows(sf001, reference_sql("region_event_counts"))
    same_bag(got, want)


def test_database_append_needs_a_table(spark):
    from adlens.sinks.jdbc import append_to_table

    rows = spark.createDataFrame([("p", "c", 1)], "provincename string, cityname string, event_count long")
    try:
        append_to_table(rows, "jdbc:none", "")
    except ValueError:
        return
    raise AssertionError("an empty table name was accepted")


def test_numbers_are_written_as_shortest_doubles(spark):
    from adlens.functions.numbers import double_texts

    cases = {
        0.0: "0.0", 3.0: "3.0", 0.5: "0.5", 3.53414: "3.53414", 9999999.0: "9999999.0", 1e7: "1.0E7", 12345678.0: "1.2345678E7",
        0.001: "0.001", 5e-4: "5.0E-4", -3.5: "-3.5", 2.0**-44: "5.684341886080802E-14", 0.1 + 0.2: "0.30000000000000004",
    }
    rows = spark.createDataFrame([(v,) for v in cases], "v double").select("v", double_texts("v")[0].alias("text")).collect()
    assert {r.v: r.text for r in rows} == cases


def test_amounts_are_nearest_doubles(spark):
    from adlens.functions.numbers import money_to_units

    sums = spark.createDataFrame([("3534.14",), ("0",), ("-0.000001",), ("72950.29",)], "s string")
    got = [r[0] for r in sums.select(money_to_units(sums.s.cast("decimal(38,6)"))).collect()]
    assert got == [3.53414, 0.0, -1e-9, 72.95029]
