"""What jobs write is read back; nothing that exists is overwritten.  Rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from adlens.plans import  profiles, reports
from adlens.sources.geocode import parsed_responses


@pytest.mark.parametrize(("text", "parsed"), [
    ('{"status":"1"}', True), (' {"status":"1"} \n', True), ('{"status":"1"} junk', False), ('{"a":1}] x', False), ('{"a":1}} x', False),
    ('{"a":1},{"b":2}', False), ('{"a":1},"x":2', False), ('{"a":1,"a":2}', False), ("[]", False), ("7", False), ("", False), (None, False),
])
def test_one_whole_object_per_response(spark, text, parsed):
    frame = spark.createDataFrame([(text,)], "response string")
    assert parsed_responses(frame).first().parsed is parsed


def test_report_text_and_json_are_written_once(spark, sf0001, tmp_path):
    rows = reports.region_report(spark, sf0001, text_output=f"{tmp_path}/region").count()
    assert spark.read.text(f"{tmp_path}/region").count() == rows
    rows = reports.app_report(spark, sf0001, text_output=f"{tmp_path}/app").count()
    assert spark.read.text(f"{tmp_path}/app").count() == rows
    counts = reports.region_event_counts(spark, sf0001, json_output=f"{tmp_path}/counts")
    written = spark.read.json(f"{tmp_path}/counts")
    assert written.count() == counts.count() and written.agg({"event_count": "sum"}).first() == counts.agg({"event_count": "sum"}).first()
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        reports.region_report(spark, sf0001, text_output=f"{tmp_path}/mine")
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


def test_database_needs_url_and_table(spark, sf0001):
    with pytest.raises(ValueError, match="table name"):
        reports.region_counts_to_database(spark, sf0001, url="jdbc:none:x")


def test_profile_stores_are_written(spark, sf0001, tmp_path):
    for job in (profiles.user_profiles_daily, profiles.unified_profiles_daily):
        path = f"{tmp_path}/{job.__name__}"
        job(spark, sf0001, store_path=path).count()
        assert spark.read.parquet(path).count() > 0
