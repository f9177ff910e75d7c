"""Days and ranges are UTC in any session, and merges of landed text are strict."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import activities, gear

from stridelake.operators import dashboard, marts
from stridelake.plans import queries
from stridelake.sources.payloads import parse_activity_documents


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_activity_days_do_not_follow_the_session(spark, zone):
    from pyspark.sql import functions as F

    from helpers import activity

    late = activities(spark, [activity(1, dt.date(2026, 5, 3))]).withColumn(
        "start_date", F.timestamp_seconds(F.lit(1_777_852_740)))  # 2026-05-03 23:59 UTC
    fct = marts.fct_activities(late, gear(spark, []))
    assert fct.first()["date_day"] == dt.date(2026, 5, 3)
    assert dashboard.filter_activities(fct, "2026-05-03", "2026-05-03").count() == 1
    assert dashboard.filter_activities(fct, "2026-05-04", "2026-05-04").count() == 0


def test_gear_ranges_do_not_follow_the_session(spark, zone):
    from pyspark.sql import functions as F

    from helpers import activity
    from stridelake.operators import gear as usage

    early = activities(spark, [activity(1, dt.date(2026, 5, 3))]).withColumn(
        "start_date", F.timestamp_seconds(F.lit(1_777_777_200)))  # 2026-05-03 03:00 UTC
    fct = marts.fct_activities(early, gear(spark, [{"gear_id": "g1", "athlete_id": 1, "name": "Shoe"}]))
    for query in (usage.gear_weekly_usage, usage.weekly_gear_mileage_by_sport):
        assert [r["week"] for r in query(fct, "2026-05-03", "2026-05-03").collect()] == [dt.date(2026, 4, 27)]
        assert query(fct, "2026-05-04", "2026-05-10").count() == query(fct, "2026-04-26", "2026-05-02").count() == 0


def test_document_times_do_not_follow_the_session(spark, zone):
    from pyspark.sql import functions as F

    texts = {"2026-05-03T06:00:00": 1_777_788_000, "2026-05-03T06:00:00Z": 1_777_788_000, "2026-05-03T08:00:00+02:00": 1_777_788_000,
             "2026-05-03": 1_777_766_400, "2026-05-03T06:00:00.250Z": 1_777_788_000, "soon": None}
    docs = spark.createDataFrame([(t, 1, dt.datetime(2026, 1, 1), f'{{"id": 2, "start_date": "{t}"}}') for t in texts],
                                 "file_path string, athlete_id long, landed_at timestamp, body string")
    found = parse_activity_documents(docs).select("file_path", F.unix_seconds("start_date"))
    assert dict(map(tuple, found.collect())) == texts


def test_text_after_a_document_is_rejected(spark):
    rows = [("a", '{"id": 2} junk'), ("b", '{"id": 2}  '), ("c", '{"id": 2}, {"id": 3}')]
    docs = spark.createDataFrame([(f, 1, dt.datetime(2026, 1, 1), b) for f, b in rows],
                                 "file_path string, athlete_id long, landed_at timestamp, body string")
    found = {r["file_path"]: r["_reject_reason"] for r in parse_activity_documents(docs).collect()}
    assert found == {"a": "unparsable", "b": None, "c": "unparsable"}


def test_quality_report_without_its_table(spark, tmp_path):
    rows = queries.quality_report(spark, str(tmp_path)).collect()
    assert rows and all(r["failing_rows"] is None and r["passed"] is False for r in rows)


def test_streams_read_tables_of_one_and_of_several_files(spark, tiny_dir, tmp_path):
    import os

    for name in ("stream_payloads", "sensor_samples"):
        os.symlink(os.path.join(tiny_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet") if name == "sensor_samples" else (
            spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet")))
    one = queries.incremental_stream_samples(spark, tiny_dir).drop("ingested_at")
    several = queries.incremental_stream_samples(spark, str(tmp_path)).drop("ingested_at")
    assert one.count() == several.count() > spark.read.parquet(os.path.join(tiny_dir, "sensor_samples.parquet")).count()
    assert one.exceptAll(several).count() == 0
