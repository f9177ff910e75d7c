"""Tables that carry over from one job to the next, and are read by name."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import activities, activity, gear, laps, samples
from pyspark.errors import AnalysisException

from stridelake.plans import ingest, warehouse
from stridelake.plans import queries as Q
from stridelake.plans.versions import VersionedTables
from stridelake.session import new_run_folder
from stridelake.sources.sql_tables import query_versions

DOCUMENT = "file_path string, athlete_id long, landed_at timestamp, body string"


def run_document(number, day):
    body = (f'{{"id": {number}, "name": "run {number}", "sport_type": "Run", "start_date": "2026-05-{day:02}T07:00:00Z", "distance": 5000.0, '
            f'"moving_time": 1500, "average_heartrate": 150.0, "average_cadence": 85.0, "gear_id": "g1"}}')
    return f"{number}.json", 1, dt.datetime(2026, 5, day, 20), body


def test_published_tables_replace_each_other_as_a_set(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    assert tables.current() == {}
    for version in (1, 2):
        spark.range(version).write.parquet(f"{tmp_path}/a{version}")
        tables.publish({"a": f"{tmp_path}/a{version}", **({"b": f"{tmp_path}/a1"} if version == 1 else {})})
    assert {name: t.count() for name, t in tables.current().items()} == {"a": 2, "b": 1}
    assert query_versions(spark, str(tmp_path), "select count(*) from a join b using (id) where id < :n", {"n": 5}).first()[0] == 1
    with pytest.raises(AnalysisException):
        spark.table("a")


def test_nights_build_on_each_other(spark, monkeypatch):
    raw = {"run_activities": activities(spark, [activity(100, dt.date(2026, 4, 20), name="stored")]), "sensor_samples": samples(spark, []),
           "lap_splits": laps(spark, []), "gear_records": gear(spark, [{"gear_id": "g1", "athlete_id": 1, "name": "Shoe"}])}
    docs = spark.createDataFrame([run_document(n, n) for n in range(1, 10)], DOCUMENT)
    streams = spark.createDataFrame([], "file_path string, athlete_id long, activity_id long, landed_at timestamp, body string")
    root = new_run_folder(spark, "test-nights")
    run = lambda *nights: warehouse.successive_nightly_runs(
        spark, raw, docs, streams, spark.createDataFrame([], DOCUMENT), root, [dt.date(2026, 5, n) for n in nights]).current()
    ids = lambda tables: sorted(r[0] for r in tables["fct_activities"].select("activity_id").collect())
    assert ids(run(3)) == [1, 2, 3, 100]
    both = run(9)
    assert ids(both) == [1, 2, 3, 5, 6, 7, 8, 9, 100]  # 4 was never among the five most recent
    assert both["fct_daily_training_log"].agg({"date_day": "max"}).first()[0] == dt.date(2026, 5, 9)
    assert both["quality_report"].where("passed").count() == 7

    monkeypatch.setattr(warehouse.metrics, "pace_trend_from_weekly", lambda weekly: weekly.select("no such column"))
    with pytest.raises(AnalysisException):
        run(9)
    assert ids(VersionedTables(spark, root).current()) == ids(both)


def test_history_job_on_its_own_tables(spark):
    raw = {"run_activities": activities(spark, []), "sensor_samples": samples(spark, []), "lap_splits": laps(spark, []),
           "gear_records": gear(spark, [])}
    docs = spark.createDataFrame([run_document(n, n) for n in range(1, 8)], DOCUMENT)
    streams = spark.createDataFrame([("s", 1, 1, dt.datetime(2026, 5, 1), '{"time": {"data": [0, 5]}, "heartrate": {"data": [150, 150]}}')],
                                    "file_path string, athlete_id long, activity_id long, landed_at timestamp, body string")
    root = new_run_folder(spark, "test-history")
    for _ in range(2):
        report = warehouse.backfill_and_build(spark, raw, docs, streams, spark.createDataFrame([], DOCUMENT), root)
    assert [(r["failing_rows"], r["passed"]) for r in report.collect()] == [(0, True)] * 7
    tables = VersionedTables(spark, root).current()
    assert tables["fct_activities"].count() == 7 and tables["sensor_samples"].count() == 2
    assert tables["rejected_inputs"].count() == 0


def test_later_build_replaces_the_earlier_one(spark, tiny_dir):
    from stridelake.plans.versions import versions_of

    first = Q.build_warehouse(spark, tiny_dir)
    before = versions_of(spark, tiny_dir).current()["training_load"].inputFiles()
    assert sorted(map(tuple, Q.build_warehouse(spark, tiny_dir).collect())) == sorted(map(tuple, first.collect()))
    assert not set(versions_of(spark, tiny_dir).current()["training_load"].inputFiles()) & set(before)


def test_all_relations_can_be_queried(spark, tiny_dir, sf_dir):
    for name in warehouse.RELATIONS:
        assert Q.query_tables(spark, tiny_dir, f"select * from {name}", {}).columns
    small, large = (Q.query_tables(spark, d, "select count(*) from sensor_samples", {}) for d in (tiny_dir, sf_dir))
    assert small.first()[0] < large.first()[0]


def test_track_points_overwrite_samples(spark):
    track = ('<gpx><trk><trkseg><trkpt lat="1.5" lon="2.5"><ele>7</ele><time>2026-05-03T07:00:00Z</time></trkpt>'
             '<trkpt lat="1.6" lon="2.6"><time>2026-05-03T07:00:09Z</time></trkpt></trkseg></trk></gpx>')
    stored = samples(spark, [{"activity_id": 5, "time_offset": 0, "athlete_id": 1, "heartrate": 150.0, "source": "api"},
                             {"activity_id": 5, "time_offset": 1, "athlete_id": 1, "heartrate": 151.0, "source": "api"}])
    files = spark.createDataFrame([("t/5.gpx", 1, track), ("t/6.gpx", 1, "<gpx><trk>")], "file_path string, athlete_id long, content string")
    found = ingest.load_gpx_tracks(stored, files).select("time_offset", "heartrate", "latitude", "altitude", "source").collect()
    assert sorted(map(tuple, found), key=str) == [(0, None, 1.5, 7.0, "gpx"), (1, 151.0, None, None, "api"), (9, None, 1.6, None, "gpx")]
