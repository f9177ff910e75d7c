"""Documents and files with rare but valid contents, made up for the test."""

from __future__ import annotations

import datetime as dt

from stridelake.sources import files, payloads

LANDED = "file_path string, athlete_id long, landed_at timestamp, body string"


def landed(spark, bodies):
    return spark.createDataFrame([(str(i), 1, dt.datetime(2026, 5, 1), b) for i, b in enumerate(bodies)], LANDED)


def test_keys_repeated_inside_other_fields_lose_nothing(spark):
    bodies = ['{"id": 1, "name": "new", "gear_id": "g1", "x": {"k": 1, "k": 2}}',
              '{"id": 1, "name": "new", "gear_id": "g1", "x": [{"y": {"k": 1, "k": {"k": 3}}}], "splits_metric": [{"split": 1, "z": 1, "z": 2}]}',
              '{"id": 1, "name": "new", "gear_id": "g1", "map": {"summary_polyline": "p", "k": 1, "k": 2}}',
              '{"id": 1, "name": "old", "name": "new", "gear_id": "g1"}',
              '{"id": 1, "name": {"k": 1, "k": 2}, "gear_id": "g1"}']
    docs = landed(spark, bodies)
    rows = payloads.normalize_activity_payloads(docs).orderBy("file_path").collect()
    assert [(r["name"], r["gear_id"], r["map_polyline"]) for r in rows] == [
        ("new", "g1", None), ("new", "g1", None), ("new", "g1", "p"), ("new", "g1", None), (None, "g1", None)]
    assert rows[2]["fields_present"] == ["gear_id", "map_polyline", "name", "source"]
    assert payloads.laps_from_payloads(docs).count() == 1


def test_values_of_other_types_are_null_but_set(spark):
    body = '{"id": 1, "name": 12, "sport_type": true, "gear_id": null, "start_date": 1777777200, "map": {"summary_polyline": null}}'
    row = payloads.normalize_activity_payloads(landed(spark, [body])).first()
    fields = ["gear_id", "map_polyline", "name", "sport_type", "start_date"]
    assert [row[f] for f in fields] == [None] * 5 and row["fields_present"] == sorted([*fields, "source"])


def test_gear_with_repeated_keys_is_accepted(spark):
    bodies = ['{"id": "g1", "name": "Shoe", "x": {"k": 1, "k": 2}}', '{"id": 7, "name": "Shoe"}', '{"id": "", "x": {"k": 1, "k": 2}}']
    found = {r["file_path"]: (r["gear_id"], r["name"], r["_reject_reason"]) for r in payloads.parse_gear_documents(landed(spark, bodies)).collect()}
    assert found == {"0": ("g1", "Shoe", None), "1": (None, "Shoe", "missing_key"), "2": ("", None, "missing_key")}


def test_only_line_feeds_end_export_records(spark):
    text = 'Activity ID,Activity Name\r\n1,one\rstill one\r\n2,"two\r\nlines"\r\n\r\n3,\rthree\n4,four\r'
    exported = spark.createDataFrame([("e", 1, dt.datetime(2026, 5, 1), text)], "file_path string, athlete_id long, exported_at timestamp, content string")
    assert [(r["activity_id"], r["name"]) for r in files.parse_export_csv(exported).orderBy("row_number").collect()] == [
        (1, "one\rstill one"), (2, "two\r\nlines"), (3, "\rthree"), (4, "four")]
