"""Landed documents, field-wise merges and file parsing.

All documents and files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import by_key, frame
from stridelake.plans import ingest
from stridelake.plans.merge import VERSIONS
from stridelake.sources import files as FL
from stridelake.sources import payloads as P
from stridelake.sources import schemas as S

T0 = dt.datetime(2026, 5, 1, 8, 0)


def _docs(spark, bodies, schema=S.ACTIVITY_PAYLOADS, extra=None):
    rows = []
    for i, body in enumerate(bodies):
        row = {"file_path": f"landing/a/{i:03d}.json", "athlete_id": 1, "landed_at": T0 + dt.timedelta(hours=i),
               "body": body if isinstance(body, str) else json.dumps(body)}
        row.update((extra or {}).get(i, {}))
        rows.append(row)
    return frame(spark, rows, schema)


def _stored(spark, rows):
    base = []
    for r in rows:
        row = {f.name: None for f in S.RUN_ACTIVITIES.fields}
        row.update(r)
        base.append(row)
    return frame(spark, base, S.RUN_ACTIVITIES)


def test_absent_fields_keep_stored_values(spark):
    stored = _stored(spark, [{"activity_id": 1, "athlete_id": 1, "calories": 500.0, "name": "old"}])
    docs = P.normalize_activity_payloads(_docs(spark, [{"id": 1, "name": "x"}, {"id": 2, "calories": 300}]))
    out = by_key(ingest.upsert_activities(stored, docs), "activity_id")
    assert out[1]["calories"] == 500.0 and out[1]["name"] == "x"
    assert out[2]["calories"] == 300.0 and out[2]["name"] is None
    assert out[1]["source"] == "api"


def test_explicit_null_overwrites_and_order_wins(spark):
    stored = _stored(spark, [{"activity_id": 1, "athlete_id": 1, "calories": 500.0}])
    payloads = _docs(spark, [{"id": 1, "calories": None, "name": "second"}, {"id": 1, "name": "first"}],
                     extra={0: {"landed_at": T0 + dt.timedelta(days=1)}})
    out = by_key(ingest.upsert_activities(stored, P.normalize_activity_payloads(payloads)), "activity_id")
    assert out[1]["calories"] is None
    assert out[1]["name"] == "second"


def test_merge_is_batch_independent_and_repeatable(spark):
    bodies = [{"id": 1, "name": "a", "distance": 1000.0}, {"id": 1, "distance": 2000.0},
              {"id": 2, "name": "b"}, {"id": 1, "name": "c", "type": "Run"}]
    payloads = _docs(spark, bodies)
    stored = _stored(spark, [{"activity_id": 9, "athlete_id": 1, "name": "keep"}])
    once = ingest.upsert_activities(stored, P.normalize_activity_payloads(payloads), F.lit(T0))
    # Late batch first: the newest documents, then the older ones.
    late = payloads.where("file_path >= 'landing/a/002.json'")
    early = payloads.where("file_path < 'landing/a/002.json'")
    step = ingest.upsert_activities(stored, P.normalize_activity_payloads(late), F.lit(T0))
    step = ingest.upsert_activities(step, P.normalize_activity_payloads(early), F.lit(T0))
    again = ingest.upsert_activities(once, P.normalize_activity_payloads(payloads), F.lit(T0))
    cols = [c for c in once.columns if c != VERSIONS]

    def rows(df):
        return sorted(tuple(r) for r in df.select(*cols).collect())

    assert rows(once) == rows(step) == rows(again)
    got = by_key(once, "activity_id")
    assert (got[1]["name"], got[1]["distance"], got[1]["sport_type"]) == ("c", 2000.0, "Run")
    assert got[9]["name"] == "keep"


def test_activity_document_rules(spark):
    bodies = [
        {"id": 5, "type": "Ride", "map": {"summary_polyline": "abc"}, "map_polyline": "zzz"},
        {"activity_id": 6, "sport_type": None, "type": "Run"},
        {"id": 0, "name": "zero"},
        {"id": None, "activity_id": 7},
        '{"id": 8, "name": "cut',
        {"id": 9, "distance": "far", "moving_time": 12.5, "start_date": "2026-05-01T06:00:00Z", "source": "gpx"},
    ]
    parsed = by_key(P.parse_activity_documents(_docs(spark, bodies)), "file_path")
    reasons = [parsed[f"landing/a/{i:03d}.json"]["_reject_reason"] for i in range(6)]
    assert reasons == [None, None, "missing_key", "missing_key", "unparsable", None]
    rows = by_key(P.normalize_activity_payloads(_docs(spark, bodies)), "activity_id")
    assert rows[5]["sport_type"] == "Ride" and rows[5]["map_polyline"] == "abc"
    assert rows[5]["fields_present"] == ["map_polyline", "source", "sport_type"]
    assert rows[6]["sport_type"] is None
    assert rows[9]["distance"] is None and rows[9]["moving_time"] is None
    assert rows[9]["start_date"] == dt.datetime(2026, 5, 1, 6, 0) and rows[9]["source"] == "gpx"
    bounded = P.normalize_activity_payloads(_docs(spark, bodies), after=int(dt.datetime(2026, 5, 1, 5).timestamp()))
    assert [r.activity_id for r in bounded.collect()] == [9]


def test_stream_documents(spark):
    good = {"time": {"data": [0, 5, 5, 9]}, "heartrate": {"data": [140, None, 150, 151]},
            "latlng": {"data": [[1.0, 2.0], [1.1, 2.1], [1.2, 2.2], None]}, "watts": {"data": [1, 2, 3, 4]}}
    short = {"time": {"data": [0, 1, 2]}, "heartrate": {"data": [140, 141]}}
    no_time = {"heartrate": {"data": [140, 141]}}
    payloads = _docs(spark, [good, short, no_time, "{not json"], schema=S.STREAM_PAYLOADS,
                     extra={i: {"activity_id": 70 + i} for i in range(4)})
    reasons = {r.file_path: r._reject_reason for r in P.parse_stream_documents(payloads).collect()}
    assert list(reasons.values()) == [None, "unequal_lengths", "no_time", "unparsable"]
    rows = by_key(P.stream_samples_from_payloads(payloads), "time_offset")
    assert sorted(rows) == [0, 5, 9]
    assert rows[5]["heartrate"] is None and rows[5]["latitude"] == 1.1
    assert rows[9]["latitude"] is None and rows[0]["longitude"] == 2.0 and rows[0]["cadence"] is None
    rejects = ingest.rejected_inputs(stream_payloads=payloads).collect()
    assert sorted(r.reason for r in rejects) == ["no_time", "unequal_lengths", "unparsable"]


def test_stream_merge_touches_only_present_channels(spark):
    stored = frame(spark, [{"activity_id": 70, "time_offset": 0, "athlete_id": 1, "heartrate": 1.0, "cadence": 80.0,
                            "source": "gpx", "ingested_at": T0}], S.SENSOR_SAMPLES)
    payloads = _docs(spark, [{"time": {"data": [0, 1]}, "heartrate": {"data": [None, 2]}}],
                     schema=S.STREAM_PAYLOADS, extra={0: {"activity_id": 70}})
    out = by_key(ingest.upsert_stream_samples(stored, P.stream_sample_rows(payloads)), "time_offset")
    assert out[0]["heartrate"] is None and out[0]["cadence"] == 80.0 and out[0]["source"] == "api"
    assert out[1]["heartrate"] == 2.0 and out[1]["cadence"] is None


def test_laps_from_documents(spark):
    doc = {"id": 3, "splits_metric": [{"split": 1, "distance": 1000.0}, {"lap_index": 2, "moving_time": 300},
                                      {"distance": 5.0}, {"split": 1, "distance": 990.0}]}
    laps = by_key(P.laps_from_payloads(_docs(spark, [doc])), "lap_index")
    assert sorted(laps) == [1, 2]
    assert laps[1]["distance"] == 990.0 and laps[2]["moving_time"] == 300
    stored = frame(spark, [{"activity_id": 3, "lap_index": 2, "athlete_id": 1, "distance": 1001.0},
                           {"activity_id": 3, "lap_index": 9, "athlete_id": 1, "distance": 7.0}], S.LAP_SPLITS)
    merged = by_key(ingest.upsert_laps(stored, P.laps_from_documents(P.parse_activity_documents(_docs(spark, [doc])))),
                    "lap_index")
    assert merged[2]["distance"] == 1001.0 and merged[2]["moving_time"] == 300
    assert merged[9]["distance"] == 7.0 and merged[1]["distance"] == 990.0


def test_a_repeated_lap_sets_only_what_its_later_entry_holds(spark):
    doc = {"id": 3, "splits_metric": [{"split": 1, "average_heartrate": 99.0}, {"split": 1, "distance": 990.0}]}
    stored = frame(spark, [{"activity_id": 3, "lap_index": 1, "athlete_id": 1, "average_heartrate": 150.0}], S.LAP_SPLITS)
    laps = P.laps_from_documents(P.parse_activity_documents(_docs(spark, [doc])))
    merged = ingest.upsert_laps(stored, laps).first()
    assert (merged.average_heartrate, merged.distance) == (150.0, 990.0)


def test_values_of_the_wrong_type_are_null(spark):
    bodies = [{"id": 1, "name": 123, "sport_type": ["Run"], "gear_id": {"a": 1}, "start_date": 1777700000},
              {"id": 2, "name": "123", "map": {"summary_polyline": 5}, "start_date": "2026-05-01T08:00:00+02:00"}]
    rows = by_key(P.normalize_activity_payloads(_docs(spark, bodies)), "activity_id")
    assert [rows[1][c] for c in ("name", "sport_type", "gear_id", "start_date")] == [None] * 4
    assert rows[1]["fields_present"] == ["gear_id", "name", "source", "sport_type", "start_date"]
    assert rows[2]["name"] == "123" and rows[2]["map_polyline"] is None
    assert rows[2]["start_date"] == dt.datetime(2026, 5, 1, 6, 0)
    gear = P.normalize_gear_payloads(_docs(spark, [{"id": "g", "name": 7, "brand_name": "B"}], schema=S.GEAR_PAYLOADS)).first()
    assert gear.name is None and gear.brand_name == "B"


def test_gear_documents(spark):
    bodies = [{"id": "g1", "name": "Shoe", "retired": True}, {"id": ""}, {"id": 12}, {"name": "x"},
              {"id": "g1", "retired": None}]
    payloads = _docs(spark, bodies, schema=S.GEAR_PAYLOADS)
    reasons = [r._reject_reason for r in P.parse_gear_documents(payloads).orderBy("file_path").collect()]
    assert reasons == [None, "missing_key", "missing_key", "missing_key", None]
    stored = frame(spark, [{"gear_id": "g1", "athlete_id": 1, "name": "Old", "brand_name": "B"}], S.GEAR_RECORDS)
    out = by_key(ingest.upsert_gear(stored, P.normalize_gear_payloads(payloads)), "gear_id")
    assert out["g1"]["name"] == "Shoe" and out["g1"]["retired"] is None and out["g1"]["brand_name"] == "B"


def test_recent_activities_and_referenced_gear(spark):
    bodies = [{"id": i, "start_date": f"2026-05-{i:02d}T06:00:00Z", "gear_id": f"g{i % 2}"} for i in range(1, 8)]
    bodies.append({"id": 2, "start_date": "2026-05-20T06:00:00Z"})
    docs = P.normalize_activity_payloads(_docs(spark, bodies))
    recent = sorted((r["rank"], r.activity_id) for r in P.recent_activities(docs, 5).collect())
    assert recent == [(1, 2), (2, 7), (3, 6), (4, 5), (5, 4)]
    gear = P.normalize_gear_payloads(_docs(spark, [{"id": "g1"}, {"id": "g1"}, {"id": "g9"}], schema=S.GEAR_PAYLOADS))
    ref = by_key(P.referenced_gear(docs, gear), "gear_id")
    assert list(ref) == ["g1"] and ref["g1"]["file_path"] == "landing/a/001.json"


CSV = ('Activity ID,Activity Date,Activity Name,Distance,Gear,Distance\r\n'
       '11,"May 01, 2026, 06:12:00 AM","Hill, ""steep""\nrepeats",10.5,  Shoe  ,3\r\n'
       ',"May 02, 2026, 06:12:00 AM",blank id,x,,\r\n'
       '12,bad date,  spaced  ,,Missing,')


def test_parse_and_load_export_csv(spark):
    files = frame(spark, [{"file_path": "e/1.csv", "athlete_id": 1, "exported_at": T0, "content": CSV}],
                  _export_schema())
    rows = by_key(FL.parse_export_csv(files), "row_number")
    assert rows[1]["name"] == 'Hill, "steep"\nrepeats' and rows[1]["distance"] == 10.5
    assert rows[1]["gear_name"] == "  Shoe  " and rows[1]["source"] == "bulk_export"
    assert rows[2]["activity_id"] is None and rows[2]["distance"] is None
    assert rows[2]["activity_date"] == "May 02, 2026, 06:12:00 AM" and rows[2]["name"] == "blank id"
    assert rows[3]["name"] == "  spaced  " and rows[3]["elapsed_time"] is None
    gear = frame(spark, [{"gear_id": "g7", "athlete_id": 1, "name": "Shoe"}], S.GEAR_RECORDS)
    stored = _stored(spark, [{"activity_id": 12, "athlete_id": 1, "calories": 9.0, "distance": 1.0}])
    out = by_key(ingest.load_export_csv(stored, gear, files), "activity_id")
    assert out[11]["distance"] == pytest.approx(10500.0) and out[11]["gear_id"] == "g7"
    assert out[11]["start_date"] == dt.datetime(2026, 5, 1, 6, 12)
    assert out[12]["calories"] == 9.0 and out[12]["distance"] is None and out[12]["start_date"] is None
    assert set(out) == {11, 12}


def test_quotes_in_export_files(spark):
    header = "Activity ID,Activity Name,Moving Time\n"
    texts = {"stray": header + '1,5" shoe,1800.0\n2,"a ""b"" c"!,12.5\n\n3,,\n', "open": header + '4,"never closed,1\n5,x,2\n'}
    files = frame(spark, [{"file_path": k, "athlete_id": 1, "exported_at": T0, "content": v} for k, v in texts.items()],
                  _export_schema())
    rows = FL.parse_export_csv(files).orderBy("row_number").collect()
    assert [(r.file_path, r.activity_id, r.name, r.moving_time) for r in rows] == [
        ("stray", 1, '5" shoe', 1800), ("stray", 2, 'a "b" c!', None), ("stray", 3, None, None)]
    _, rejects = ingest.export_rows_for_load(files, frame(spark, [], S.GEAR_RECORDS))
    assert [(r.file_path, r.reason) for r in rejects.collect()] == [("open", "unparsable")]


def _export_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("file_path", T.StringType()), T.StructField("athlete_id", T.LongType()),
                         T.StructField("exported_at", T.TimestampType()), T.StructField("content", T.StringType())])


GPX = """<?xml version="1.0"?>
<gpx xmlns="http://www.topografix.com/GPX/1/1" xmlns:x="urn:made-up">
<trk><trkseg>
<trkpt lat="1.5" lon="2.5"><ele>10</ele><time>2026-05-01T06:00:02Z</time>
<extensions><x:TPE><x:hr>150</x:hr><x:cad>80</x:cad></x:TPE></extensions></trkpt>
<trkpt lat="1.6" lon="2.6"><time>2026-05-01T06:00:01Z</time><extensions><x:TPE><x:hr>fast</x:hr></x:TPE></extensions></trkpt>
<trkpt lat="1.7" lon="2.7"><ele>11</ele></trkpt>
</trkseg><trkseg><trkpt lat="1.8" lon="2.8"><time>2026-05-01T06:00:09Z</time></trkpt></trkseg></trk>
</gpx>"""


def test_parse_gpx_tracks(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("athlete_id", T.LongType()),
                           T.StructField("content", T.StringType())])
    files = spark.createDataFrame([("t/555.gpx", 1, GPX), ("t/556.gpx", 1, GPX[:200])], schema)
    pts = by_key(FL.parse_gpx_tracks(files), "point_index")
    assert sorted(pts) == [0, 1, 3]
    assert pts[0]["time_offset"] == 1 and pts[1]["time_offset"] == 0 and pts[3]["time_offset"] == 8
    assert (pts[0]["heartrate"], pts[0]["cadence"], pts[0]["elevation"]) == (150, 80, 10.0)
    assert pts[1]["heartrate"] is None and pts[1]["elevation"] is None and pts[3]["activity_id"] == 555
    rejects = ingest.rejected_inputs(track_files=files).collect()
    assert [(r.file_path, r.reason) for r in rejects] == [("t/556.gpx", "unparsable")]


@pytest.mark.parametrize("tail, accepted", [
    ("<oops", False), ("text", False), ("<gpx></gpx>", False), ("\n<!-- a <b> comment -->\n", True)])
def test_track_files_hold_one_root_element(spark, tail, accepted):
    files = spark.createDataFrame([("t/1.gpx", 1, GPX + tail)], "file_path string, athlete_id long, content string")
    assert FL.parse_gpx_tracks(files).count() == (3 if accepted else 0)
    assert ingest.rejected_inputs(track_files=files).count() == (0 if accepted else 1)


def test_device_records_convert_semicircles(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("file_path", T.StringType()), ("record_index", T.IntegerType()), ("athlete_id", T.LongType()),
        ("timestamp", T.TimestampType()), ("heart_rate", T.IntegerType()), ("cadence", T.IntegerType()),
        ("position_lat", T.DoubleType()), ("position_long", T.DoubleType()), ("altitude", T.DoubleType()),
        ("speed", T.DoubleType()), ("distance", T.DoubleType()), ("power", T.IntegerType())]])
    rows = [("f/900.fit", 0, 1, T0, 120, 80, float(2 ** 29), float(-2 ** 30), None, None, None, 5),
            ("f/900.fit", 1, 1, None, 121, 80, 1.0, 1.0, None, None, None, 5),
            ("f/900.fit", 2, 1, T0 + dt.timedelta(seconds=3), None, None, None, None, None, None, None, None),
            ("f/901.fit", 0, 1, T0, 120, 80, 45.0, -90.0, None, None, None, None)]
    out = by_key(FL.normalize_device_records(spark.createDataFrame(rows, schema)), "file_path", "record_index")
    assert (out[("f/900.fit", 0)]["latitude"], out[("f/900.fit", 0)]["longitude"]) == pytest.approx((45.0, -90.0))
    assert out[("f/900.fit", 2)]["time_offset"] == 3 and ("f/900.fit", 1) not in out
    assert out[("f/901.fit", 0)]["longitude"] == -90.0 and out[("f/901.fit", 0)]["activity_id"] == 901


def test_device_records_without_a_path_form_one_group(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("file_path", T.StringType()), ("record_index", T.IntegerType()), ("athlete_id", T.LongType()),
        ("timestamp", T.TimestampType()), ("heart_rate", T.IntegerType()), ("cadence", T.IntegerType()),
        ("position_lat", T.DoubleType()), ("position_long", T.DoubleType()), ("altitude", T.DoubleType()),
        ("speed", T.DoubleType()), ("distance", T.DoubleType()), ("power", T.IntegerType())]])
    rows = [(None, 0, 1, T0 + dt.timedelta(seconds=10), 120, None, float(2 ** 30), 10.0, None, None, None, None),
            (None, 1, 1, T0 + dt.timedelta(seconds=14), 121, None, 20.0, 20.0, None, None, None, None),
            ("f/902.fit", 0, 1, T0, 130, None, 20.0, 20.0, None, None, None, None)]
    out = FL.normalize_device_records(spark.createDataFrame(rows, schema)).collect()
    no_path = sorted((r for r in out if r["file_path"] is None), key=lambda r: r["record_index"])
    # Offsets count from the group's first record; the group's latitudes are semicircles.
    assert [r["time_offset"] for r in no_path] == [0, 4]
    assert no_path[0]["latitude"] == pytest.approx(90.0) and no_path[0]["longitude"] == 10.0
    other = [r for r in out if r["file_path"] == "f/902.fit"]
    assert len(other) == 1 and other[0]["latitude"] == 20.0 and other[0]["time_offset"] == 0


def test_landing_folder_readers(spark, tmp_path):
    from stridelake.sources import landing

    acts = tmp_path / "activities" / "athlete=42"
    acts.mkdir(parents=True)
    (acts / "1.json").write_text(json.dumps({"id": 5, "name": "Easy", "sport_type": "Run"}))
    (acts / "2.json").write_text('{"id": 6, "name": "cut')
    streams = tmp_path / "streams" / "athlete=42" / "activity=5"
    streams.mkdir(parents=True)
    (streams / "1.json").write_text(json.dumps({"time": {"data": [0, 1]}, "heartrate": {"data": [150, 151]}}))
    tracks = tmp_path / "tracks" / "athlete=42"
    tracks.mkdir(parents=True)
    (tracks / "555.gpx").write_text(GPX)
    docs = landing.read_activity_documents(spark, str(tmp_path / "activities"))
    assert [r.activity_id for r in P.normalize_activity_payloads(docs).collect()] == [5]
    assert P.normalize_activity_payloads(docs).first().athlete_id == 42
    assert [r.reason for r in ingest.rejected_inputs(activity_payloads=docs).collect()] == ["unparsable"]
    samples = P.stream_samples_from_payloads(landing.read_stream_documents(spark, str(tmp_path / "streams")))
    assert sorted((r.activity_id, r.time_offset, r.heartrate) for r in samples.collect()) == [(5, 0, 150.0),
                                                                                           (5, 1, 151.0)]
    pts = FL.parse_gpx_tracks(landing.read_track_files(spark, str(tmp_path / "tracks")))
    assert pts.count() == 3 and pts.first().activity_id == 555
    both = landing.union_batches(docs, docs.drop("landed_at"))
    assert both.count() == 4
