"""Landed-document queries against a plain-Python reading of the same rules.

Each reference below walks the landed rows one by one with the standard
library (json, csv, xml.etree) and applies the documents in order; the Spark
results over the whole table must agree row for row.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from helpers import assert_rows_match, spark_rows
from stridelake.plans import ingest
from stridelake.plans import queries as Q
from stridelake.sources import files as FL
from stridelake.sources import payloads as P
from stridelake.sources import schemas as S
from stridelake.sources.tables import read_table

DIRS = ["sf0.01", "odd"]


def rows_of(base, name):
    out = []
    for r in pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist():
        out.append({k: (v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v)
                    for k, v in r.items()})
    return out


def _obj(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def _typed(v, kind):
    if v is None:
        return None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "timestamp":
        if not isinstance(v, str):
            return None
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t
    if kind == "array<double>":
        return [_typed(x, "double") for x in v] if isinstance(v, list) else None
    raise ValueError(kind)


KINDS = {f.name: f.dataType.simpleString() for f in S.RUN_ACTIVITIES.fields}
LAP_KINDS = {f.name: f.dataType.simpleString() for f in S.LAP_SPLITS.fields}
GEAR_KINDS = {"name": "string", "distance": "double", "brand_name": "string", "model_name": "string",
              "retired": "boolean"}
_KIND = {"bigint": "int", "int": "int", "double": "double", "string": "string", "timestamp": "timestamp",
         "boolean": "bool", "array<double>": "array<double>"}


def py_activity(row):
    """(reason, normalised row or None) for one activity payload row."""
    doc = _obj(row["body"])
    if doc is None:
        return "unparsable", None
    key = doc["id"] if "id" in doc else doc.get("activity_id")
    key = _typed(key, "int")
    if key is None or key == 0:
        return "missing_key", None
    out = {"file_path": row["file_path"], "activity_id": key, "athlete_id": row["athlete_id"],
           "landed_at": row["landed_at"]}
    present = set()
    for f in S.ACTIVITY_FIELDS:
        out[f] = _typed(doc.get(f), _KIND[KINDS[f]])
        if f in doc:
            present.add(f)
    if "sport_type" not in doc and "type" in doc:
        out["sport_type"] = _typed(doc["type"], "string")
        present.add("sport_type")
    if isinstance(doc.get("map"), dict) and "summary_polyline" in doc["map"]:
        out["map_polyline"] = _typed(doc["map"]["summary_polyline"], "string")
        present.add("map_polyline")
    if "source" not in doc:
        out["source"] = "api"
    present.add("source")
    out["fields_present"] = sorted(present)
    laps = {}  # the later entry of a repeated lap counts alone
    for pos, entry in enumerate(doc.get("splits_metric") or []):
        if not isinstance(entry, dict):
            continue
        idx = entry["split"] if "split" in entry else entry.get("lap_index")
        if idx is None:
            continue
        lap = {"lap_index": idx, "_pos": pos, "fields_present": sorted(f for f in S.LAP_FIELDS if f in entry)}
        for f in S.LAP_FIELDS:
            lap[f] = _typed(entry.get(f), _KIND[LAP_KINDS[f]])
        laps[idx] = lap
    out["_laps"] = list(laps.values())
    return None, out


def py_stream(row):
    doc = _obj(row["body"])
    if doc is None:
        return "unparsable", []
    if not isinstance(doc.get("time"), dict) or not isinstance(doc["time"].get("data"), list):
        return "no_time", []
    sizes = {len(v["data"]) if isinstance(v, dict) and isinstance(v.get("data"), list) else -1
             for v in doc.values()}
    if len(sizes) > 1 or -1 in sizes:
        return "unequal_lengths", []

    def val(ch, i, j=None):
        if ch not in doc:
            return None
        x = doc[ch]["data"][i]
        if j is not None:
            x = x[j] if isinstance(x, list) and len(x) > j else None
        x = _typed(x, "double")
        return None if x is None or math.isnan(x) else x

    samples, seen = [], set()
    for i, t in enumerate(doc["time"]["data"]):
        if t is None or int(t) in seen:
            continue
        seen.add(int(t))
        samples.append({
            "file_path": row["file_path"], "activity_id": row["activity_id"], "athlete_id": row["athlete_id"],
            "landed_at": row["landed_at"], "time_offset": int(t), "heartrate": val("heartrate", i),
            "cadence": val("cadence", i), "latitude": val("latlng", i, 0), "longitude": val("latlng", i, 1),
            "altitude": val("altitude", i), "velocity": val("velocity_smooth", i), "distance": val("distance", i),
            "_channels": {c for c, ch in S.SAMPLE_CHANNEL.items() if ch in doc},
        })
    return None, samples


def py_gear(row):
    doc = _obj(row["body"])
    if doc is None:
        return "unparsable", None
    gid = doc.get("id")
    if not isinstance(gid, str) or gid == "":
        return "missing_key", None
    out = {"file_path": row["file_path"], "gear_id": gid, "athlete_id": row["athlete_id"],
           "landed_at": row["landed_at"],
           "fields_present": sorted(f for f in S.GEAR_FIELDS if f in doc)}
    for f in S.GEAR_FIELDS:
        out[f] = _typed(doc.get(f), _KIND[GEAR_KINDS[f]])
    return None, out


def _ordered(rows):
    return sorted(rows, key=lambda r: (r["landed_at"], r["file_path"]))


def py_merge(stored, changes, key, fields, forced=()):
    """Apply changes in order; each sets the fields it holds."""
    table = {tuple(r[k] for k in key): dict(r) for r in stored}
    for ch in changes:
        k = tuple(ch[c] for c in key)
        row = table.setdefault(k, {**{c: None for c in stored[0]}, **dict(zip(key, k))})
        for f in fields:
            if f in ch["fields_present"]:
                row[f] = ch[f]
        for f, v in forced:
            row[f] = v(ch)
    return list(table.values())


@pytest.fixture(scope="module", params=DIRS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_normalize_activity_payloads(spark, base):
    expected = [r for _, r in map(py_activity, rows_of(base, "activity_payloads")) if r]
    for r in expected:
        r.pop("_laps")
    assert_rows_match(spark_rows(Q.normalize_activity_payloads(spark, base)), expected, ["file_path"])


def test_laps_from_payloads(spark, base):
    expected = {}
    for _, doc in map(py_activity, rows_of(base, "activity_payloads")):
        for lap in (doc or {}).get("_laps", []):
            row = {"file_path": doc["file_path"], "activity_id": doc["activity_id"], "athlete_id": doc["athlete_id"],
                   "landed_at": doc["landed_at"], **{k: v for k, v in lap.items() if not k.startswith("_")
                                                      and k != "fields_present"}}
            expected[(doc["file_path"], lap["lap_index"])] = row
    assert_rows_match(spark_rows(Q.laps_from_payloads(spark, base)), list(expected.values()),
                      ["file_path", "lap_index"])


def test_stream_samples_from_payloads(spark, base):
    expected = []
    for row in rows_of(base, "stream_payloads"):
        for s in py_stream(row)[1]:
            s.pop("_channels")
            expected.append(s)
    assert_rows_match(spark_rows(Q.stream_samples_from_payloads(spark, base)), expected, ["file_path", "time_offset"])


def test_normalize_gear_payloads(spark, base):
    expected = [r for _, r in map(py_gear, rows_of(base, "gear_payloads")) if r]
    assert_rows_match(spark_rows(Q.normalize_gear_payloads(spark, base)), expected, ["file_path"])


def _xml_ok(text):
    try:
        ET.fromstring(text)
        return True
    except ET.ParseError:
        return False


def test_rejected_inputs(spark, base):
    expected = []
    for name, fn in (("activity_payloads", py_activity), ("stream_payloads", py_stream), ("gear_payloads", py_gear)):
        for row in rows_of(base, name):
            reason = fn(row)[0]
            if reason:
                expected.append({"table_name": name, "file_path": row["file_path"], "reason": reason})
    for row in rows_of(base, "track_files"):
        if not _xml_ok(row["content"]):
            expected.append({"table_name": "track_files", "file_path": row["file_path"], "reason": "unparsable"})
    assert_rows_match(spark_rows(Q.rejected_inputs(spark, base)), expected, ["table_name", "file_path"])


def test_recent_activities_and_referenced_gear(spark, base):
    docs = [r for _, r in map(py_activity, rows_of(base, "activity_payloads")) if r]
    latest = {}
    for d in _ordered(docs):
        latest[d["activity_id"]] = d
    by_athlete = {}
    for d in latest.values():
        by_athlete.setdefault(d["athlete_id"], []).append(d)
    expected = []
    for athlete, ds in by_athlete.items():
        ds.sort(key=lambda d: (d["start_date"] is None, -(d["start_date"].timestamp() if d["start_date"] else 0),
                               -d["activity_id"]))
        for rank, d in enumerate(ds[:5], start=1):
            expected.append({"athlete_id": athlete, "activity_id": d["activity_id"], "start_date": d["start_date"],
                             "rank": rank})
    assert_rows_match(spark_rows(Q.recent_activities(spark, base)), expected, ["activity_id"])
    gear_docs = [r for _, r in map(py_gear, rows_of(base, "gear_payloads")) if r]
    used = {d["gear_id"] for d in docs if d["gear_id"] is not None}
    best = {}
    for g in _ordered(gear_docs):
        if g["gear_id"] in used:
            best[g["gear_id"]] = {"gear_id": g["gear_id"], "athlete_id": g["athlete_id"], "file_path": g["file_path"]}
    assert_rows_match(spark_rows(Q.referenced_gear(spark, base)), list(best.values()), ["gear_id"])


def test_backfill_matches_ordered_application(spark, base):
    raw = {n: read_table(spark, base, n) for n in ("run_activities", "sensor_samples", "lap_splits", "gear_records")}
    tables = ingest.apply_documents(raw, read_table(spark, base, "activity_payloads"),
                                    read_table(spark, base, "stream_payloads"), read_table(spark, base, "gear_payloads"))
    docs = _ordered([r for _, r in map(py_activity, rows_of(base, "activity_payloads")) if r])
    stored = rows_of(base, "run_activities")
    acts = py_merge(stored, docs, ["activity_id"], S.ACTIVITY_FIELDS, forced=[("athlete_id", lambda c: c["athlete_id"])])
    for r in acts:
        r.pop("ingested_at")
    got = [dict(r, ingested_at=None) for r in spark_rows(ingest.public(tables["run_activities"]))]
    for r in got:
        r.pop("ingested_at")
    assert_rows_match(got, acts, ["activity_id"])

    lap_changes = []
    for d in docs:
        for lap in d["_laps"]:
            lap_changes.append({**lap, "activity_id": d["activity_id"], "athlete_id": d["athlete_id"],
                                "landed_at": d["landed_at"], "file_path": d["file_path"]})
    lap_changes.sort(key=lambda c: (c["landed_at"], c["file_path"], c["_pos"]))
    laps = py_merge(rows_of(base, "lap_splits"), lap_changes, ["activity_id", "lap_index"], S.LAP_FIELDS,
                    forced=[("athlete_id", lambda c: c["athlete_id"])])
    assert_rows_match(spark_rows(ingest.public(tables["lap_splits"])), laps, ["activity_id", "lap_index"])

    sample_changes = []
    for row in _ordered(rows_of(base, "stream_payloads")):
        for s in py_stream(row)[1]:
            s["fields_present"] = s.pop("_channels")
            sample_changes.append(s)
    samples = py_merge(rows_of(base, "sensor_samples"), sample_changes, ["activity_id", "time_offset"],
                       S.SAMPLE_FIELDS, forced=[("athlete_id", lambda c: c["athlete_id"]), ("source", lambda c: "api")])
    for r in samples:
        r.pop("ingested_at")
    got = spark_rows(ingest.public(tables["sensor_samples"]).drop("ingested_at"))
    assert_rows_match(got, samples, ["activity_id", "time_offset"])

    gear_docs = _ordered([r for _, r in map(py_gear, rows_of(base, "gear_payloads")) if r])
    gear = py_merge(rows_of(base, "gear_records"), gear_docs, ["gear_id"], S.GEAR_FIELDS,
                    forced=[("athlete_id", lambda c: c["athlete_id"])])
    assert_rows_match(spark_rows(ingest.public(tables["gear_records"])), gear, ["gear_id"])


EXPORT_NUMERIC = {c: t for _, c, t in FL.EXPORT_COLUMNS}


def _cell(value, typ):
    if value is None or value == "":
        return None
    if typ == "string":
        return value
    try:
        if typ in ("bigint", "int"):
            return int(value.strip())
        return float(value)
    except ValueError:
        return None


def test_parse_export_csv(spark, base):
    expected = []
    for f in rows_of(base, "export_files"):
        records = [r for r in csv.reader(io.StringIO(f["content"], newline="")) if r]
        header = records[0]
        for n, rec in enumerate(records[1:], start=1):
            row = {"file_path": f["file_path"], "row_number": n, "athlete_id": f["athlete_id"]}
            for h, c, t in FL.EXPORT_COLUMNS:
                i = header.index(h) if h in header else None
                row[c] = _cell(rec[i] if i is not None and i < len(rec) else None, t)
            row["source"] = "bulk_export" if "Activity ID" in header else None
            expected.append(row)
    assert_rows_match(spark_rows(Q.parse_export_csv(spark, base)), expected, ["file_path", "row_number"])


def test_parse_gpx_tracks(spark, base):
    expected = []
    for f in rows_of(base, "track_files"):
        if not _xml_ok(f["content"]):
            continue
        root = ET.fromstring(f["content"])
        pts = [e for e in root.iter() if e.tag.rsplit("}", 1)[-1] == "trkpt"]

        def child(e, name):
            for c in e:
                if c.tag.rsplit("}", 1)[-1] == name:
                    return c
            return None

        def ext(e, suffix):
            x = child(e, "extensions")
            if x is None:
                return None
            for c in x.iter():
                if c is not x and c.tag.rsplit("}", 1)[-1].endswith(suffix):
                    text = (c.text or "").strip()
                    return int(text) if text.lstrip("+-").isdigit() else None
            return None

        times = []
        for e in pts:
            t = child(e, "time")
            times.append(_typed(t.text, "timestamp") if t is not None and t.text else None)
        first = min(t for t in times if t is not None)
        name = f["file_path"].rsplit("/", 1)[-1]
        for i, (e, t) in enumerate(zip(pts, times)):
            if t is None:
                continue
            ele = child(e, "ele")
            expected.append({
                "file_path": f["file_path"], "point_index": i, "athlete_id": f["athlete_id"],
                "activity_id": int(name[:-4]) if name.endswith(".gpx") else int(name), "point_time": t,
                "time_offset": math.floor((t - first).total_seconds()),
                "latitude": float(e.get("lat")), "longitude": float(e.get("lon")),
                "elevation": float(ele.text) if ele is not None and ele.text else None,
                "heartrate": ext(e, "hr"), "cadence": ext(e, "cad")})
    assert_rows_match(spark_rows(Q.parse_gpx_tracks(spark, base)), expected, ["file_path", "point_index"])


def test_normalize_device_records(spark, base):
    recs = rows_of(base, "device_records")
    per_file = {}
    for r in recs:
        per_file.setdefault(r["file_path"], []).append(r)
    expected = []
    for path, rs in per_file.items():
        first = min(r["timestamp"] for r in rs if r["timestamp"] is not None)
        scale = {}
        for c in ("position_lat", "position_long"):
            vals = [abs(r[c]) for r in rs if r[c] is not None]
            scale[c] = 180.0 / 2 ** 31 if vals and max(vals) > 200 else 1.0
        for r in rs:
            if r["timestamp"] is None:
                continue
            expected.append({
                "file_path": path, "record_index": r["record_index"], "athlete_id": r["athlete_id"],
                "activity_id": int(path.rsplit("/", 1)[-1][:-4]),
                "time_offset": math.floor((r["timestamp"] - first).total_seconds()),
                "heartrate": None if r["heart_rate"] is None else float(r["heart_rate"]),
                "cadence": None if r["cadence"] is None else float(r["cadence"]),
                "latitude": None if r["position_lat"] is None else r["position_lat"] * scale["position_lat"],
                "longitude": None if r["position_long"] is None else r["position_long"] * scale["position_long"],
                "altitude": r["altitude"], "speed": r["speed"], "distance": r["distance"]})
    assert_rows_match(spark_rows(Q.normalize_device_records(spark, base)), expected, ["file_path", "record_index"])


def test_upserts_write_a_new_location(spark, base):
    out = Q.upsert_gear(spark, base)
    assert "file:" + base not in out.inputFiles()[0]
    assert out.count() >= read_table(spark, base, "gear_records").count()


def test_gpx_and_device_loads(spark, base):
    samples = rows_of(base, "sensor_samples")
    got = {(r["activity_id"], r["time_offset"]): r for r in spark_rows(Q.load_device_records(spark, base))}
    first = {}
    for r in spark_rows(FL.normalize_device_records(read_table(spark, base, "device_records"))):
        k = (r["activity_id"], r["time_offset"])
        if k not in first or r["record_index"] < first[k]["record_index"]:
            first[k] = r
    for k, r in first.items():
        assert got[k]["source"] == "fit" and got[k]["velocity"] == r["speed"]
    untouched = [s for s in samples if (s["activity_id"], s["time_offset"]) not in first]
    for s in untouched[:200]:
        assert got[(s["activity_id"], s["time_offset"])]["heartrate"] == s["heartrate"]
    assert len(got) == len({(s["activity_id"], s["time_offset"]) for s in samples} | set(first))
