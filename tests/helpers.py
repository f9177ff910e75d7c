"""Builders for small hand-made inputs, and comparisons of row sets."""

from __future__ import annotations

import datetime as dt
import math
import os

from stridelake.sources import schemas as S


def activity(activity_id, day, distance=10000.0, moving_time=3000, athlete_id=1, name="Morning run",
             sport_type="Run", heartrate=150.0, cadence=85.0, gear_id="g1", elevation=10.0, hour=7, **extra):
    """One run_activities row as a dict with sensible defaults."""
    start = dt.datetime.combine(day, dt.time(hour, 0)) if isinstance(day, dt.date) else day
    row = {f.name: None for f in S.RUN_ACTIVITIES.fields}
    row.update(activity_id=activity_id, athlete_id=athlete_id, name=name, sport_type=sport_type,
               start_date=start, distance=distance, moving_time=moving_time, elapsed_time=moving_time,
               total_elevation_gain=elevation, average_heartrate=heartrate, max_heartrate=heartrate,
               average_cadence=cadence, gear_id=gear_id, source="api",
               ingested_at=dt.datetime(2026, 12, 31))
    row.update(extra)
    return row


def frame(spark, rows, schema):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def activities(spark, rows):
    return frame(spark, rows, S.RUN_ACTIVITIES)


def gear(spark, rows):
    return frame(spark, rows, S.GEAR_RECORDS)


def samples(spark, rows):
    return frame(spark, rows, S.SENSOR_SAMPLES)


def laps(spark, rows):
    return frame(spark, rows, S.LAP_SPLITS)


def by_key(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in df.collect()}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def values_equal(a, b, rel_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(values_equal(x, y, rel_tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual: list[dict], expected: list[dict], key: list[str], rel_tol=1e-9):
    """Compare two row sets by key, column by column, with a relative tolerance."""
    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    a, e = keyed(actual), keyed(expected)
    missing = sorted(set(e) - set(a), key=repr)[:5]
    extra = sorted(set(a) - set(e), key=repr)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    for k, er in e.items():
        ar = a[k]
        for c in er:
            assert values_equal(ar[c], er[c], rel_tol), f"{k} column {c}: {ar[c]!r} != {er[c]!r}"


def duck_rows(sql: str, base_dir: str, tables: list[str] | None = None) -> list[dict]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(base_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
