"""Expected heart rates against a plain least-squares fit, on runs made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from helpers import activities, activity, by_key
from pyspark.sql import functions as F

from stridelake.operators import metrics, staging

START = dt.datetime(2026, 1, 5, 6)


def test_equals_a_plain_fit_over_earlier_runs(spark):
    rng = random.Random(11)
    rows = []
    for i in range(160):
        start = START + dt.timedelta(days=rng.randrange(0, 200), hours=rng.choice([0, 0, 12]))
        rate = rng.choice([None, float("nan"), float("inf")]) if i % 20 == 0 else rng.uniform(120, 180)
        rows.append(activity(i, start, athlete_id=1 + i % 2, moving_time=rng.randrange(2400, 4200), heartrate=rate))
    runs = staging.stg_activities(activities(spark, rows))
    found = by_key(metrics.expected_heartrate(runs), "activity_id")

    usable = [r for r in rows if r["average_heartrate"] is not None and np.isfinite(r["average_heartrate"])]
    pace = lambda r: r["moving_time"] / 60 / (r["distance"] / 1000)
    expected = {}
    for r in usable:
        before = [e for e in usable if e["athlete_id"] == r["athlete_id"]
                  and dt.timedelta(0) < r["start_date"] - e["start_date"] <= dt.timedelta(days=90)]
        if len(before) >= 10:
            slope, base = np.polyfit([pace(e) for e in before], [e["average_heartrate"] for e in before], 1)
            expected[r["activity_id"]] = base + slope * pace(r), len(before)
    assert len(expected) > 50 and found.keys() == expected.keys()
    for key, (rate, runs_before) in expected.items():
        assert found[key]["expected_heartrate"] == pytest.approx(rate, rel=1e-9)
        assert found[key]["earlier_runs"] == runs_before


def test_edges(spark):
    day = dt.timedelta(days=1)
    flat = [activity(i, START + i * day, moving_time=3000 + 10 * i, heartrate=150.1) for i in range(11)]
    same_pace = [activity(100 + i, START + i * day, athlete_id=2) for i in range(12)]
    old = [activity(200 + i, START + i * day, athlete_id=3, moving_time=3000 + 10 * i) for i in range(10)]
    last = [activity(210 + i, START + 90 * day, athlete_id=3) for i in range(2)]
    unknown = [activity(220, START, athlete_id=3) | {"start_date": None}]
    found = by_key(metrics.expected_heartrate(staging.stg_activities(activities(spark, flat + same_pace + old + last + unknown))), "activity_id")
    assert found.keys() == {10, 210, 211}
    assert found[10]["expected_heartrate"] == pytest.approx(150.1)
    assert found[210]["earlier_runs"] == found[211]["earlier_runs"] == 10


def test_many_runs_of_one_athlete_cost_no_more_than_few_each(spark):
    """Half a million runs within 90 days: adding up each one's earlier runs anew would take hours."""
    many = spark.range(500_000).select(
        F.col("id").alias("activity_id"), F.lit(1).alias("athlete_id"), F.timestamp_seconds(F.col("id") * 15 + 1_780_000_000).alias("start_date"),
        (F.lit(5.0) + F.col("id") % 7 / 10).alias("avg_pace_min_per_km"), (F.lit(180.0) - F.col("id") % 7).alias("average_heartrate"))
    found = metrics.expected_heartrate(many)
    off = F.abs(F.col("expected_heartrate") - F.col("average_heartrate")) > 1e-6
    assert found.agg(F.count("*"), F.count_if(off), F.count_if(F.col("earlier_runs") != F.col("activity_id"))).first()[:] == (499_990, 0, 0)
