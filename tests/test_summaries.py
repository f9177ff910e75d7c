"""Summaries and checks with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import activities, activity, gear

from stridelake.operators import dashboard, marts, metrics, quality, staging


@pytest.fixture
def fct(spark):
    runs = [activity(1, dt.date(2026, 5, 1), distance=10000.0, moving_time=3000, elevation=100.0),
            activity(2, dt.date(2026, 5, 9), distance=42000.0, moving_time=3600 * 4, elevation=1500.0, name="Marathon"),
            activity(3, dt.date(2026, 5, 8), athlete_id=2, sport_type="TrailRun")]
    return marts.fct_activities(activities(spark, runs), gear(spark, []))


def test_home_page_rows(spark, fct):
    load = metrics.training_load_from_daily(marts.fct_daily_training_log_from_fct(fct, dt.date(2026, 5, 10)))
    tsb = {r["athlete_id"]: r["tsb"] for r in dashboard.latest_tsb(load).collect()}
    days = 40  # from the start of the calendar
    assert tsb == {1: pytest.approx(52 / days - 42 / 7), 2: pytest.approx(10 / days - 10 / 7)}
    home = {r["athlete_id"]: r.asDict() for r in dashboard.home_summary(fct, load).collect()}
    assert home[1]["total_runs"] == 2 and home[1]["total_distance"] == pytest.approx(52.0)
    assert home[1]["latest_name"] == "Marathon" and home[1]["latest_tsb"] == pytest.approx(tsb[1])


def test_failing_rows_are_counted(spark):
    rows = [activity(1, dt.date(2026, 5, 1)), activity(2, dt.date(2026, 5, 1), sport_type=None), activity(3, None), activity(4, None)]
    raw = activities(spark, rows)
    found = {(r["suite"], r["column_name"]): (r["failing_rows"], r["passed"])
             for r in quality.check_not_null(spark, raw, staging.stg_activities(raw)).collect()}
    assert found[("bronze", "start_date")] == (2, False) and found[("bronze", "sport_type")] == (1, False)
    assert found[("bronze", "activity_id")] == (0, True)


def test_negative_distances_are_listed(spark, fct):
    from pyspark.sql import functions as F

    changed = fct.withColumn("distance_km", F.when(F.col("activity_id") == 2, -0.5).otherwise(F.col("distance_km")))
    assert [r["activity_id"] for r in quality.negative_distance_rows(changed).collect()] == [2]
    assert quality.negative_distance_rows(fct).count() == 0


def test_card_texts(spark):
    cases = {("total_distance", 1234.54, 12.46): ("1234.5 km", "12.5%"), ("total_duration_hr", 1.5, -3.0): ("1.5 hrs", "-3.0%"),
             ("total_elevation", 1234.4, -0.04): ("1,234 m", "0.0%"), ("total_runs", 1234.0, None): ("1,234", None),
             ("avg_pace", 5.125, 0.17): ("5:07", "0:10 faster"), ("avg_pace", None, None): ("0:00", None),
             ("avg_pace", 5.0, -0.17): ("5:00", "0:10 slower"), ("avg_pace", 5.0, 0.0): ("5:00", "0:00"),
             ("total_distance", 0.25, 1234.5): ("0.2 km", "1234.5%")}
    table = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "athlete_id long, metric string, current_value double, change double")
    found = dashboard.kpi_card_texts(table).orderBy("athlete_id").collect()
    assert [(r["value_text"], r["delta_text"]) for r in found] == list(cases.values())
