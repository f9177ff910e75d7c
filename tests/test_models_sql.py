"""The cleaned views, marts and metrics agree with their plain-SQL statements."""

from __future__ import annotations

import os

import pytest

from helpers import assert_rows_match, duck_rows, spark_rows
from stridelake.plans import queries as Q
from stridelake.sql_definitions import DEFINITIONS

KEYS = {
    "stg_activities": ["activity_id"],
    "classify_workouts": ["activity_id"],
    "stg_gps_points": ["activity_id", "time_offset"],
    "stg_splits": ["activity_id", "lap_index"],
    "sample_durations": ["activity_id", "time_offset"],
    "stg_heartrate_zones": ["activity_id", "zone"],
    "hr_zone_bands": ["zone"],
    "dim_date": ["date_day"],
    "dim_gear": ["gear_id"],
    "fct_activities": ["activity_id"],
    "fct_daily_training_log": ["athlete_id", "date_day"],
    "fct_weekly_summary": ["athlete_id", "year", "week_number"],
    "fct_monthly_volume": ["athlete_id", "year", "month"],
    "training_load": ["athlete_id", "date_day"],
    "pace_trend": ["athlete_id", "week_start_date"],
    "hr_zone_distribution": ["athlete_id", "date_day", "zone"],
    "filter_activities": ["activity_id"],
    "period_kpis": ["athlete_id"],
    "period_comparison": ["athlete_id", "metric"],
    "lifetime_stats": ["athlete_id"],
    "latest_activity": ["athlete_id"],
    "daily_activity_summary": ["athlete_id", "date_day"],
    "activity_heatmap": ["athlete_id", "date_day"],
    "calendar_grid": ["athlete_id", "date_day"],
    "workout_mix": ["athlete_id", "workout_type"],
    "workout_types": ["athlete_id", "workout_type"],
    "distance_trend_daily": ["athlete_id", "date_day"],
    "distance_trend_weekly": ["athlete_id", "week_start_date"],
    "weekly_pace_range": ["athlete_id", "week_start_date"],
    "daily_pace_lookup": ["athlete_id", "date_day"],
    "pace_vs_heartrate": ["activity_id"],
    "zone_totals": ["athlete_id", "zone"],
    "zone_time_by_workout": ["athlete_id", "workout_type", "zone"],
    "cadence_by_workout": ["athlete_id", "workout_type"],
    "training_load_range": ["athlete_id", "date_day"],
    "ramp_rate": ["athlete_id", "date_day"],
    "form_status": ["athlete_id", "date_day"],
    "ramp_status": ["athlete_id", "date_day"],
    "ramp_risk_periods": ["athlete_id", "start_date"],
    "load_extremes": ["athlete_id"],
    "ramp_weekly_samples": ["athlete_id", "date_day"],
    "form_snapshot": ["athlete_id"],
    "gear_wear": ["gear_id"],
    "gear_weekly_usage": ["athlete_id", "week", "gear_name"],
    "weekly_gear_mileage_by_sport": ["athlete_id", "week", "gear_name", "sport_type"],
    "gear_week_grid": ["athlete_id", "week", "gear_name"],
    "gear_rotation": ["athlete_id", "week", "gear_name"],
    "activity_list": ["activity_id"],
    "activity_splits": ["activity_id", "lap_index"],
    "lap_pacing": ["activity_id", "lap_index"],
}


# Labels decided by a threshold on a float: a value within 1e-9 of a threshold
# depends on summation order (engines sum window frames differently).
THRESHOLDS = {"ramp_status": ("ramp_rate", (0.0, 3.0, 5.0, 8.0)),
              "form_status": ("tsb", (10.0, 3.0, -4.0, -10.0))}


def _drop_threshold_ties(name, rows):
    if name not in THRESHOLDS:
        return rows
    col, cuts = THRESHOLDS[name]
    return [r for r in rows if r[col] is None or all(abs(r[col] - c) > 1e-9 for c in cuts)]


@pytest.mark.parametrize("name", sorted(KEYS))
def test_model_matches_sql(spark, sf_dir, name):
    df = getattr(Q, name)(spark, sf_dir)
    expected = duck_rows(DEFINITIONS[name], sf_dir)
    actual = spark_rows(df)
    assert set(df.columns) == set(expected[0].keys()) if expected else True
    assert_rows_match(actual, expected, KEYS[name])


@pytest.mark.parametrize("name", sorted(KEYS))
def test_model_matches_sql_on_odd_rows(spark, data_root, name):
    """The copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    df = getattr(Q, name)(spark, odd)
    expected = duck_rows(DEFINITIONS[name], odd)
    actual = spark_rows(df)
    keep = {tuple(r[k] for k in KEYS[name]) for r in _drop_threshold_ties(name, expected)}
    expected = [r for r in expected if tuple(r[k] for k in KEYS[name]) in keep]
    actual = [r for r in actual if tuple(r[k] for k in KEYS[name]) in keep]
    assert set(df.columns) == set(expected[0].keys()) if expected else True
    assert_rows_match(actual, expected, KEYS[name])
