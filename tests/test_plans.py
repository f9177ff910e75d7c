"""Plan shape and whole-table properties that matter at scale."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import activities
from stridelake.operators import dashboard as D
from stridelake.operators import metrics
from stridelake.plans import queries as Q
from stridelake.sources import payloads as P


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = Q.filter_activities(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "run_activities.parquet" in line][0]
    assert "In(sport_type, [Run,TrailRun])" in scan
    assert "GreaterThanOrEqual(start_date" in scan
    zones = plan(Q.stg_heartrate_zones(spark, sf_dir))
    assert "ReadSchema: struct<activity_id:bigint,time_offset:int,athlete_id:bigint,heartrate:double>" in zones
    assert zones.count("FileScan parquet") == 1


def test_zone_bands_are_broadcast_and_no_python_in_model_plans(spark, sf_dir):
    zones = plan(Q.hr_zone_distribution(spark, sf_dir))
    assert "BroadcastNestedLoopJoin" in zones
    for name in ("training_load", "fct_weekly_summary", "hr_zone_distribution", "period_comparison",
                 "gear_rotation", "activity_list", "lap_pacing", "stream_samples_from_payloads"):
        text = plan(getattr(Q, name)(spark, sf_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_windows_are_partitioned(spark, sf_dir):
    for name in ("training_load", "pace_trend", "sample_durations", "ramp_risk_periods", "calendar_grid",
                 "recent_activities", "lap_pacing"):
        text = plan(getattr(Q, name)(spark, sf_dir))
        for line in text.splitlines():
            if "Window [" in line and "windowspecdefinition" in line:
                assert "windowspecdefinition(" in line and not "windowspecdefinition(specifiedwindowframe" in line.replace(
                    " ", ""), (name, line)


def test_top_k_uses_a_group_limit(spark, sf_dir):
    text = plan(Q.recent_activities(spark, sf_dir))
    assert "WindowGroupLimit" in text


def test_daily_spine_is_generated_not_joined(spark, sf_dir):
    text = plan(Q.fct_daily_training_log(spark, sf_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Generate explode(" in text or "Generate" in text


def test_one_athlete_never_changes_another(spark):
    base = [marts_row(i, dt.date(2026, 6, 1) + dt.timedelta(days=i), athlete_id=1) for i in range(1, 20)]
    other = [marts_row(100 + i, dt.date(2026, 6, 3) + dt.timedelta(days=2 * i), athlete_id=2, distance=7000.0 + i)
             for i in range(8)]
    alone = metrics.training_load(activities(spark, base), as_of=dt.date(2026, 7, 31))
    together = metrics.training_load(activities(spark, base + other), as_of=dt.date(2026, 7, 31))
    a = sorted(tuple(r) for r in alone.collect())
    b = sorted(tuple(r) for r in together.where("athlete_id = 1").collect())
    assert a == b


def marts_row(i, day, athlete_id=1, distance=5000.0):
    from helpers import activity
    return activity(i, day, distance=distance, moving_time=int(distance * 0.3), athlete_id=athlete_id)


def test_daily_weekly_monthly_totals_agree(spark, sf_dir):
    daily = Q.fct_daily_training_log(spark, sf_dir)
    weekly = Q.fct_weekly_summary(spark, sf_dir)
    monthly = Q.fct_monthly_volume(spark, sf_dir)

    def totals(df):
        r = df.agg(F.sum("total_runs"), F.sum("total_distance_km")).first()
        return r[0], round(r[1], 6)

    assert totals(daily) == totals(weekly) == totals(monthly)


def test_period_kpis_equal_summed_daily_summary(spark, sf_dir):
    fct = Q.fct_activities(spark, sf_dir)
    kpis = {r.athlete_id: r.total_distance for r in D.period_kpis(fct).collect()}
    daily = D.daily_activity_summary(fct).groupBy("athlete_id").agg(F.sum("metric_value").alias("km"))
    for r in daily.collect():
        assert kpis[r.athlete_id] == pytest.approx(r.km)


def test_landing_parse_is_row_local(spark, sf_dir):
    docs = P.normalize_activity_payloads(spark.read.parquet(f"{sf_dir}/activity_payloads.parquet"))
    assert "Exchange" not in plan(docs)
