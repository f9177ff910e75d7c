"""Hand-worked cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import activities, activity, by_key, gear, laps, samples
from stridelake.operators import dashboard as D
from stridelake.operators import gear as G
from stridelake.operators import laps as L
from stridelake.operators import load as LD
from stridelake.operators import marts, metrics, quality, staging

D1 = dt.date(2026, 4, 1)


def test_classify_workouts(spark):
    names = ["Long tempo", "Race workout", "Along the river", None, "", "Race pace workout",
             "EASY run", "recovery jog", "Sunday RACE", "Base", "İNTERVAL day"]
    rows = [{"activity_id": i, "name": n} for i, n in enumerate(names)]
    acts = activities(spark, [dict(r) for r in rows])
    out = by_key(staging.classify_workouts(acts), "activity_id")
    got = [out[i]["workout_type"] for i in range(len(names))]
    assert got == ["Tempo", "Intervals", "Long Run", "Base Run", "Base Run", "Intervals",
                   "Easy", "Easy", "Race", "Base Run", "Base Run"]


def test_stg_activities_units_and_filter(spark):
    rows = [
        {"activity_id": 1, "distance": 10000.0, "moving_time": 3000, "average_cadence": 85.0, "sport_type": "Run",
         "average_heartrate": 150.0, "gear_id": "g", "name": "  padded  "},
        {"activity_id": 2, "distance": 0.0, "moving_time": 3000, "average_cadence": 85.0, "sport_type": "Run",
         "average_heartrate": 150.0, "gear_id": "g"},
        {"activity_id": 3, "distance": 5000.0, "moving_time": 1500, "average_cadence": 85.0, "sport_type": "Ride",
         "average_heartrate": 150.0, "gear_id": "g"},
        {"activity_id": 4, "distance": 5000.0, "moving_time": 1500, "average_cadence": None, "sport_type": "TrailRun",
         "average_heartrate": 150.0, "gear_id": "g"},
        {"activity_id": 5, "distance": 5000.0, "moving_time": 1500, "average_cadence": 80.0, "sport_type": "TrailRun",
         "average_heartrate": 150.0, "gear_id": "g"},
    ]
    out = by_key(staging.stg_activities(activities(spark, rows)), "activity_id")
    assert sorted(out) == [1, 5]
    assert out[1]["distance_km"] == 10.0
    assert out[1]["avg_pace_min_per_km"] == pytest.approx(5.0)
    assert out[1]["average_cadence"] == 170.0
    assert out[1]["name"] == "  padded  "


def test_heart_rate_zones_credit_the_later_sample(spark):
    pts = [(0, 140.0), (10, 150.0), (15, None), (30, 160.0), (35, 144.5), (40, 221.0), (100, 144.0)]
    rows = [{"activity_id": 7, "time_offset": t, "athlete_id": 1, "heartrate": h,
             "ingested_at": dt.datetime(2026, 1, 1)} for t, h in pts]
    zones = by_key(staging.stg_heartrate_zones(samples(spark, rows)), "zone")
    assert {z: r["seconds_in_zone"] for z, r in zones.items()} == {"Z1": 60, "Z2": 10, "Z3": 20}


def test_training_load_and_ramp_after_one_run(spark):
    acts = activities(spark, [activity(1, D1, distance=42000.0, moving_time=12600)])
    load = metrics.training_load(acts, as_of=dt.date(2026, 6, 30))
    rows = by_key(load, "date_day")

    def day(n):
        return rows[D1 + dt.timedelta(days=n - 1)]

    assert (day(1)["ctl"], day(1)["atl"]) == pytest.approx((42.0, 42.0))
    assert (day(7)["ctl"], day(7)["atl"]) == pytest.approx((6.0, 6.0))
    assert (day(8)["ctl"], day(8)["atl"], day(8)["tsb"]) == pytest.approx((5.25, 0.0, 5.25))
    assert day(42)["ctl"] == pytest.approx(1.0)
    assert day(43)["ctl"] == pytest.approx(0.0)
    ramp = by_key(LD.ramp_rate(load, D1, dt.date(2026, 6, 30)), "date_day")
    assert ramp[D1 + dt.timedelta(days=7)]["ramp_rate"] == pytest.approx(-36.75)
    assert all(ramp[D1 + dt.timedelta(days=i)]["ramp_rate"] is None for i in range(7))


def test_weekly_pace_is_distance_weighted_and_kpi_pace_is_a_mean(spark):
    monday = dt.date(2026, 6, 1)
    acts = activities(spark, [activity(1, monday, 10000.0, 3000), activity(2, monday + dt.timedelta(days=2), 5000.0, 1800)])
    weekly = marts.fct_weekly_summary(acts, as_of=dt.date(2026, 6, 30))
    week = [r for r in weekly.collect() if r.week_start_date == monday][0]
    assert week.avg_pace_min_per_km == pytest.approx(80 / 15)
    fct = marts.fct_activities(acts, gear(spark, []))
    kpi = D.period_kpis(fct, monday, monday + dt.timedelta(days=6)).first()
    assert kpi.avg_pace == pytest.approx(5.5)
    assert kpi.total_runs == 2


def test_rolling_pace_skips_empty_weeks(spark):
    rows = [(1, dt.date(2026, 6, 1) + dt.timedelta(weeks=i), p) for i, p in enumerate([5.0, None, 6.0, None, None])]
    weekly = spark.createDataFrame(rows, "athlete_id bigint, week_start_date date, avg_pace_min_per_km double")
    trend = metrics.pace_trend_from_weekly(weekly).orderBy("week_start_date").collect()
    assert [r.rolling_4w_pace for r in trend] == pytest.approx([5.0, 5.0, 5.5, 5.5, 6.0])


def test_new_year_week_splits_by_calendar_year(spark):
    days = [dt.date(2026, 12, 28) + dt.timedelta(days=i) for i in range(7)]
    acts = activities(spark, [activity(i, d, 5000.0, 1500) for i, d in enumerate(days, start=1)])
    daily = marts.fct_daily_training_log(acts, as_of=dt.date(2027, 1, 3))
    weekly = by_key(marts.weekly_from_daily(daily), "year", "week_number")
    assert weekly[(2026, 53)]["total_runs"] == 4
    assert weekly[(2027, 53)]["total_runs"] == 3
    assert weekly[(2027, 53)]["week_start_date"] == dt.date(2027, 1, 1)
    iso = marts.weekly_from_daily(daily, week_key="iso")
    assert iso.where("week_start_date = date'2026-12-28'").first().total_runs == 7


def test_daily_log_fills_rest_days_and_respects_calendar(spark):
    acts = activities(spark, [activity(1, dt.date(2026, 4, 3)), activity(2, dt.date(2025, 1, 1)),
                              activity(3, dt.date(2026, 4, 3), athlete_id=2, hour=9)])
    daily = marts.fct_daily_training_log(acts, as_of=dt.date(2026, 4, 5))
    rows = by_key(daily, "athlete_id", "date_day")
    assert len(rows) == 10
    assert rows[(1, dt.date(2026, 4, 3))]["total_runs"] == 1
    assert rows[(1, dt.date(2026, 4, 4))]["is_rest_day"] is True
    assert rows[(1, dt.date(2026, 4, 4))]["total_distance_km"] == 0.0


def test_presets_and_previous_period(spark):
    rows = by_key(D.preset_date_range(spark, dt.date(2026, 5, 30)), "preset")
    r = rows["30 days"]
    assert (r["start_date"], r["end_date"], r["window_days"]) == (dt.date(2026, 5, 1), dt.date(2026, 5, 30), 29)
    assert (r["prev_start_date"], r["prev_end_date"]) == (dt.date(2026, 4, 1), dt.date(2026, 4, 30))
    assert rows["YTD"]["start_date"] == dt.date(2026, 1, 1)
    assert rows["7 days"]["start_date"] == dt.date(2026, 5, 24)
    assert len(rows) == 6


@pytest.mark.parametrize("tsb,label", [(10.01, "DETRAINING"), (10.0, "FRESH"), (3.0, "OPTIMAL"), (-4.0, "OPTIMAL"),
                                       (-10.0, "HEAVY"), (-10.01, "OVERREACHING"), (None, "NO DATA")])
def test_form_status(spark, tsb, label):
    df = spark.createDataFrame([(1, D1, tsb)], "athlete_id bigint, date_day date, tsb double")
    assert LD.form_status(df).first().form_status == label


@pytest.mark.parametrize("ramp,label", [(-0.01, "DETRAINING"), (0.0, "CONSERVATIVE"), (3.0, "CONSERVATIVE"),
                                        (5.0, "OPTIMAL BUILD"), (8.0, "AGGRESSIVE"), (8.01, "HIGH INJURY RISK"),
                                        (None, "NO DATA")])
def test_ramp_status_label(spark, ramp, label):
    df = spark.createDataFrame([(ramp,)], "ramp_rate double")
    assert df.select(LD.ramp_status_label("ramp_rate").alias("s")).first().s == label


def test_ramp_risk_periods_end_on_first_safe_day(spark):
    ramps = [8.0, 9.0, 9.0, 7.0, 9.0]
    rows = []
    ctl = 0.0
    days = [D1 + dt.timedelta(days=i) for i in range(12)]
    ctls = [0.0] * 7
    for r in ramps:
        ctls.append(ctls[len(ctls) - 7] + r)
    for d, c in zip(days, ctls):
        rows.append((1, d, 0.0, c, 0.0, c - 0.0))
    load = spark.createDataFrame(rows, "athlete_id bigint, date_day date, daily_distance double, "
                                       "ctl double, atl double, tsb double")
    periods = sorted((r.start_date, r.end_date) for r in LD.ramp_risk_periods(load, days[0], days[-1]).collect())
    assert periods == [(days[8], days[10]), (days[11], days[11])]
    assert ctl == 0.0


def test_gear_grid_and_rotation(spark):
    w1, w2, w3, w4 = (dt.date(2026, 10, 5) + dt.timedelta(weeks=i) for i in range(4))
    usage = spark.createDataFrame([(1, w1, "A", 10.0), (1, w2, "B", 5.0), (1, w4, "B", 5.0)],
                                  "athlete_id bigint, week date, gear_name string, distance double")
    grid = by_key(G.gear_week_grid(usage), "gear_name", "week")
    assert {k: v["distance"] for k, v in grid.items()} == {
        ("A", w1): 10.0, ("A", w2): 0.0, ("A", w4): 0.0, ("B", w2): 5.0, ("B", w4): 5.0}
    wear = spark.createDataFrame([(1, "A", False)], "athlete_id bigint, name string, retired boolean")
    rot = by_key(G.gear_rotation(G.gear_week_grid(usage), wear), "gear_name", "week")
    assert rot[("A", w2)]["note"] == "benched"
    assert rot[("A", w4)]["note"] == ""
    assert rot[("A", w1)]["prev_distance"] is None
    wear2 = spark.createDataFrame([(1, "A", True)], "athlete_id bigint, name string, retired boolean")
    assert by_key(G.gear_rotation(G.gear_week_grid(usage), wear2), "gear_name", "week")[("A", w2)]["note"] == "retired"
    assert w3 not in {w for _, w in grid}


def test_gear_wear_label_rounds_from_the_double(spark):
    dg = spark.createDataFrame([("g1", 1, "Shoe", None, None, 512.34, False), ("g2", 1, "Old", None, None, 0.0, True),
                                ("g3", 1, "Big", None, None, 1234.56, False)],
                               "gear_id string, athlete_id bigint, name string, brand_name string, model_name string, "
                               "cumulative_distance_km double, retired boolean")
    out = by_key(G.gear_wear(dg), "gear_id")
    assert sorted(out) == ["g1", "g3"]
    assert out["g1"]["label"] == "512.3 km — 73% used"
    assert out["g1"]["past_70"] is True and out["g1"]["past_100"] is False
    assert out["g3"]["label"] == "1234.6 km — 176% used"


def test_lap_pacing_example(spark):
    rows = [{"activity_id": 1, "lap_index": 1, "athlete_id": 1, "distance": 1000.0, "moving_time": 315},
            {"activity_id": 1, "lap_index": 2, "athlete_id": 1, "distance": 1000.0, "moving_time": 300},
            {"activity_id": 1, "lap_index": 3, "athlete_id": 1, "distance": 40.0, "moving_time": 12}]
    out = by_key(L.lap_pacing(L.activity_splits(staging.stg_splits(laps(spark, rows)))), "lap_index")
    assert sorted(out) == [1, 2]
    assert out[1]["pace_text"] == "5:12" and out[1]["width_pct"] == pytest.approx(96.1538, rel=1e-4)
    assert out[2]["pace_text"] == "5:00" and out[2]["width_pct"] == pytest.approx(100.0)


def test_pace_text_truncates(spark):
    df = spark.createDataFrame([(5.1,), (5.5,), (None,)], "p double")
    from stridelake.functions import columns as C
    got = [r.t for r in df.select(C.format_pace("p", null_text="N/A", suffix=" /km").alias("t")).collect()]
    assert got == ["5:05 /km", "5:30 /km", "N/A"]


def test_period_comparison_directions(spark):
    cur_day, prev_day = dt.date(2026, 12, 10), dt.date(2026, 11, 10)
    acts = activities(spark, [activity(1, cur_day, 10000.0, 3000), activity(2, prev_day, 5000.0, 1800),
                              activity(3, prev_day, 5000.0, 1800, athlete_id=2)])
    fct = marts.fct_activities(acts, gear(spark, []))
    out = by_key(D.period_comparison(fct), "athlete_id", "metric")
    assert out[(1, "total_distance")]["change"] == pytest.approx(100.0)
    assert out[(1, "total_distance")]["direction"] == "up"
    assert out[(1, "avg_pace")]["change"] == pytest.approx(1.0)
    assert out[(1, "avg_pace")]["direction"] == "faster"
    assert out[(2, "avg_pace")]["change"] is None
    assert out[(2, "total_runs")]["direction"] == "down"


def test_quality_rules_count_failures(spark):
    raw = activities(spark, [{"activity_id": 1}, {"activity_id": 1}, {"activity_id": 2}, {"activity_id": None}])
    unique = quality.check_unique(spark, raw).first()
    assert (unique.failing_rows, unique.passed) == (2, False)
    stg = spark.createDataFrame([(1, 1.9), (2, 2.0), (3, 30.0), (4, 30.1), (5, None), (6, math.nan)],
                                "activity_id bigint, avg_pace_min_per_km double").withColumn("distance_km", F.lit(1.0))
    between = by_key(quality.check_between(spark, stg), "column_name")
    assert between["avg_pace_min_per_km"]["failing_rows"] == 2
    assert between["distance_km"]["passed"] is True
    report = quality.quality_report(spark, raw.drop("sport_type"), stg)
    rows = by_key(report, "suite", "rule", "column_name")
    assert rows[("bronze", "not_null", "sport_type")]["failing_rows"] is None
    assert rows[("bronze", "not_null", "sport_type")]["passed"] is False
    assert len(rows) == 7
    assert quality.report_passed(report) is False


def _durations_by_hand(rows):
    """Previous heart-rate sample per activity, by sorting each activity's samples."""
    out = {}
    by_activity = {}
    for r in rows:
        if r["heartrate"] is not None:
            by_activity.setdefault(r["activity_id"], []).append(r["time_offset"])
    for act, offsets in by_activity.items():
        offsets.sort(key=lambda t: (t is not None, t))
        prev = None
        for i, t in enumerate(offsets):
            elapsed = None if i == 0 or t is None or prev is None else t - prev
            out.setdefault((act, t), []).append(elapsed)
            prev = t
    return {k: sorted(v, key=lambda x: (x is not None, x)) for k, v in out.items()}


def test_sample_durations_over_long_gaps(spark):
    block = 1 << 16  # seconds
    rows = []
    # Activity 1: samples close together and far apart, and a repeated offset.
    for t in (0, 5, block - 1, block, block + 3, 3 * block + 7, 3 * block + 7, 3 * block + 9):
        rows.append({"activity_id": 1, "time_offset": t, "athlete_id": 9, "heartrate": 150.0})
    # A sample without heart rate is skipped, so the next one looks further back.
    rows.append({"activity_id": 1, "time_offset": 4 * block, "athlete_id": 9, "heartrate": None})
    rows.append({"activity_id": 1, "time_offset": 4 * block + 1, "athlete_id": 9, "heartrate": 151.0})
    # Activity 2: negative offsets straddling zero.
    for t in (-block - 2, -3, -1, 0, 2):
        rows.append({"activity_id": 2, "time_offset": t, "athlete_id": 9, "heartrate": 140.0})
    # Activity 3: a single sample.
    rows.append({"activity_id": 3, "time_offset": 10, "athlete_id": 8, "heartrate": 120.0})
    got = {}
    for r in staging.sample_durations(samples(spark, rows)).collect():
        got.setdefault((r["activity_id"], r["time_offset"]), []).append(r["seconds_elapsed"])
    got = {k: sorted(v, key=lambda x: (x is not None, x)) for k, v in got.items()}
    assert got == _durations_by_hand(rows)
    assert got[(1, block)] == [1]
    assert got[(1, 3 * block + 7)] == [0, 3 * block + 7 - (block + 3)]
    assert got[(1, 4 * block + 1)] == [4 * block + 1 - (3 * block + 9)]
