"""Filtered views and summaries behind the overview, performance and home pages.

Filters are applied to ``fct_activities``; every result stays keyed by athlete, so
one athlete's runs never change another's numbers. Aggregations are written so
that each result needs one scan and one shuffle on the athlete key (partial
aggregation runs map-side), with no driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions import columns as C
from stridelake.operators.marts import DEFAULT_AS_OF, athlete_day_spine

DEFAULT_SPORTS = ("Run",)
# Named ranges ending at as_of: preset -> days before as_of (None = 1 January).
PRESETS = (
    ("7 days", 6),
    ("30 days", 29),
    ("3 months", 89),
    ("6 months", 179),
    ("1 year", 364),
    ("YTD", None),
)
PRESET_7_DAYS = (dt.date(2026, 12, 25), dt.date(2026, 12, 31))
PRESET_30_DAYS = (dt.date(2026, 12, 2), dt.date(2026, 12, 31))
PRESET_3_MONTHS = (dt.date(2026, 10, 3), dt.date(2026, 12, 31))


def _d(x) -> F.Column:
    return x if isinstance(x, F.Column) else F.lit(x).cast("date")


def preset_date_range(spark: SparkSession, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per preset: the inclusive range ending at as_of and the previous,
    equally long period."""
    schema = T.StructType([T.StructField("preset", T.StringType()),
                           T.StructField("days_back", T.IntegerType())])
    presets = C.literal_rows(spark, list(PRESETS), schema)
    end = _d(as_of)
    start = F.when(F.col("days_back").isNull(), F.trunc(end, "year")).otherwise(
        F.date_sub(end, F.coalesce(F.col("days_back"), F.lit(0))))
    out = presets.select("preset", start.alias("start_date"), end.alias("end_date"))
    out = out.withColumn("window_days", F.datediff("end_date", "start_date").cast("int"))
    out = out.withColumn("prev_end_date", F.date_sub("start_date", 1))
    return out.withColumn("prev_start_date", F.date_sub("prev_end_date", F.col("window_days"))).select(
        "preset", "start_date", "end_date", "window_days", "prev_start_date", "prev_end_date")


def previous_period(start, end) -> tuple:
    """The equally long period that ends the day before ``start``."""
    start, end = _as_date(start), _as_date(end)
    prev_end = start - dt.timedelta(days=1)
    return prev_end - (end - start), prev_end


def _as_date(x):
    if isinstance(x, dt.datetime):
        return x.date()
    if isinstance(x, str):
        return dt.date.fromisoformat(x)
    return x


def filter_condition(start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1], sports=DEFAULT_SPORTS,
                     workouts=None) -> F.Column:
    """Date range (inclusive), exact sport names, and workout types (null counts
    as 'Regular'; no list or an empty list means all)."""
    # The same range on the raw start time as well, so the scan can skip row groups.
    start_ts = C.utc_midnight(_d(start))
    end_ts = C.utc_midnight(F.date_add(_d(end), 1))
    cond = ((F.col("start_date") >= start_ts) & (F.col("start_date") < end_ts)
            & F.col("date_day").between(_d(start), _d(end)) & F.col("sport_type").isin(*list(sports)))
    if workouts:
        cond = cond & C.workout_or_regular("workout_type").isin(*list(workouts))
    return cond


def filter_activities(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                      sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return fct.where(filter_condition(start, end, sports, workouts))


def _kpi_aggs(cond: F.Column, suffix: str = "") -> list[F.Column]:
    return [
        F.coalesce(F.sum(F.when(cond, F.col("distance_km"))), F.lit(0.0)).alias("total_distance" + suffix),
        F.count_if(cond).cast("bigint").alias("total_runs" + suffix),
        F.avg(F.when(cond, F.col("avg_pace_min_per_km"))).alias("avg_pace" + suffix),
        F.coalesce(F.sum(F.when(cond, F.col("moving_time_min") / F.lit(60.0))), F.lit(0.0))
        .alias("total_duration_hr" + suffix),
        F.coalesce(F.sum(F.when(cond, F.col("elevation_m"))), F.lit(0.0)).alias("total_elevation" + suffix),
    ]


KPI_METRICS = ("total_distance", "total_runs", "avg_pace", "total_duration_hr", "total_elevation")


def period_kpis(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    """Headline numbers per athlete; athletes without filtered runs get zeros and a
    null pace. Conditional aggregation keeps every athlete without a join."""
    cond = filter_condition(start, end, sports, workouts)
    return fct.groupBy("athlete_id").agg(*_kpi_aggs(cond))


def period_comparison(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                      sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    """Each headline number against the previous period, from a single scan."""
    prev_start, prev_end = previous_period(start, end)
    cur = filter_condition(start, end, sports, workouts)
    prev = filter_condition(prev_start, prev_end, sports, workouts)
    wide = fct.groupBy("athlete_id").agg(*_kpi_aggs(cur, "_cur"), *_kpi_aggs(prev, "_prev"))
    rows = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m + "_cur").cast("double").alias("current_value"),
                 F.col(m + "_prev").cast("double").alias("previous_value"))
        for m in KPI_METRICS
    ])
    long = wide.select("athlete_id", F.inline(rows))
    cur_v, prev_v = F.col("current_value"), F.col("previous_value")
    comparable = prev_v.isNotNull() & (prev_v != 0) & cur_v.isNotNull()
    is_pace = F.col("metric") == "avg_pace"
    change = F.when(comparable, F.when(is_pace, prev_v - cur_v).otherwise((cur_v - prev_v) / prev_v * 100.0))
    pace_dir = F.when(F.col("change") > 0, "faster").when(F.col("change") < 0, "slower").otherwise("flat")
    other_dir = F.when(F.abs(F.col("change")) < 0.05, "flat").when(F.col("change") > 0, "up").otherwise("down")
    return long.withColumn("change", change).withColumn(
        "direction", F.when(F.col("change").isNotNull(), F.when(is_pace, pace_dir).otherwise(other_dir))
    ).select("athlete_id", "metric", "current_value", "previous_value", "change", "direction")


def kpi_card_texts(comparison: DataFrame) -> DataFrame:
    """The rows of :func:`period_comparison` as texts for overview cards: the value, and its change (null if unknown)."""
    metric, value, change = F.col("metric"), F.col("current_value"), F.col("change")
    plain = lambda x: F.replace(F.format_number(x, 1), F.lit(","), F.lit(""))
    value_text = (F.when(metric == "total_distance", F.concat(plain(value), F.lit(" km")))
                  .when(metric == "total_duration_hr", F.concat(plain(value), F.lit(" hrs")))
                  .when(metric == "total_elevation", F.concat(F.format_number(value, 0), F.lit(" m")))
                  .when(metric == "total_runs", F.format_number(value, 0))
                  .otherwise(C.format_pace(value, null_text="0:00")))
    percent = F.concat(F.when(plain(change) == "-0.0", "0.0").otherwise(plain(change)), F.lit("%"))
    pace = F.when(change == 0, "0:00").otherwise(
        F.concat(C.format_pace(F.abs(change)), F.when(change > 0, " faster").otherwise(" slower")))
    return comparison.select("athlete_id", "metric", value_text.alias("value_text"),
                             F.when(change.isNotNull(), F.when(metric == "avg_pace", pace).otherwise(percent)).alias("delta_text"))


def lifetime_stats(fct: DataFrame) -> DataFrame:
    """Lifetime totals of road runs ('Run' only); null sums when nothing is summed."""
    run = F.col("sport_type") == "Run"
    return fct.groupBy("athlete_id").agg(
        F.count_if(F.coalesce(run, F.lit(False))).cast("bigint").alias("total_runs"),
        F.sum(F.when(run, F.col("distance_km"))).alias("total_distance"),
        F.sum(F.when(run, F.col("moving_time_min") / F.lit(60.0))).alias("total_hours"),
        F.sum(F.when(run, F.col("elevation_m"))).alias("total_elevation"),
    )


def latest_activity(fct: DataFrame) -> DataFrame:
    """Most recent road run per athlete, ties by later start then larger id.

    ``max_by`` is a partial aggregate, so the busiest athlete is reduced map-side
    instead of being sorted in one task.
    """
    runs = fct.where((F.col("sport_type") == "Run") & F.col("date_day").isNotNull())
    order = F.struct("date_day", "start_date", "activity_id")
    best = runs.groupBy("athlete_id").agg(
        F.max_by(F.struct("activity_id", "name", "date_day", "distance_km", "moving_time_min"), order)
        .alias("r"))
    return best.select(
        "athlete_id", "r.activity_id", "r.name", "r.date_day", "r.distance_km",
        C.safe_ratio(F.col("r.moving_time_min"), F.col("r.distance_km")).alias("avg_pace"),
    )


def latest_tsb(load: DataFrame) -> DataFrame:
    """Form on each athlete's last day of the training-load table."""
    last = load.groupBy("athlete_id").agg(F.max_by(F.struct("date_day", "tsb"), F.col("date_day")).alias("r"))
    return last.select("athlete_id", "r.date_day", "r.tsb")


def home_summary(fct: DataFrame, load: DataFrame) -> DataFrame:
    """Lifetime totals, latest run and latest form: three one-row-per-athlete
    results joined on the athlete key."""
    life = lifetime_stats(fct)
    latest = latest_activity(fct).select(
        "athlete_id", F.col("name").alias("latest_name"), F.col("date_day").alias("latest_date"),
        F.col("distance_km").alias("latest_distance_km"), F.col("avg_pace").alias("latest_pace"))
    form = latest_tsb(load).select("athlete_id", F.col("tsb").alias("latest_tsb"))
    return life.join(latest, "athlete_id", "left").join(form, "athlete_id", "left").select(
        "athlete_id", "total_runs", "total_distance", "total_hours", "total_elevation",
        "latest_name", "latest_date", "latest_distance_km", "latest_pace", "latest_tsb")


def daily_activity_summary(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                           sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    """Per athlete and day with filtered runs: km, sorted distinct workout types and
    distance-weighted pace rounded to 2 places."""
    runs = filter_activities(fct, start, end, sports, workouts)
    out = runs.groupBy("athlete_id", "date_day").agg(
        F.sum("distance_km").alias("metric_value"),
        F.array_join(F.array_sort(F.collect_set(C.workout_or_regular("workout_type"))), ", ")
        .alias("workout_types"),
        F.sum("moving_time_min").alias("_mins"),
    )
    return out.select(
        "athlete_id", "date_day", "metric_value", "workout_types",
        F.when(F.col("metric_value") > 0, F.round(F.col("_mins") / F.col("metric_value"), 2)).alias("avg_pace"),
    )


def activity_heatmap(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                     sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    """The daily summary filled out to every day of the range for every athlete."""
    athletes = fct.select("athlete_id").distinct()
    spine = athlete_day_spine(athletes, _d(start), _d(end))
    summary = daily_activity_summary(fct, start, end, sports, workouts)
    filled = spine.join(summary, ["athlete_id", "date_day"], "left")
    return filled.select(
        "athlete_id", "date_day",
        F.coalesce(F.col("metric_value"), F.lit(0.0)).alias("metric_value"),
        F.coalesce(F.col("workout_types"), F.lit("None")).alias("workout_types"),
        "avg_pace",
        C.format_pace("avg_pace", null_text="N/A", suffix=" /km").alias("pace_text"),
    )


def calendar_grid(heatmap: DataFrame) -> DataFrame:
    """Each heatmap day at (weekday, week label); labels are ordered per athlete by
    the first day that carries them. Windows are bounded by the range length."""
    labelled = heatmap.select(
        "athlete_id", "date_day", F.weekday("date_day").alias("weekday"),
        C.week_label("date_day").alias("week_label"), "metric_value")
    first = F.min("date_day").over(Window.partitionBy("athlete_id", "week_label"))
    labelled = labelled.withColumn("_first", first)
    order = F.dense_rank().over(Window.partitionBy("athlete_id").orderBy("_first"))
    return labelled.withColumn("week_order", order.cast("int")).select(
        "athlete_id", "date_day", "weekday", "week_label", "week_order", "metric_value")


def workout_mix(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    runs = filter_activities(fct, start, end, sports, workouts)
    counts = runs.groupBy("athlete_id", C.workout_or_regular("workout_type").alias("workout_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("run_count"))
    total = F.sum("run_count").over(Window.partitionBy("athlete_id"))
    return counts.withColumn("share", F.col("run_count") / total)


def workout_types(fct: DataFrame) -> DataFrame:
    return fct.select("athlete_id", C.workout_or_regular("workout_type").alias("workout_type")).distinct()


def distance_trend_daily(daily: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1]) -> DataFrame:
    """7-day rolling km over the full history, then cut to the range."""
    w = Window.partitionBy("athlete_id").orderBy("date_day").rowsBetween(-6, 0)
    rolled = daily.select("athlete_id", "date_day", F.col("total_distance_km").alias("distance"),
                          F.avg("total_distance_km").over(w).alias("rolling_7d"))
    return rolled.where(F.col("date_day").between(_d(start), _d(end)))


def distance_trend_weekly(weekly: DataFrame, start=PRESET_3_MONTHS[0], end=PRESET_3_MONTHS[1]) -> DataFrame:
    """4-week rolling km over the full history, for weeks starting in the range."""
    w = Window.partitionBy("athlete_id").orderBy("week_start_date").rowsBetween(-3, 0)
    rolled = weekly.select("athlete_id", "week_start_date", F.col("total_distance_km").alias("distance"),
                           F.avg("total_distance_km").over(w).alias("rolling_4w"))
    return rolled.where(F.col("week_start_date").between(_d(start), _d(end)))


def pace_vs_heartrate(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                      sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    runs = filter_activities(fct, start, end, sports, workouts).where(
        F.col("avg_pace_min_per_km").isNotNull() & F.col("average_heartrate").isNotNull())
    return runs.select("athlete_id", "activity_id", "date_day", "name", "distance_km",
                       "avg_pace_min_per_km", "average_heartrate",
                       C.workout_or_regular("workout_type").alias("workout_type"))


def weekly_pace_range(trend: DataFrame, start=PRESET_3_MONTHS[0], end=PRESET_3_MONTHS[1]) -> DataFrame:
    return trend.where(F.col("week_start_date").between(_d(start), _d(end))).select(
        "athlete_id", "week_start_date", F.col("avg_pace_min_per_km").alias("weekly_pace"),
        "rolling_4w_pace", "rolling_8w_pace", "rolling_12w_pace")


def daily_pace_lookup(trend: DataFrame, start=PRESET_7_DAYS[0], end=PRESET_7_DAYS[1]) -> DataFrame:
    """Each day of the range with the pace row of its week's Monday (equi-join on
    athlete and Monday; a week whose row starts on another day finds nothing)."""
    athletes = trend.select("athlete_id").distinct()
    days = athlete_day_spine(athletes, _d(start), _d(end)).withColumn(
        "week_start_date", C.week_monday("date_day"))
    weeks = trend.select("athlete_id", "week_start_date",
                         F.col("avg_pace_min_per_km").alias("weekly_pace"),
                         "rolling_4w_pace", "rolling_8w_pace", "rolling_12w_pace")
    return days.join(weeks, ["athlete_id", "week_start_date"], "left").select(
        "athlete_id", "date_day", "weekly_pace", "rolling_4w_pace", "rolling_8w_pace", "rolling_12w_pace")


def zone_totals(zones_by_day: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1]) -> DataFrame:
    inside = zones_by_day.where(F.col("date_day").between(_d(start), _d(end)))
    totals = inside.groupBy("athlete_id", "zone").agg(F.sum("total_minutes_in_zone").alias("total_minutes"))
    share = F.col("total_minutes") / F.sum("total_minutes").over(Window.partitionBy("athlete_id"))
    return totals.withColumn("share", share)


def zone_time_by_workout(zones: DataFrame, fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                         sports=DEFAULT_SPORTS) -> DataFrame:
    """Minutes per heart-rate zone for each athlete and workout type over a range,
    with each zone's share of that workout type's zone minutes, to check for
    example that easy runs stay in the low zones.

    Zone seconds arrive at most five rows per activity, so the join to the runs
    and the per-(athlete, workout type) share window see few rows.
    """
    runs = filter_activities(fct, start, end, sports).select(
        "activity_id", "athlete_id", C.workout_or_regular("workout_type").alias("workout_type"))
    dated = zones.select("activity_id", "zone", "seconds_in_zone").join(runs, "activity_id", "inner")
    totals = dated.groupBy("athlete_id", "workout_type", "zone").agg(
        F.count_distinct("activity_id").cast("int").alias("run_count"),
        (F.sum("seconds_in_zone") / F.lit(60.0)).alias("minutes_in_zone"))
    share = F.col("minutes_in_zone") / F.sum("minutes_in_zone").over(
        Window.partitionBy("athlete_id", "workout_type"))
    return totals.select("athlete_id", "workout_type", "zone", "run_count", "minutes_in_zone",
                         share.alias("share"))


def cadence_by_workout(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                       sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    runs = filter_activities(fct, start, end, sports, workouts).where(F.col("average_cadence").isNotNull())
    return runs.groupBy("athlete_id", C.workout_or_regular("workout_type").alias("workout_type")).agg(
        F.avg("average_cadence").alias("avg_cadence"))
