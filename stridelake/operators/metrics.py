"""Metric tables: training load, pace trend and time in heart-rate zones.

Windows are partitioned by athlete and ordered by day or week. Each athlete's
partition is bounded by the calendar (at most one row per day), so even the
busiest athlete's window fits one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions import columns as C
from stridelake.operators.marts import (
    DEFAULT_AS_OF,
    dated_runs,
    fct_daily_training_log,
    weekly_from_daily,
)
from stridelake.operators.staging import stg_heartrate_zones

FITNESS_DAYS = 42
FATIGUE_DAYS = 7


def training_load_from_daily(daily: DataFrame, fitness_days: int = FITNESS_DAYS,
                             fatigue_days: int = FATIGUE_DAYS) -> DataFrame:
    """ctl / atl: means of daily km over the last 42 / 7 rows; tsb = ctl - atl."""
    w = Window.partitionBy("athlete_id").orderBy("date_day")
    ctl = F.avg("total_distance_km").over(w.rowsBetween(-(fitness_days - 1), 0))
    atl = F.avg("total_distance_km").over(w.rowsBetween(-(fatigue_days - 1), 0))
    return daily.select(
        "athlete_id", "date_day", F.col("total_distance_km").alias("daily_distance"),
        ctl.alias("ctl"), atl.alias("atl"),
    ).withColumn("tsb", F.col("ctl") - F.col("atl"))


def training_load(raw_activities: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training_load_from_daily(fct_daily_training_log(raw_activities, as_of))


def pace_trend_from_weekly(weekly: DataFrame) -> DataFrame:
    """Rolling 4-, 8- and 12-row means of weekly pace; empty weeks hold a slot."""
    w = Window.partitionBy("athlete_id").orderBy("week_start_date")
    pace = F.col("avg_pace_min_per_km")
    return weekly.select(
        "athlete_id", "week_start_date", "avg_pace_min_per_km",
        F.avg(pace).over(w.rowsBetween(-3, 0)).alias("rolling_4w_pace"),
        F.avg(pace).over(w.rowsBetween(-7, 0)).alias("rolling_8w_pace"),
        F.avg(pace).over(w.rowsBetween(-11, 0)).alias("rolling_12w_pace"),
    )


def pace_trend(raw_activities: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pace_trend_from_weekly(weekly_from_daily(fct_daily_training_log(raw_activities, as_of)))


def hr_zone_distribution_from(zones: DataFrame, fct: DataFrame) -> DataFrame:
    """Zone seconds of valid runs per athlete, day and zone.

    Samples are reduced to at most five rows per activity before this join, so
    the join input is tiny next to the sample table.
    """
    dated = zones.select("activity_id", "zone", "seconds_in_zone").join(
        fct.select("activity_id", "athlete_id", "date_day"), "activity_id", "inner")
    return dated.groupBy("athlete_id", "date_day", "zone").agg(
        F.sum("seconds_in_zone").cast("bigint").alias("total_seconds_in_zone")
    ).select(
        "athlete_id", "date_day", "zone", "total_seconds_in_zone",
        (F.col("total_seconds_in_zone") / F.lit(60.0)).alias("total_minutes_in_zone"),
    )


def hr_zone_distribution(raw_activities: DataFrame, sensor_samples: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    return hr_zone_distribution_from(stg_heartrate_zones(sensor_samples, bands), dated_runs(raw_activities))


DAY_MICROS = 86_400_000_000


def _line_terms(pace: Column, rate: Column) -> dict[str, Column]:
    """Aggregates that settle the least-squares line of heart rate by pace, and the range of paces."""
    return {"runs": F.count(pace), "pace": F.avg(pace), "rate": F.avg(rate), "square": F.regr_sxx(rate, pace),
            "product": F.regr_sxy(rate, pace), "low": F.min(pace), "high": F.max(pace)}


def _terms_of_all(parts: Column) -> Column:
    """Line terms of several sets of runs taken together; ``parts`` is an array of each set's own."""
    def merge(a: Column, b: Column) -> Column:
        runs, pace, rate = a["runs"] + b["runs"], b["pace"] - a["pace"], b["rate"] - a["rate"]
        share = b["runs"] / runs
        return F.when(b["runs"] == 0, a).when(a["runs"] == 0, b).otherwise(F.struct(
            runs.alias("runs"), (a["pace"] + pace * share).alias("pace"), (a["rate"] + rate * share).alias("rate"),
            (a["square"] + b["square"] + pace * pace * share * a["runs"]).alias("square"),
            (a["product"] + b["product"] + pace * rate * share * a["runs"]).alias("product"),
            F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high")))

    none = F.struct(F.lit(0).cast("long").alias("runs"), *(
        F.lit(None).cast("double").alias(name) for name in ("pace", "rate", "square", "product", "low", "high")))
    return F.aggregate(parts, none, merge)


def expected_heartrate(runs: DataFrame, days: int = 90, least_runs: int = 10, least_spread: float = 0.01) -> DataFrame:
    """The heart rate that each run's pace led to in the athlete's runs of the ``days`` before it.

    A higher one than expected can be a sign of illness, heat or fatigue. The expected
    value lies on the least-squares line of heart rate by pace over the earlier runs; runs
    that start together don't count for each other. Runs with fewer than ``least_runs``
    earlier ones, or whose earlier paces differ by no more than ``least_spread`` minutes,
    have no row, nor have runs without a start or with a pace or heart rate that is not finite.

    The earlier runs are those before it on its own day, those on the whole days between, and
    those from its time of day on, ``days`` days before. Each part comes from running or daily
    aggregates, so the work doesn't grow with the number of earlier runs.
    """
    pace, rate = F.col("avg_pace_min_per_km"), F.col("average_heartrate")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    start = F.unix_micros("start_date")
    usable = runs.where(F.col("start_date").isNotNull() & finite(pace) & finite(rate)).select(
        "activity_id", "athlete_id", C.utc_day("start_date").alias("date_day"), pace, rate,
        F.floor(start / F.lit(DAY_MICROS)).alias("day"), F.pmod(start, F.lit(DAY_MICROS)).alias("time"), F.lit(False).alias("old"))

    between = Window.partitionBy("athlete_id").orderBy("day").rangeBetween(1 - days, -1)
    daily = usable.groupBy("athlete_id", "day").agg(F.struct(*(c.alias(name) for name, c in _line_terms(pace, rate).items())).alias("terms"))
    whole_days = daily.select(F.col("athlete_id").alias("_athlete"), F.col("day").alias("_day"),
                              _terms_of_all(F.collect_list("terms").over(between)).alias("whole_days"))

    def running(order: Column, last: int, old: bool) -> Column:
        window = Window.partitionBy("athlete_id", "day").orderBy(order).rangeBetween(Window.unboundedPreceding, last)
        chosen = F.col("old") == old
        return F.struct(*(c.over(window).alias(name) for name, c in _line_terms(F.when(chosen, pace), F.when(chosen, rate)).items()))

    met_again = usable.withColumn("day", F.col("day") + days).withColumn("old", F.lit(True))
    cut_days = usable.unionByName(met_again).select(
        "*", running(F.col("time").asc(), -1, False).alias("same_day"), running(F.col("time").desc(), 0, True).alias("first_day")).where(~F.col("old"))
    found = cut_days.join(whole_days, F.col("athlete_id").eqNullSafe(F.col("_athlete")) & (F.col("day") == F.col("_day"))).withColumn(
        "earlier", _terms_of_all(F.array("first_day", "whole_days", "same_day")))
    earlier = F.col("earlier")
    return found.where((earlier["runs"] >= least_runs) & (earlier["high"] - earlier["low"] > least_spread)).select(
        "activity_id", "athlete_id", "date_day", pace, rate,
        (earlier["rate"] + F.try_divide(earlier["product"], earlier["square"]) * (pace - earlier["pace"])).alias("expected_heartrate"),
        earlier["runs"].alias("earlier_runs"))
