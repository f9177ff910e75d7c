"""Star schema (gold): the calendar, gear, the activity fact and calendar roll-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import columns as C
from stridelake.operators.staging import stg_activities

CALENDAR_START = dt.date(2026, 4, 1)
CALENDAR_END = dt.date(2030, 12, 31)
DEFAULT_AS_OF = dt.date(2026, 12, 31)

TOTAL_COLUMNS = ("total_runs", "total_distance_km", "total_moving_time_min", "total_elevation_m")


def _date(d) -> F.Column:
    return F.lit(d).cast("date") if not isinstance(d, F.Column) else d


def calendar_attributes(day: str | F.Column = "date_day") -> list[F.Column]:
    d = C.col(day)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        C.iso_weekday(d).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_name"),
        (C.iso_weekday(d) >= 6).alias("is_weekend"),
        F.weekofyear(d).alias("week_number"),
        F.quarter(d).alias("quarter"),
    ]


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per calendar day with its parts; week_number is ISO, paired with the
    calendar year. The row count depends only on the bounds."""
    days = spark.range(1).select(
        F.explode(F.sequence(_date(start), _date(end), F.expr("interval 1 day"))).alias("date_day"))
    return days.where(F.col("date_day") <= _date(end)).select("date_day", *calendar_attributes())


def gear_mileage(stg: DataFrame) -> DataFrame:
    """Valid-run kilometres per gear id (aggregated before any join)."""
    return stg.groupBy("gear_id").agg(F.sum("distance_km").alias("valid_distance_km"))


def dim_gear(gear_records: DataFrame, raw_activities: DataFrame) -> DataFrame:
    """Gear with distance from valid runs only; the vendor's own figure is ignored."""
    used = gear_mileage(stg_activities(raw_activities))
    return gear_records.join(used, "gear_id", "left").select(
        "gear_id", "athlete_id", "name", "brand_name", "model_name",
        F.coalesce(F.col("valid_distance_km"), F.lit(0.0)).alias("cumulative_distance_km"),
        "retired",
    )


def dated_runs(raw_activities: DataFrame) -> DataFrame:
    """Valid runs with UTC day and minutes moving; all that totals over time need."""
    return stg_activities(raw_activities).withColumns({
        "date_day": C.utc_day("start_date"), "moving_time_min": C.minutes("moving_time")})


def fct_activities(raw_activities: DataFrame, gear_records: DataFrame) -> DataFrame:
    """Dated runs with their gear's name (unknown gear keeps the run)."""
    names = gear_records.select("gear_id", F.col("name").alias("gear_name"))
    return dated_runs(raw_activities).join(names, "gear_id", "left").select(
        "activity_id", "athlete_id", "name", "sport_type", "workout_type", "start_date", "date_day",
        "distance_km", "moving_time", "moving_time_min",
        "elapsed_time", "elevation_m", "avg_pace_min_per_km", "average_heartrate",
        "max_heartrate", "average_cadence", "calories", "gear_id", "gear_name", "source",
        "ingested_at",
    )


def athlete_day_spine(athletes: DataFrame, start, end) -> DataFrame:
    """Every (athlete, day) from start to end, generated per athlete with a
    sequence rather than a join, so it costs one row per output row."""
    s, e = _date(start), _date(end)
    return athletes.select(
        "athlete_id",
        F.explode(F.when(e >= s, F.sequence(s, e, F.expr("interval 1 day")))
                  .otherwise(F.array().cast("array<date>"))).alias("date_day"),
    )


def fct_daily_training_log_from_fct(runs: DataFrame, as_of=DEFAULT_AS_OF,
                                    start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """The daily log of runs with ``athlete_id, date_day`` and the columns that are summed.

    Runs are read once: each athlete's totals, one per day at most, are gathered,
    and a zero for every day of the calendar is added before they are summed by day.
    """
    first, last = _date(start), F.least(_date(end), _date(as_of))
    day = F.when(F.col("date_day").between(first, last), F.col("date_day"))
    sums = {"total_distance_km": "distance_km", "total_moving_time_min": "moving_time_min", "total_elevation_m": "elevation_m"}
    totals = runs.groupBy("athlete_id", day.alias("date_day")).agg(
        F.count(F.lit(1)).alias("total_runs"), *(F.sum(c).alias(name) for name, c in sums.items()))
    of_day = lambda day, value: F.struct(day.alias("date_day"), *(value(c).alias(c) for c in TOTAL_COLUMNS))
    known = F.collect_list(F.when(F.col("date_day").isNotNull(), of_day(F.col("date_day"), F.col)))
    days = F.when(last >= first, F.sequence(first, last, F.expr("interval 1 day"))).otherwise(F.array().cast("array<date>"))
    zeros = F.transform(days, lambda d: of_day(d, lambda c: F.lit(0).cast("bigint" if c == "total_runs" else "double")))
    every = totals.groupBy("athlete_id").agg(known.alias("known")).select("athlete_id", F.inline(F.concat("known", zeros)))
    return every.groupBy("athlete_id", "date_day").agg(*_sum_totals()).withColumn("is_rest_day", F.col("total_runs") == 0)


def fct_daily_training_log(raw_activities: DataFrame, as_of=DEFAULT_AS_OF, start=CALENDAR_START,
                           end=CALENDAR_END) -> DataFrame:
    """Dense daily log per athlete up to as_of; rest days are zeros."""
    return fct_daily_training_log_from_fct(dated_runs(raw_activities), as_of, start, end)


def _sum_totals() -> list[F.Column]:
    return [
        F.sum("total_runs").cast("bigint").alias("total_runs"),
        F.sum("total_distance_km").alias("total_distance_km"),
        F.sum("total_moving_time_min").alias("total_moving_time_min"),
        F.sum("total_elevation_m").alias("total_elevation_m"),
    ]


def weekly_from_daily(daily: DataFrame, week_key: str = "calendar") -> DataFrame:
    """Weekly totals. ``week_key="calendar"`` groups by calendar year and ISO week,
    so New-Year weeks split; ``"iso"`` groups by the ISO week's Monday instead."""
    if week_key == "iso":
        keyed = daily.withColumn("_wk", C.week_monday("date_day")).withColumn(
            "year", F.year(F.date_add("_wk", 3))).withColumn("week_number", F.weekofyear("_wk"))
        grouped = keyed.groupBy("athlete_id", "year", "week_number")
    else:
        keyed = daily.withColumn("year", F.year("date_day")).withColumn(
            "week_number", F.weekofyear("date_day"))
        grouped = keyed.groupBy("athlete_id", "year", "week_number")
    out = grouped.agg(F.min("date_day").alias("week_start_date"), *_sum_totals())
    return out.select(
        "athlete_id", "year", "week_number", "week_start_date", *TOTAL_COLUMNS,
        C.safe_ratio("total_moving_time_min", "total_distance_km").alias("avg_pace_min_per_km"),
    )


def fct_weekly_summary(raw_activities: DataFrame, as_of=DEFAULT_AS_OF, week_key: str = "calendar") -> DataFrame:
    return weekly_from_daily(fct_daily_training_log(raw_activities, as_of), week_key)


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    out = daily.groupBy(
        "athlete_id", F.year("date_day").alias("year"), F.month("date_day").alias("month")
    ).agg(F.min("date_day").alias("month_start_date"), *_sum_totals())
    return out.select("athlete_id", "year", "month", "month_start_date", *TOTAL_COLUMNS)


def fct_monthly_volume(raw_activities: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return monthly_from_daily(fct_daily_training_log(raw_activities, as_of))
