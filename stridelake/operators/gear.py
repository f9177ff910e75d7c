"""Gear wear, weekly usage per gear name, the zero-filled week grid and rotation notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions import columns as C
from stridelake.operators.dashboard import PRESET_3_MONTHS, _d

MAX_LIFE_KM = 700.0


def _fixed(x: F.Column, places: int) -> F.Column:
    """Decimal text rounded correctly from the double (ties to even), no grouping."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def gear_wear(dim_gear: DataFrame, max_life_km: float = MAX_LIFE_KM) -> DataFrame:
    """Used gear, most used first, with percent of life used and wear flags."""
    used = dim_gear.where(F.col("cumulative_distance_km") > 0)
    pct = F.col("cumulative_distance_km") / F.lit(float(max_life_km)) * F.lit(100.0)
    out = used.withColumn("percent_used", pct)
    return out.select(
        "athlete_id", "gear_id", "name", "brand_name", "model_name", "cumulative_distance_km",
        "retired", "percent_used",
        (F.col("percent_used") >= 70).alias("past_70"),
        (F.col("percent_used") >= 100).alias("past_100"),
        F.concat(_fixed(F.col("cumulative_distance_km"), 1), F.lit(" km — "),
                 _fixed(F.col("percent_used"), 0), F.lit("% used")).alias("label"),
    )


def _geared_runs(fct: DataFrame, start, end) -> DataFrame:
    """Runs with a gear name on the UTC days from start to end."""
    # The range is also stated on start_date so that it reaches the Parquet scan.
    in_range = ((F.col("start_date") >= C.utc_midnight(_d(start)))
                & (F.col("start_date") < C.utc_midnight(F.date_add(_d(end), 1)))
                & F.col("date_day").between(_d(start), _d(end)))
    return fct.where(in_range & F.col("gear_name").isNotNull())


def gear_weekly_usage(fct: DataFrame, start=PRESET_3_MONTHS[0], end=PRESET_3_MONTHS[1]) -> DataFrame:
    """Km per athlete, Monday-based week and gear name (names merge exactly)."""
    rows = _geared_runs(fct, start, end)
    return rows.groupBy("athlete_id", C.week_monday("date_day").alias("week"), "gear_name").agg(
        F.sum("distance_km").alias("distance"))


def weekly_gear_mileage_by_sport(fct: DataFrame, start=PRESET_3_MONTHS[0], end=PRESET_3_MONTHS[1]) -> DataFrame:
    """Km and runs per athlete, Monday-based week, gear name and sport type, so
    shoes used for road and trail running can be tracked apart on one view."""
    rows = _geared_runs(fct, start, end)
    return rows.groupBy("athlete_id", C.week_monday("date_day").alias("week"), "gear_name", "sport_type").agg(
        F.sum("distance_km").alias("distance_km"), F.count(F.lit(1)).cast("int").alias("run_count"))


def gear_week_grid(usage: DataFrame) -> DataFrame:
    """Zero-filled usage per gear name over the athlete's observed weeks, from the
    name's first week on.

    The observed weeks of an athlete are bounded by the range (one per week), so
    they are gathered into a small array and expanded per gear name with a
    generator instead of a pairwise join.
    """
    weeks = usage.groupBy("athlete_id").agg(F.collect_set("week").alias("_weeks"))
    first = usage.groupBy("athlete_id", "gear_name").agg(F.min("week").alias("_first"))
    grid = first.join(weeks, "athlete_id").select(
        "athlete_id", "gear_name",
        F.explode(F.filter("_weeks", lambda w: w >= F.col("_first"))).alias("week"))
    return grid.join(usage, ["athlete_id", "week", "gear_name"], "left").select(
        "athlete_id", "week", "gear_name", F.coalesce(F.col("distance"), F.lit(0.0)).alias("distance"))


def gear_rotation(grid: DataFrame, wear: DataFrame) -> DataFrame:
    """Notes the week a gear name drops from use to zero: 'retired' or 'benched'."""
    w = Window.partitionBy("athlete_id", "gear_name").orderBy("week")
    flags = wear.groupBy("athlete_id", F.col("name").alias("gear_name")).agg(
        F.bool_or(F.coalesce(F.col("retired"), F.lit(False))).alias("_retired"))
    rows = grid.withColumn("prev_distance", F.lag("distance").over(w))
    rows = rows.join(flags, ["athlete_id", "gear_name"], "left")
    dropped = (F.col("distance") == 0) & (F.col("prev_distance") > 0)
    note = (F.when(dropped & F.coalesce(F.col("_retired"), F.lit(False)), "retired")
            .when(dropped, "benched").otherwise(""))
    return rows.select("athlete_id", "week", "gear_name", "distance", "prev_distance",
                       F.coalesce(note, F.lit("")).alias("note"))
