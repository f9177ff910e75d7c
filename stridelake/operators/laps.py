"""The run log and per-lap views of the explorer page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions import columns as C
from stridelake.operators.ranking import row_number_within
from stridelake.operators.dashboard import DEFAULT_SPORTS, PRESET_30_DAYS, filter_activities


def activity_list(fct: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                  sports=DEFAULT_SPORTS, workouts=None) -> DataFrame:
    """Filtered runs newest first, with formatted pace and a pick-list label.

    ``list_position`` numbers each athlete's runs over the whole range; the
    numbering is range-partitioned (:func:`row_number_within`), so an athlete
    with a large share of the runs does not sort them in one task.
    """
    runs = filter_activities(fct, start, end, sports, workouts)
    label = F.concat(
        F.date_format("date_day", "yyyy-MM-dd"), F.lit(" - "), F.coalesce(F.col("name"), F.lit("None")),
        F.lit(" ("), F.regexp_replace(F.format_number(F.col("distance_km"), 1), ",", ""), F.lit("km)"))
    rows = runs.select(
        "athlete_id", "activity_id", "start_date",
        "date_day", "name", "sport_type", C.workout_or_regular("workout_type").alias("workout_type"),
        "distance_km", "moving_time_min",
        C.format_pace("avg_pace_min_per_km", null_text="").alias("pace_text"),
        "elevation_m", "average_heartrate", "gear_name", label.alias("label"),
    )
    numbered = row_number_within(
        rows, "athlete_id", [F.col("date_day").desc(), F.col("start_date").desc(), F.col("activity_id").desc()],
        "list_position", unique=True)
    return numbered.select(
        "athlete_id", "activity_id", "list_position", "date_day", "name", "sport_type", "workout_type",
        "distance_km", "moving_time_min", "pace_text", "elevation_m", "average_heartrate", "gear_name", "label",
    )


def activity_splits(splits: DataFrame, activity_ids=None) -> DataFrame:
    """Laps of the chosen activities (all when no list is given)."""
    rows = splits if activity_ids is None else splits.where(F.col("activity_id").isin(*list(activity_ids)))
    return rows.select("activity_id", "lap_index", "athlete_id", "lap_distance_km", "moving_time",
                       "average_heartrate", "pace_min_per_km")


def lap_pacing(laps: DataFrame) -> DataFrame:
    """Rounded laps with speed relative to the activity's fastest kept lap."""
    rounded = laps.select(
        "activity_id", "lap_index", "athlete_id",
        C.round_half_even_scaled("lap_distance_km", 1).alias("lap_distance_km"),
        C.round_half_even_scaled("average_heartrate", 1).alias("average_heartrate"),
        C.round_half_even_scaled("pace_min_per_km", 1).alias("pace_min_per_km"),
    ).where(F.col("lap_distance_km") > 0)
    pace = F.col("pace_min_per_km")
    rounded = rounded.withColumn("speed", F.when(pace > 0, F.lit(1.0) / pace).otherwise(F.lit(0.0)))
    fastest = F.max("speed").over(Window.partitionBy("activity_id"))
    width = F.when(fastest > 0, F.col("speed") / fastest * F.lit(100.0)).otherwise(F.lit(0.0))
    return rounded.select("activity_id", "lap_index", "athlete_id", "lap_distance_km", "average_heartrate",
                          "pace_min_per_km", "speed", width.alias("width_pct"),
                          C.format_pace("pace_min_per_km").alias("pace_text"))
