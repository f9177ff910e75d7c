"""Cleaned (silver) views over the raw tables.

Each function is a pure DataFrame -> DataFrame step; nothing is materialised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions import columns as C

RUN_SPORTS = ("Run", "TrailRun")

# Heart-rate bands (zone, lowest and highest bpm, both inclusive).
DEFAULT_HR_ZONES = (
    ("Z1", 0, 144),
    ("Z2", 145, 157),
    ("Z3", 158, 171),
    ("Z4", 172, 183),
    ("Z5", 184, 220),
)


def valid_runs(raw_activities: DataFrame) -> DataFrame:
    """Runs usable for analysis: Run or TrailRun with heart rate, gear, cadence,
    positive distance and positive moving time."""
    return raw_activities.where(
        F.col("sport_type").isin(*RUN_SPORTS)
        & F.col("average_heartrate").isNotNull()
        & F.col("gear_id").isNotNull()
        & F.col("average_cadence").isNotNull()
        & (F.col("distance") > 0)
        & (F.col("moving_time") > 0)
    )


def classify_workouts(raw_activities: DataFrame) -> DataFrame:
    """Workout type of every loaded activity, from its name."""
    return raw_activities.select(
        "activity_id", "athlete_id", C.workout_type("name").alias("workout_type"))


def stg_activities(raw_activities: DataFrame) -> DataFrame:
    """Valid runs with workout type, kilometres, pace and two-leg cadence."""
    return valid_runs(raw_activities).select(
        "activity_id",
        "athlete_id",
        "name",
        "sport_type",
        C.workout_type("name").alias("workout_type"),
        "start_date",
        C.km("distance").alias("distance_km"),
        "moving_time",
        "elapsed_time",
        F.col("total_elevation_gain").alias("elevation_m"),
        ((F.col("moving_time") / F.lit(60.0)) / (F.col("distance") / F.lit(1000.0)))
        .alias("avg_pace_min_per_km"),
        "average_heartrate",
        "max_heartrate",
        (F.col("average_cadence") * F.lit(2.0)).alias("average_cadence"),
        "calories",
        "gear_id",
        "start_latlng",
        "map_polyline",
        "source",
        "ingested_at",
    )


def stg_gps_points(sensor_samples: DataFrame) -> DataFrame:
    """Samples that carry both coordinates (any activity, loaded or not)."""
    return sensor_samples.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "activity_id", "time_offset", "athlete_id", "latitude", "longitude", "altitude",
        "velocity", F.col("distance").alias("cumulative_distance_m"), "source", "ingested_at",
    )


def stg_splits(lap_splits: DataFrame) -> DataFrame:
    """Every stored lap with kilometres and pace (null pace unless distance > 0)."""
    return lap_splits.select(
        "activity_id",
        "lap_index",
        "athlete_id",
        C.km("distance").alias("lap_distance_km"),
        "elapsed_time",
        "moving_time",
        C.pace_min_per_km("moving_time", "distance").alias("pace_min_per_km"),
        "average_heartrate",
        "max_heartrate",
        "average_cadence",
    )


def sample_durations(sensor_samples: DataFrame) -> DataFrame:
    """Seconds since the previous heart-rate sample of the same activity.

    An activity has at most one sample per second, so its window is bounded by how
    long it lasted.
    """
    in_order = Window.partitionBy("activity_id").orderBy("time_offset")
    return sensor_samples.where(F.col("heartrate").isNotNull()).select(
        "activity_id", "time_offset", "athlete_id", "heartrate",
        (F.col("time_offset") - F.lag("time_offset").over(in_order)).cast("int").alias("seconds_elapsed"),
    )


def hr_zone_bands(spark: SparkSession, zones=DEFAULT_HR_ZONES) -> DataFrame:
    """The heart-rate bands as a small lookup; callers may pass other bands."""
    schema = T.StructType([
        T.StructField("zone", T.StringType()),
        T.StructField("min_hr", T.IntegerType()),
        T.StructField("max_hr", T.IntegerType()),
    ])
    return C.literal_rows(spark, [tuple(z) for z in zones], schema)


def stg_heartrate_zones(sensor_samples: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Seconds per activity and zone, each interval credited to the later sample's zone.

    The band table is a handful of rows built from a literal list, so it is
    broadcast and the range condition runs as a broadcast nested-loop join next to
    the scan; zone seconds are summed map-side before the final shuffle.
    """
    spark = sensor_samples.sparkSession
    bands = bands if bands is not None else hr_zone_bands(spark)
    durations = sample_durations(sensor_samples).where(F.col("seconds_elapsed").isNotNull())
    hr = F.col("heartrate")
    joined = durations.join(
        F.broadcast(bands),
        (hr >= F.col("min_hr")) & (hr <= F.col("max_hr")) & ~F.isnan(hr),
        "inner",
    )
    return joined.groupBy("activity_id", "athlete_id", "zone").agg(
        F.sum("seconds_elapsed").cast("bigint").alias("seconds_in_zone")
    ).select("activity_id", "athlete_id", "zone", "seconds_in_zone")
