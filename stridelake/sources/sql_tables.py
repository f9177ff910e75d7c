"""Parameterised SQL over the raw tables and the views built on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import marts, metrics, staging
from stridelake.plans.versions import VersionedTables
from stridelake.sources.tables import read_raw

# Weekly kilometres per athlete for weeks starting on or after :since.
WEEKLY_KM_SINCE_SQL = """
SELECT athlete_id, week_start_date, total_runs, total_distance_km
FROM fct_weekly_summary
WHERE week_start_date >= :since
"""


def standard_views(raw: Mapping[str, DataFrame], as_of=marts.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The raw tables plus the cleaned views, marts and metrics, all lazy."""
    acts, gear = raw["run_activities"], raw["gear_records"]
    zones = staging.stg_heartrate_zones(raw["sensor_samples"])
    fct = marts.fct_activities(acts, gear)
    daily = marts.fct_daily_training_log_from_fct(fct, as_of)
    weekly = marts.weekly_from_daily(daily)
    return {
        **raw,
        "stg_activities": staging.stg_activities(acts),
        "stg_gps_points": staging.stg_gps_points(raw["sensor_samples"]),
        "stg_splits": staging.stg_splits(raw["lap_splits"]),
        "stg_heartrate_zones": zones,
        "dim_date": marts.dim_date(acts.sparkSession),
        "dim_gear": marts.dim_gear(gear, acts),
        "fct_activities": fct,
        "fct_daily_training_log": daily,
        "fct_weekly_summary": weekly,
        "fct_monthly_volume": marts.monthly_from_daily(daily),
        "training_load": metrics.training_load_from_daily(daily),
        "pace_trend": metrics.pace_trend_from_weekly(weekly),
        "hr_zone_distribution": metrics.hr_zone_distribution_from(zones, fct),
    }


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings, but with views of its own."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def _query(tables: Mapping[str, DataFrame], sql: str, args: Mapping | None) -> DataFrame:
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return next(iter(tables.values())).sparkSession.sql(sql, args=dict(args or {}))


def query_tables(spark: SparkSession, base_dir: str, sql: str, args: Mapping | None = None) -> DataFrame:
    """Run ``sql`` over the raw tables under ``base_dir`` and the relations built on them, by name.

    Named parameters (``:name``) are bound by Spark, never by text substitution. The
    names exist for this query only, so queries over several folders don't mix.
    """
    return _query(standard_views(read_raw(_own_session(spark), base_dir)), sql, args)


def query_versions(spark: SparkSession, root: str, sql: str, args: Mapping | None = None) -> DataFrame:
    """As :func:`query_tables`, over the current version of the tables that jobs published under ``root``."""
    return _query(VersionedTables(_own_session(spark), root).current(), sql, args)
