"""Rebuild the cleaned views, marts and metric tables, and the scheduled jobs.

Relations are written into a fresh version folder. Shared inputs (the activity
fact, the daily log, zone seconds) are written first and read back, which cuts
the lineage so that downstream relations neither recompute nor re-shuffle them.
Relations at the same depth of that dependency chain are written by concurrent
jobs.
All relations, and the raw tables they were built from, become current together
once they are complete (see ``plans.versions``). Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.columns import literal_rows, utc_midnight
from stridelake.operators import marts, metrics, quality, staging
from stridelake.plans import ingest
from stridelake.plans.concurrent import run_together
from stridelake.plans.versions import VersionedTables

RELATIONS = (
    "stg_activities", "stg_gps_points", "stg_splits", "stg_heartrate_zones", "dim_date", "dim_gear",
    "fct_activities", "fct_daily_training_log", "fct_weekly_summary", "fct_monthly_volume",
    "training_load", "pace_trend", "hr_zone_distribution",
)
MANIFEST = "_manifest.parquet"


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], out_root: str,
                    as_of=marts.DEFAULT_AS_OF) -> tuple[str, DataFrame]:
    """Write all thirteen relations under ``<out_root>/<version>/`` and return the
    version folder and the manifest DataFrame (relation, row_count)."""
    version = f"{out_root.rstrip('/')}/v={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    acts = ingest.public(raw["run_activities"])
    samples = ingest.public(raw["sensor_samples"])
    laps = ingest.public(raw["lap_splits"])
    gear = ingest.public(raw["gear_records"])
    written: dict[str, DataFrame] = {}

    def put_all(relations: dict[str, DataFrame]) -> None:
        """Write relations that do not depend on each other as concurrent jobs."""
        def writer(name: str, df: DataFrame):
            def write() -> DataFrame:
                path = f"{version}/{name}.parquet"
                df.write.mode("errorifexists").parquet(path)
                return spark.read.parquet(path)
            return write
        written.update(run_together({name: writer(name, df) for name, df in relations.items()}))

    put_all({
        "stg_activities": staging.stg_activities(acts),
        "stg_gps_points": staging.stg_gps_points(samples),
        "stg_splits": staging.stg_splits(laps),
        "stg_heartrate_zones": staging.stg_heartrate_zones(samples),
        "dim_date": marts.dim_date(spark),
        "dim_gear": marts.dim_gear(gear, acts),
        "fct_activities": marts.fct_activities(acts, gear),
    })
    fct, zones = written["fct_activities"], written["stg_heartrate_zones"]
    put_all({
        "fct_daily_training_log": marts.fct_daily_training_log_from_fct(fct, as_of),
        "hr_zone_distribution": metrics.hr_zone_distribution_from(zones, fct),
    })
    daily = written["fct_daily_training_log"]
    put_all({
        "fct_weekly_summary": marts.weekly_from_daily(daily),
        "fct_monthly_volume": marts.monthly_from_daily(daily),
        "training_load": metrics.training_load_from_daily(daily),
    })
    put_all({"pace_trend": metrics.pace_trend_from_weekly(written["fct_weekly_summary"])})

    counts = run_together({name: written[name].count for name in RELATIONS})
    manifest = literal_rows(spark, [(name, counts[name]) for name in RELATIONS],
                            "relation string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{version}/{MANIFEST}")
    return version, spark.read.parquet(f"{version}/{MANIFEST}")


def read_relation(spark: SparkSession, version: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{version}/{name}.parquet")


def warehouse_quality(spark: SparkSession, raw_activities: DataFrame, version: str) -> DataFrame:
    """Both rule suites: bronze over the raw activities, silver over the built
    stg_activities."""
    return quality.quality_report(spark, ingest.public(raw_activities),
                                  read_relation(spark, version, "stg_activities"))


def relation_paths(version: str) -> dict[str, str]:
    return {name: f"{version}/{name}.parquet" for name in RELATIONS}


def nightly_sync_and_build(spark: SparkSession, raw: dict[str, DataFrame], activity_payloads: DataFrame,
                           stream_payloads: DataFrame, gear_payloads: DataFrame, out_root: str,
                           as_of=marts.DEFAULT_AS_OF, n: int = 5,
                           raise_on_failure: bool = False) -> DataFrame:
    """Sync the recent activities, rebuild the warehouse, run both suites.

    The night builds on the raw tables that are current under ``out_root``, or on
    ``raw`` if there are none, and leaves its own tables as the current ones. Returns
    the quality report; with ``raise_on_failure`` a failing rule raises
    :class:`QualityCheckFailed` after all tables are published.
    """
    tables = VersionedTables(spark, out_root)
    raw, folder = {**raw, **{k: v for k, v in tables.current().items() if k in raw}}, tables.new_folder()
    loaded = ingest.sync_recent_activities(spark, raw, activity_payloads, stream_payloads, gear_payloads, f"{folder}/raw", n)
    return _build_and_check(spark, tables, folder, loaded, as_of, raise_on_failure)


def backfill_and_build(spark: SparkSession, raw: dict[str, DataFrame], activity_payloads: DataFrame,
                       stream_payloads: DataFrame, gear_payloads: DataFrame, out_root: str,
                       as_of=marts.DEFAULT_AS_OF, raise_on_failure: bool = False) -> DataFrame:
    """Backfill every landed document, rebuild the warehouse, run both suites; else as the nightly job."""
    tables = VersionedTables(spark, out_root)
    raw, folder = {**raw, **{k: v for k, v in tables.current().items() if k in raw}}, tables.new_folder()
    loaded = ingest.backfill_bronze(spark, raw, activity_payloads, stream_payloads, gear_payloads, f"{folder}/raw")
    return _build_and_check(spark, tables, folder, loaded, as_of, raise_on_failure)


def _build_and_check(spark: SparkSession, tables: VersionedTables, folder: str, loaded: dict[str, DataFrame],
                     as_of, raise_on_failure: bool) -> DataFrame:
    """Build the warehouse on the tables loaded into ``<folder>/raw``, store the report and publish all of them."""
    version, _ = build_warehouse(spark, loaded, f"{folder}/warehouse", as_of)
    warehouse_quality(spark, loaded["run_activities"], version).write.parquet(f"{folder}/quality_report.parquet")
    tables.publish({**{name: f"{folder}/raw/{name}.parquet" for name in loaded}, **relation_paths(version),
                    "quality_report": f"{folder}/quality_report.parquet"})
    return _gate(spark.read.parquet(f"{folder}/quality_report.parquet"), raise_on_failure)


def successive_nightly_runs(spark: SparkSession, raw: dict[str, DataFrame], activity_payloads: DataFrame,
                            stream_payloads: DataFrame, gear_payloads: DataFrame, out_root: str,
                            nights: Sequence[dt.date]) -> VersionedTables:
    """Run the nightly job for each of ``nights`` over the documents landed by the end of that UTC day."""
    for night in nights:
        landed = F.col("landed_at") < utc_midnight(F.lit(night + dt.timedelta(days=1)))
        nightly_sync_and_build(spark, raw, *(t.where(landed) for t in (activity_payloads, stream_payloads, gear_payloads)),
                               out_root=out_root, as_of=night)
    return VersionedTables(spark, out_root)


def _gate(report: DataFrame, raise_on_failure: bool) -> DataFrame:
    if raise_on_failure and not quality.report_passed(report):
        failed = report.where(~F.col("passed")).collect()
        raise quality.QualityCheckFailed(
            "quality rules failed: " + ", ".join(f"{r.suite}.{r.rule}({r.column_name})" for r in failed))
    return report
