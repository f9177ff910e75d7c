"""Readers for the stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_NAMES = ("run_activities", "sensor_samples", "lap_splits", "gear_records")
LANDING_NAMES = ("activity_payloads", "stream_payloads", "gear_payloads",
                 "export_files", "track_files", "device_records")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four keyed raw tables."""
    return {name: read_table(spark, base_dir, name) for name in RAW_NAMES}
