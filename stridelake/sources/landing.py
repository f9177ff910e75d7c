"""Readers for landing folders: one file per document, as files arrive in storage.

They produce the same row shapes as the stored landing tables, so every parser
and merge works on either. Each file becomes one row (``wholetext``), its path and
modification time come from the file-source metadata, and the athlete (and
activity, for streams) are taken from ``athlete=<id>`` / ``activity=<id>`` path
segments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _path_id(path: Column, segment: str) -> Column:
    return F.regexp_extract(path, segment + r"=(\d+)", 1).try_cast("bigint")


def read_landed_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """(file_path, athlete_id, activity_id, landed_at, content) for every file."""
    reader = spark.read.format("text").option("wholetext", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"))
    return raw.select("file_path", _path_id(F.col("file_path"), "athlete").alias("athlete_id"),
                      _path_id(F.col("file_path"), "activity").alias("activity_id"), "landed_at", "content")


def read_activity_documents(spark: SparkSession, path: str) -> DataFrame:
    """Landed activity JSON files in the activity_payloads shape."""
    files = read_landed_files(spark, path, "*.json")
    return files.select("file_path", "athlete_id", "landed_at", F.col("content").alias("body"))


def read_stream_documents(spark: SparkSession, path: str) -> DataFrame:
    """Landed sensor-stream JSON files in the stream_payloads shape."""
    files = read_landed_files(spark, path, "*.json")
    return files.select("file_path", "athlete_id", "activity_id", "landed_at", F.col("content").alias("body"))


def read_gear_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_activity_documents(spark, path)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-export CSV files in the export_files shape (exported_at = file time)."""
    files = read_landed_files(spark, path, "*.csv")
    return files.select("file_path", "athlete_id", F.col("landed_at").alias("exported_at"), "content")


def read_track_files(spark: SparkSession, path: str) -> DataFrame:
    """GPX files in the track_files shape."""
    files = read_landed_files(spark, path, "*.gpx")
    return files.select("file_path", "athlete_id", "content")


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches of the same kind, keeping duplicates; a column missing
    from one batch is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
