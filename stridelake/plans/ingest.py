"""Loading landed documents and files into the four keyed raw tables.

Every upsert is a pure function (stored table, landed rows) -> merged table built
on :func:`stridelake.plans.merge.merge_changes`. Jobs write each merged table to
a new folder and never over the folder they read, so a failed run leaves the
previous tables intact and a rerun starts from the same inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.plans.concurrent import run_together
from stridelake.plans.merge import VERSIONS, change_order, merge_changes, without_versions
from stridelake.sources import files as FL
from stridelake.sources import payloads as P
from stridelake.sources import schemas as S

REJECT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def load_time() -> Column:
    """One timestamp for the whole run, fixed on the driver."""
    return F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")


def _order(pos: Column | None = None) -> Column:
    return change_order(F.col("landed_at"), F.col("file_path"), pos)


# ---- upserts -----------------------------------------------------------------


def upsert_activities(run_activities: DataFrame, activity_docs: DataFrame,
                      ingested_at: Column | None = None) -> DataFrame:
    """Apply normalised activity documents by activity_id, field by field."""
    return merge_changes(
        run_activities, activity_docs, ["activity_id"], S.ACTIVITY_FIELDS, _order(),
        forced={"athlete_id": F.col("athlete_id")},
        stamp=("ingested_at", ingested_at if ingested_at is not None else load_time()))


def upsert_stream_samples(sensor_samples: DataFrame, sample_rows: DataFrame,
                          ingested_at: Column | None = None, concerned: DataFrame | None = None) -> DataFrame:
    """Apply per-sample rows of stream documents by (activity_id, time_offset).

    Within one document the first position of a repeated time wins (negative
    position in the order); across documents the later landed one wins. ``concerned``:
    a small stored table with the activities of all rows, if there is one.
    """
    return merge_changes(
        sensor_samples, sample_rows, ["activity_id", "time_offset"], S.SAMPLE_FIELDS,
        _order(-F.col("_pos")),
        forced={"athlete_id": F.col("athlete_id"), "source": F.lit("api")},
        stamp=("ingested_at", ingested_at if ingested_at is not None else load_time()), concerned=concerned)


def upsert_laps(lap_splits: DataFrame, lap_rows: DataFrame) -> DataFrame:
    """Apply lap entries by (activity_id, lap_index); later entries win."""
    return merge_changes(lap_splits, lap_rows, ["activity_id", "lap_index"], S.LAP_FIELDS,
                         _order(F.col("_pos")), forced={"athlete_id": F.col("athlete_id")})


def upsert_gear(gear_records: DataFrame, gear_docs: DataFrame) -> DataFrame:
    """Apply normalised gear documents by gear_id (matched exactly)."""
    return merge_changes(gear_records, gear_docs, ["gear_id"], S.GEAR_FIELDS, _order(),
                         forced={"athlete_id": F.col("athlete_id")})


# ---- rejects -----------------------------------------------------------------

def rejected_inputs(activity_payloads: DataFrame | None = None, stream_payloads: DataFrame | None = None,
                    gear_payloads: DataFrame | None = None, track_files: DataFrame | None = None,
                    export_rows: DataFrame | None = None) -> DataFrame:
    """Every landed input that cannot be loaded, with the first reason that applies."""
    parts = []
    if activity_payloads is not None:
        parts.append(P.parse_activity_documents(activity_payloads).select(
            F.lit("activity_payloads").alias("table_name"), "file_path", F.col("_reject_reason").alias("reason")))
    if stream_payloads is not None:
        parts.append(P.parse_stream_documents(stream_payloads).select(
            F.lit("stream_payloads").alias("table_name"), "file_path", F.col("_reject_reason").alias("reason")))
    if gear_payloads is not None:
        parts.append(P.parse_gear_documents(gear_payloads).select(
            F.lit("gear_payloads").alias("table_name"), "file_path", F.col("_reject_reason").alias("reason")))
    if track_files is not None:
        parts.append(FL.parse_gpx_documents(track_files).select(
            F.lit("track_files").alias("table_name"), "file_path",
            F.when(FL.gpx_is_malformed(), F.lit("unparsable")).alias("reason")))
    if export_rows is not None:
        parts.append(export_rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull())


# ---- batch jobs --------------------------------------------------------------

def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def apply_documents(raw: dict[str, DataFrame], activity_payloads: DataFrame, stream_payloads: DataFrame,
                    gear_payloads: DataFrame, ingested_at: Column | None = None,
                    streamed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Merge activity, lap, stream and gear documents into the four raw tables
    (lazy; nothing is written). ``streamed``: a small stored table with the activities
    of all stream documents, if there is one."""
    stamp = ingested_at if ingested_at is not None else load_time()
    parsed = P.parse_activity_documents(activity_payloads)
    docs = parsed.where(F.col("_reject_reason").isNull()).drop("_splits", "_reject_reason")
    laps = P.laps_from_documents(parsed)
    samples = P.stream_sample_rows(stream_payloads)
    gear = P.normalize_gear_payloads(gear_payloads)
    return {
        "run_activities": upsert_activities(raw["run_activities"], docs, stamp),
        "lap_splits": upsert_laps(raw["lap_splits"], laps),
        "sensor_samples": upsert_stream_samples(raw["sensor_samples"], samples, stamp, streamed),
        "gear_records": upsert_gear(raw["gear_records"], gear),
        "rejected_inputs": rejected_inputs(activity_payloads, stream_payloads, gear_payloads),
    }


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table to ``<out_dir>/<name>.parquet`` (independent tables as
    concurrent jobs); merged tables keep their field versions so later merges
    stay order-independent."""
    return run_together({name: (lambda df=df, name=name: _write(df, f"{out_dir}/{name}.parquet"))
                         for name, df in tables.items()})


def read_written(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def backfill_bronze(spark: SparkSession, raw: dict[str, DataFrame], activity_payloads: DataFrame,
                    stream_payloads: DataFrame, gear_payloads: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Load every landed document into the raw tables and write them under ``out_dir``.

    Returns the written tables (read back), with ``rejected_inputs``.
    """
    tables = apply_documents(raw, activity_payloads, stream_payloads, gear_payloads)
    return read_written(spark, write_tables(tables, out_dir))


def recent_documents(activity_payloads: DataFrame, n: int = 5) -> DataFrame:
    """``file_path, activity_id, gear_id`` of all documents of each athlete's n most recent activities."""
    docs = P.normalize_activity_payloads(activity_payloads)
    return docs.join(P.recent_activities(docs, n).select("activity_id"), "activity_id", "left_semi").select(
        "file_path", "activity_id", "gear_id")


def select_recent(chosen: DataFrame, activity_payloads: DataFrame, stream_payloads: DataFrame,
                  gear_payloads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landed documents a daily sync applies: the ``chosen`` ones, stream documents of
    their activities and documents of the gear they use."""
    gear_files = P.normalize_gear_payloads(gear_payloads).join(chosen, "gear_id", "left_semi").select("file_path")
    return (activity_payloads.join(chosen, "file_path", "left_semi"), stream_payloads.join(chosen, "activity_id", "left_semi"),
            gear_payloads.join(gear_files, "file_path", "left_semi"))


def sync_recent_activities(spark: SparkSession, raw: dict[str, DataFrame], activity_payloads: DataFrame,
                           stream_payloads: DataFrame, gear_payloads: DataFrame, out_dir: str,
                           n: int = 5) -> dict[str, DataFrame]:
    """Daily sync: apply only the n most recent activities per athlete, with their
    streams, laps and gear; write the raw tables under ``out_dir``, with every landed
    document that cannot be loaded."""
    chosen = spark.read.parquet(_write(recent_documents(activity_payloads, n), f"{out_dir}/recent_documents.parquet"))
    acts, streams, gear = select_recent(chosen, activity_payloads, stream_payloads, gear_payloads)
    tables = apply_documents(raw, acts, streams, gear, streamed=chosen)
    tables["rejected_inputs"] = rejected_inputs(activity_payloads, stream_payloads, gear_payloads)
    return read_written(spark, write_tables(tables, out_dir))


# ---- file loads --------------------------------------------------------------

def export_rows_for_load(export_files: DataFrame, gear_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed export rows converted for run_activities, and the rejected rows.

    Distance km -> m, the export date pattern -> UTC timestamp, gear name -> the id
    of the one gear row of the athlete whose name equals the trimmed Gear cell.
    """
    rows = FL.export_records(export_files)
    bad_key = F.col("activity_id").isNull() | (F.col("activity_id") == 0)
    bad_rows = rows.where(bad_key).select(
        F.lit("export_files").alias("table_name"),
        F.concat(F.col("file_path"), F.lit("#"), F.col("row_number").cast("string")).alias("file_path"),
        F.lit("missing_key").alias("reason"))
    rejects = bad_rows.unionByName(export_files.where(FL.csv_is_malformed("content")).select(
        F.lit("export_files").alias("table_name"), "file_path", F.lit("unparsable").alias("reason")))
    rows = rows.where(~bad_key)
    names = gear_records.select("athlete_id", F.col("name").alias("_gname"), "gear_id")
    unique_names = names.groupBy("athlete_id", "_gname").agg(
        F.count(F.lit(1)).alias("_n"), F.min("gear_id").alias("_gid")).where(F.col("_n") == 1)
    rows = rows.join(unique_names, (rows["athlete_id"] == unique_names["athlete_id"])
                     & (F.trim(rows["gear_name"]) == unique_names["_gname"]), "left").drop(unique_names["athlete_id"])
    header_fields = {
        "name": "Activity Name", "sport_type": "Activity Type", "start_date": "Activity Date",
        "distance": "Distance", "moving_time": "Moving Time", "elapsed_time": "Elapsed Time",
        "total_elevation_gain": "Elevation Gain", "average_speed": "Average Speed", "max_speed": "Max Speed",
        "average_heartrate": "Average Heart Rate", "max_heartrate": "Max Heart Rate",
        "average_cadence": "Average Cadence", "calories": "Calories", "gear_id": "Gear",
    }
    present = F.array_compact(F.array(
        *[F.when(F.array_contains("header", h), F.lit(f)) for f, h in header_fields.items()],
        F.lit("source")))
    start = F.try_to_timestamp(F.concat("activity_date", F.lit(" +0000")), F.lit(FL.EXPORT_DATE_PATTERN + " Z"))
    out = rows.select(
        "activity_id", "athlete_id", "name", "sport_type", start.alias("start_date"),
        (F.col("distance") * F.lit(1000.0)).alias("distance"), "moving_time", "elapsed_time",
        "total_elevation_gain", "average_speed", "max_speed", "average_heartrate", "max_heartrate",
        "average_cadence", "calories", F.col("_gid").alias("gear_id"),
        F.lit("bulk_export").alias("source"), present.alias("fields_present"),
        F.col("exported_at").alias("landed_at"), "file_path", "row_number",
    )
    return out, rejects


def load_export_csv(run_activities: DataFrame, gear_records: DataFrame, export_files: DataFrame,
                    ingested_at: Column | None = None) -> DataFrame:
    """Merge export rows into run_activities in (exported_at, file, row) order."""
    rows, _ = export_rows_for_load(export_files, gear_records)
    return merge_export_rows(run_activities, rows, ingested_at)


def merge_export_rows(run_activities: DataFrame, rows: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    fields = [f for f in S.ACTIVITY_FIELDS if f not in ("start_latlng", "map_polyline")]
    return merge_changes(
        run_activities, rows, ["activity_id"], fields,
        change_order(F.col("landed_at"), F.col("file_path"), F.col("row_number")),
        forced={"athlete_id": F.col("athlete_id")},
        stamp=("ingested_at", ingested_at if ingested_at is not None else load_time()))


def gpx_sample_rows(track_files: DataFrame) -> DataFrame:
    pts = FL.parse_gpx_tracks(track_files)
    return pts.select(
        "activity_id", "time_offset", "athlete_id",
        F.col("heartrate").cast("double").alias("heartrate"), F.col("cadence").cast("double").alias("cadence"),
        "latitude", "longitude", F.col("elevation").alias("altitude"),
        F.lit(None).cast("double").alias("velocity"), F.lit(None).cast("double").alias("distance"),
        F.lit("gpx").alias("source"), "file_path", F.col("point_index").alias("_index"),
    )


def device_sample_rows(device_records: DataFrame) -> DataFrame:
    """Samples of decoded records, those of :func:`stridelake.sources.fit.decode_fit_files` among them."""
    recs = FL.normalize_device_records(device_records)
    return recs.select(
        "activity_id", "time_offset", "athlete_id", "heartrate", "cadence", "latitude", "longitude",
        "altitude", F.col("speed").alias("velocity"), "distance", F.lit("fit").alias("source"),
        "file_path", F.col("record_index").alias("_index"),
    )


def overwrite_samples(sensor_samples: DataFrame, rows: DataFrame, ingested_at: Column | None = None,
                      concerned: DataFrame | None = None) -> DataFrame:
    """New keys are inserted; existing keys get every sample column overwritten.
    Files apply by path, those with a greater ``_turn`` later. Within a file the lowest
    index wins for a repeated offset. ``concerned``: a small stored table with the activities
    of all rows, if there is one."""
    if "_turn" not in rows.columns:
        rows = rows.withColumn("_turn", F.lit(0))
    fields = S.SAMPLE_FIELDS + ["source"]
    rows = rows.where(F.col("activity_id").isNotNull() & F.col("time_offset").isNotNull()).withColumn(
        "fields_present", F.array(*[F.lit(f) for f in fields]))
    merged = merge_changes(
        sensor_samples, rows, ["activity_id", "time_offset"], fields,
        change_order(F.timestamp_seconds("_turn"), F.col("file_path"), -F.col("_index")),
        forced={"athlete_id": F.col("athlete_id")},
        stamp=("ingested_at", ingested_at if ingested_at is not None else load_time()),
        respect_versions=False, concerned=concerned)
    return merged


def load_gpx_tracks(sensor_samples: DataFrame, track_files: DataFrame) -> DataFrame:
    return overwrite_samples(sensor_samples, gpx_sample_rows(track_files))


def load_device_records(sensor_samples: DataFrame, device_records: DataFrame) -> DataFrame:
    return overwrite_samples(sensor_samples, device_sample_rows(device_records))


def fit_rejects(messages: DataFrame) -> DataFrame:
    """Device files that could not be read, from :func:`stridelake.sources.fit.decode_fit_messages`."""
    return messages.where(F.col("reason").isNotNull()).select(F.lit("fit_files").alias("table_name"), "file_path", "reason")


# ---- table creation ------------------------------------------------------------

def init_bronze_tables(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Create the four raw tables under ``location`` when absent; existing tables
    and their data are left untouched. Returns one row per column as created."""
    prefix = f"`{database}`." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name, (schema, key) in S.RAW_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}`{name}` ({S.ddl(schema)}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        table = spark.table(f"{prefix}`{name}`")
        for i, f in enumerate(table.schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString(), f.name in key))
    return spark.createDataFrame(rows, "table_name string, column_position int, column_name string, "
                                       "data_type string, in_key boolean")


def public(df: DataFrame) -> DataFrame:
    """A stored table without its merge bookkeeping."""
    return without_versions(df)


__all__ = [
    "VERSIONS", "apply_documents", "backfill_bronze", "init_bronze_tables", "load_device_records",
    "load_export_csv", "load_gpx_tracks", "public", "rejected_inputs", "recent_documents", "select_recent",
    "sync_recent_activities", "upsert_activities", "upsert_gear", "upsert_laps", "upsert_stream_samples",
]
