"""Import of exported archives: an activity list and recordings of two kinds, loaded together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import marts
from stridelake.plans import ingest, warehouse
from stridelake.plans.versions import VersionedTables
from stridelake.sources import fit
from stridelake.sources.files import activity_id_from_path


def import_archives(spark: SparkSession, raw: dict[str, DataFrame], export_files: DataFrame, track_files: DataFrame,
                    fit_files: DataFrame, out_root: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    """Load activity lists, then tracks, then device files; rebuild the warehouse and tell what became of each activity.

    Returns ``activity_id, athlete_id, in_export, samples, in_warehouse`` for every activity that an
    accepted row or file names. The raw tables and the warehouse become current under
    ``out_root`` together, with all rows and files that were refused; those stop nothing else.
    Device files are decoded once. Where a track and a device file hold the same second, the
    device file counts, so samples are merged once for both.
    """
    tables = VersionedTables(spark, out_root)
    folder = tables.new_folder()
    named = [t.select(activity_id_from_path(F.col("file_path"), kind).alias("activity_id")) for t, kind in ((track_files, "gpx"), (fit_files, "fit"))]
    ingest.write_tables({"fit_messages": fit.decode_fit_messages(fit_files), "recorded_activities": named[0].unionByName(named[1])}, folder)
    messages, named = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("fit_messages", "recorded_activities"))

    listed, refused = ingest.export_rows_for_load(export_files, raw["gear_records"])
    device = ingest.device_sample_rows(fit.with_values(messages)).withColumn("_turn", F.lit(1))
    recorded = ingest.gpx_sample_rows(track_files).withColumn("_turn", F.lit(0)).unionByName(device)
    paths = ingest.write_tables({
        "run_activities": ingest.merge_export_rows(raw["run_activities"], listed),
        "sensor_samples": ingest.overwrite_samples(raw["sensor_samples"], recorded, concerned=named),
        "rejected_inputs": refused.unionByName(ingest.rejected_inputs(track_files=track_files)).unionByName(ingest.fit_rejects(messages)),
        "archive_activities": listed.select("activity_id", "athlete_id", F.lit(True).alias("in_export"), F.lit(None).cast("int").alias("time_offset"))
        .unionByName(recorded.select("activity_id", "athlete_id", F.lit(False).alias("in_export"), "time_offset")).where(
            F.col("activity_id").isNotNull()).distinct(),
    }, f"{folder}/raw")
    loaded = {**raw, **ingest.read_written(spark, paths)}
    version, _ = warehouse.build_warehouse(spark, loaded, f"{folder}/warehouse", as_of)
    tables.publish({**paths, **warehouse.relation_paths(version)})

    found = loaded["archive_activities"].groupBy("activity_id").agg(
        F.min("athlete_id").alias("file_athlete"), F.bool_or("in_export").alias("in_export"), F.count_distinct("time_offset").alias("samples"))
    owners = loaded["run_activities"].select("activity_id", "athlete_id")
    built = warehouse.read_relation(spark, version, "fct_activities").select("activity_id", F.lit(True).alias("in_warehouse"))
    return found.join(owners, "activity_id", "left").join(built, "activity_id", "left").select(
        "activity_id", F.coalesce("athlete_id", "file_athlete").alias("athlete_id"), "in_export", "samples",
        F.coalesce("in_warehouse", F.lit(False)).alias("in_warehouse"))
