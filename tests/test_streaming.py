"""Incremental streams end where a one-shot load ends, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_match, spark_rows
from stridelake.operators import metrics
from stridelake.plans import ingest
from stridelake.plans.merge import VERSIONS
from stridelake.sources.tables import read_table
from stridelake.streaming import incremental


def _land(df, folder: str, parts: int, start: int = 0) -> None:
    """Write ``parts`` files of the landed rows into ``folder`` (one file each)."""
    chunks = df.withColumn("_part", F.abs(F.hash("file_path")) % parts)
    for i in range(parts):
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{start + i:03d}"))


def _public_rows(df):
    return spark_rows(ingest.public(df).drop("ingested_at"))


def test_activity_stream_restarts_and_matches_backfill(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-acts-")
    payloads = read_table(spark, sf_dir, "activity_payloads")
    acts, laps = read_table(spark, sf_dir, "run_activities"), read_table(spark, sf_dir, "lap_splits")
    landing = os.path.join(work, "landing")
    first = payloads.where(F.col("landed_at") >= F.lit("2026-06-01").cast("timestamp"))
    later = payloads.where(F.col("landed_at") < F.lit("2026-06-01").cast("timestamp"))
    _land(first, landing + "/a", 3)
    state_dir, checkpoint = os.path.join(work, "state"), os.path.join(work, "checkpoint")
    incremental.incremental_activity_stream(spark, landing, acts, laps, state_dir, checkpoint,
                                            max_files_per_trigger=1, file_glob="*.parquet")
    # Older documents arrive after the newer ones; the stream resumes from its checkpoint, with more buckets.
    _land(later, landing + "/b", 2, start=10)
    state = incremental.incremental_activity_stream(spark, landing, acts, laps, state_dir, checkpoint,
                                                    max_files_per_trigger=1, file_glob="*.parquet", buckets=256)
    streamed = state.current()
    docs = payloads
    expected = ingest.apply_documents(
        {"run_activities": acts, "lap_splits": laps, "sensor_samples": read_table(spark, sf_dir, "sensor_samples"),
         "gear_records": read_table(spark, sf_dir, "gear_records")},
        docs, read_table(spark, sf_dir, "stream_payloads").limit(0), read_table(spark, sf_dir, "gear_payloads").limit(0))
    assert_rows_match(_public_rows(streamed["run_activities"]), _public_rows(expected["run_activities"]),
                      ["activity_id"])
    assert_rows_match(_public_rows(streamed["lap_splits"]), _public_rows(expected["lap_splits"]),
                      ["activity_id", "lap_index"])
    commits = spark.read.parquet(os.path.join(state_dir, "commits")).count()
    assert commits >= 2
    assert VERSIONS in streamed["run_activities"].columns


def test_buckets_split_and_keep_their_rows(spark, tmp_path):
    numbers = spark.range(500).withColumn("value", F.lit(0))
    open_state = lambda buckets=None: incremental.BucketedState(spark, str(tmp_path), {"numbers": (numbers, "id")}, buckets)
    state = open_state(4)
    for buckets in (None, 16):
        state = open_state(buckets)
        man, folder = state.manifest(), state.new_folder(1 if buckets else 0)
        changed = state.table("numbers", [1, 3], man).withColumn("value", F.col("value") + 1)
        state.commit(1 if buckets else 0, folder, {"numbers": state.write(folder, "numbers", changed, [1, 3])}, man)
    assert open_state().buckets == 16
    found = dict(map(tuple, state.current()["numbers"].collect()))
    bucket = dict(map(tuple, numbers.select("id", incremental.bucket_of("id", 16)).collect()))
    assert found == {i: (b % 4 in (1, 3)) + (b in (1, 3)) for i, b in bucket.items()}
    with pytest.raises(ValueError, match="16 buckets"):
        open_state(24)


def test_training_load_stream_refreshes_touched_athletes(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-load-")
    payloads = read_table(spark, sf_dir, "activity_payloads")
    acts = read_table(spark, sf_dir, "run_activities")
    landing = os.path.join(work, "landing")
    _land(payloads, landing, 3)
    state = incremental.incremental_training_load(spark, landing, acts, os.path.join(work, "state"),
                                                  os.path.join(work, "checkpoint"), max_files_per_trigger=1,
                                                  file_glob="*.parquet")
    final = state.current()
    expected = metrics.training_load(ingest.public(final["run_activities"]))
    assert_rows_match(spark_rows(final["training_load"]), spark_rows(expected), ["athlete_id", "date_day"])


def test_sample_stream_matches_one_shot_merge(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-samples-")
    payloads = read_table(spark, sf_dir, "stream_payloads")
    stored = read_table(spark, sf_dir, "sensor_samples")
    landing = os.path.join(work, "landing")
    _land(payloads, landing, 4)
    state = incremental.incremental_stream_samples(spark, landing, stored, os.path.join(work, "state"),
                                                   os.path.join(work, "checkpoint"), max_files_per_trigger=2,
                                                   file_glob="*.parquet")
    from stridelake.sources import payloads as P

    expected = ingest.upsert_stream_samples(stored, P.stream_sample_rows(payloads))
    assert_rows_match(_public_rows(state.current()["sensor_samples"]), _public_rows(expected),
                      ["activity_id", "time_offset"])
