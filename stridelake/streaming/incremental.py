"""Checkpointed file streams that keep the raw tables and training load current.

Landed documents are read with Structured Streaming's file source; each
micro-batch is merged into the current tables inside ``foreachBatch``. Because
the merge is field-wise with per-field versions (see ``plans.merge``), the final
tables do not depend on how documents fall into micro-batches, late documents
are still applied in landed order, and re-running a batch after a failure
changes nothing. No watermark is used: edits may arrive at any time.

State layout under ``state_dir`` (a shared folder, never machine-local):

    tables/batch=<id>-<uuid>/<table>/_bucket=<b>/   the buckets one batch rewrote
    commits/batch=<id>-<uuid>/                       the manifest: (table, bucket) -> folder
    rejects/batch=<id>-<uuid>/                       rejected documents of that batch

Tables are hash-bucketed by their key (activity id; athlete id for the load), and
a micro-batch reads and rewrites only the buckets its documents fall in, so its
cost follows the batch, not the table. A batch becomes visible only when its
manifest is written; folders of failed attempts are left in place and ignored.
Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stridelake.operators import marts, metrics
from stridelake.plans import ingest
from stridelake.sources import payloads as P
from stridelake.sources import schemas as S


BUCKETS = 64


def bucket_of(column: str, buckets: int) -> Column:
    """Hash bucket of a key column (stable across runs and engines' partitioning)."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


class Folder(NamedTuple):
    """Where a bucket's rows lie ('' if it has none), and how many buckets there were when they were written."""
    path: str
    buckets: int


class BucketedState:
    """Committed versions of keyed tables, each hash-bucketed by one column.

    The initial tables are laid out in buckets once. Then a micro-batch reads and
    rewrites only the buckets its changes fall in; every other bucket keeps the folder
    of the version that last wrote it.

    The number of buckets is kept with the state, and a larger one given at a restart
    splits them: every bucket becomes several, which share its folder until each is
    rewritten. Bucket lists are as long as that number, never as the data.
    """

    def __init__(self, spark: SparkSession, state_dir: str, base: dict[str, tuple[DataFrame, str]],
                 buckets: int | None = None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.base = base
        self.buckets = buckets or BUCKETS
        committed = self._committed()
        if committed:
            kept = max(r["buckets"] for r in committed)
            if buckets and buckets % kept:
                raise ValueError(f"the state has {kept} buckets, which cannot be split into {buckets}")
            self.buckets = buckets or kept
        else:
            folder, every = self.new_folder(-1), list(range(self.buckets))
            self.commit(-1, folder, {name: self.write(folder, name, df, every) for name, (df, _) in base.items()}, {})

    def _committed(self) -> list[Row]:
        """Folders of the latest complete batch."""
        try:
            commits = self.spark.read.parquet(f"{self.state_dir}/commits")
        except AnalysisException:
            return []
        last = commits.agg(F.max(F.struct("batch_id", "tag"))).first()[0]
        return commits.where((F.col("batch_id") == last["batch_id"]) & (F.col("tag") == last["tag"])).collect() if last else []

    def manifest(self) -> dict[str, dict[int, Folder]]:
        """table -> bucket -> folder, with split buckets in the folder they came from."""
        out: dict[str, dict[int, Folder]] = {name: {} for name in self.base}
        rows = self._committed()
        kept = max(r["buckets"] for r in rows)
        for r in rows:
            for bucket in range(r["bucket"], self.buckets, kept):
                out[r["table_name"]][bucket] = Folder(r["path"], r["written_buckets"])
        return out

    def table(self, name: str, buckets: list[int] | None = None,
              manifest: dict[str, dict[int, Folder]] | None = None) -> DataFrame:
        """The current rows of ``name`` (only the given buckets, if any)."""
        base, column = self.base[name]
        folders = (self.manifest() if manifest is None else manifest)[name]
        wanted = {b: folders[b] for b in (range(self.buckets) if buckets is None else buckets) if folders[b].path}
        own = [f.path for f in wanted.values() if f.buckets == self.buckets]
        shared = [b for b, f in wanted.items() if f.buckets != self.buckets]
        read = self.spark.read.option("mergeSchema", "true").parquet  # initial tables lack the merge's own columns
        parts = [read(*own)] if own else []
        if shared:
            rows = read(*sorted({wanted[b].path for b in shared}))
            parts.append(rows.where(bucket_of(column, self.buckets).isin(shared)))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else base.limit(0)

    def touched(self, changes: DataFrame, column: str) -> list[int]:
        """Buckets a set of changes falls in (at most ``buckets`` small ints)."""
        rows = changes.select(bucket_of(column, self.buckets).alias("b")).distinct().collect()
        return sorted(r["b"] for r in rows if r["b"] is not None)

    def new_folder(self, batch_id: int) -> str:
        return f"{self.state_dir}/tables/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"

    def write(self, folder: str, name: str, df: DataFrame, buckets: list[int]) -> dict[int, Folder]:
        """Write the rows of the given buckets, one folder per bucket."""
        path, column = f"{folder}/{name}", self.base[name][1]
        rows = df.withColumn("_bucket", bucket_of(column, self.buckets)).hint("rebalance", "_bucket")
        rows.write.partitionBy("_bucket").mode("errorifexists").parquet(path)
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(path)
        listed = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
        filled = {status.getPath().getName() for status in listed}
        return {b: Folder(f"{path}/_bucket={b}" if f"_bucket={b}" in filled else "", self.buckets) for b in buckets}

    def commit(self, batch_id: int, folder: str, written: dict[str, dict[int, Folder]],
               previous: dict[str, dict[int, Folder]], rejects: DataFrame | None = None) -> None:
        """Make a batch visible: one manifest row per table and bucket."""
        tag = folder.rsplit("/", 1)[-1]
        if rejects is not None:
            rejects.write.mode("errorifexists").parquet(f"{self.state_dir}/rejects/{tag}")
        rows = [(int(batch_id), tag, self.buckets, name, bucket, *where) for name in self.base
                for bucket, where in {**previous.get(name, {}), **written.get(name, {})}.items()]
        marker = self.spark.createDataFrame(rows, "batch_id bigint, tag string, buckets int, table_name string, bucket int, path string, "
                                                  "written_buckets int")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.state_dir}/commits/{tag}")

    def current(self) -> dict[str, DataFrame]:
        man = self.manifest()
        return {name: self.table(name, manifest=man) for name in self.base}


def landing_stream(spark: SparkSession, landing_dir: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landed anywhere under ``landing_dir`` (matching ``file_glob``),
    read with a declared schema; each file is picked up exactly once."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
         available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def incremental_activity_stream(spark: SparkSession, landing_dir: str, run_activities: DataFrame,
                                lap_splits: DataFrame, state_dir: str, checkpoint_dir: str,
                                file_glob: str | None = None, max_files_per_trigger: int | None = None,
                                available_now: bool = True, buckets: int | None = None) -> BucketedState:
    """Merge streamed activity documents (and their splits) into run_activities
    and lap_splits. Returns the state; ``state.current()`` gives the tables."""
    state = BucketedState(spark, state_dir, {"run_activities": (run_activities, "activity_id"),
                                             "lap_splits": (lap_splits, "activity_id")}, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        man = state.manifest()
        parsed = P.parse_activity_documents(batch)
        docs = parsed.where(F.col("_reject_reason").isNull()).drop("_splits", "_reject_reason")
        touched = state.touched(docs, "activity_id")
        folder = state.new_folder(batch_id)
        written = {}
        if touched:
            acts = ingest.upsert_activities(state.table("run_activities", touched, man), docs)
            laps = ingest.upsert_laps(state.table("lap_splits", touched, man), P.laps_from_documents(parsed))
            written["run_activities"] = state.write(folder, "run_activities", acts, touched)
            written["lap_splits"] = state.write(folder, "lap_splits", laps, touched)
        state.commit(batch_id, folder, written, man, ingest.rejected_inputs(activity_payloads=batch))

    stream = landing_stream(spark, landing_dir, S.ACTIVITY_PAYLOADS, file_glob, max_files_per_trigger)
    _run(stream, handle, checkpoint_dir, available_now)
    return state


def incremental_stream_samples(spark: SparkSession, landing_dir: str, sensor_samples: DataFrame,
                               state_dir: str, checkpoint_dir: str, file_glob: str | None = None,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True, buckets: int | None = None) -> BucketedState:
    """Merge streamed sensor-stream documents into sensor_samples, rewriting only
    the activity buckets each micro-batch touches."""
    state = BucketedState(spark, state_dir, {"sensor_samples": (sensor_samples, "activity_id")}, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        man = state.manifest()
        accepted = P.parse_stream_documents(batch).where(F.col("_reject_reason").isNull())
        touched = state.touched(accepted, "activity_id")
        folder = state.new_folder(batch_id)
        written = {}
        if touched:
            merged = ingest.upsert_stream_samples(state.table("sensor_samples", touched, man),
                                                  P.stream_sample_rows(batch))
            written["sensor_samples"] = state.write(folder, "sensor_samples", merged, touched)
        state.commit(batch_id, folder, written, man, ingest.rejected_inputs(stream_payloads=batch))

    stream = landing_stream(spark, landing_dir, S.STREAM_PAYLOADS, file_glob, max_files_per_trigger)
    _run(stream, handle, checkpoint_dir, available_now)
    return state


def incremental_training_load(spark: SparkSession, landing_dir: str, run_activities: DataFrame,
                              state_dir: str, checkpoint_dir: str,
                              as_of=marts.DEFAULT_AS_OF, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True, buckets: int | None = None) -> BucketedState:
    """Keep run_activities and the training load current.

    Each micro-batch merges its documents into the activity buckets they touch,
    then rebuilds the load of the athletes whose activities changed (from all of
    their activities) and rewrites only those athletes' load buckets.
    """
    initial_load = metrics.training_load(ingest.public(run_activities), as_of)
    state = BucketedState(spark, state_dir, {"run_activities": (run_activities, "activity_id"),
                                             "training_load": (initial_load, "athlete_id")}, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        man = state.manifest()
        docs = P.normalize_activity_payloads(batch)
        touched = state.touched(docs, "activity_id")
        folder = state.new_folder(batch_id)
        written = {}
        if touched:
            before = state.table("run_activities", touched, man)
            merged = ingest.upsert_activities(before, docs)
            written["run_activities"] = state.write(folder, "run_activities", merged, touched)
            changed_ids = docs.select("activity_id").distinct()
            athletes = (docs.select("athlete_id")
                        .unionByName(before.join(changed_ids, "activity_id", "left_semi").select("athlete_id"))
                        .where(F.col("athlete_id").isNotNull()).distinct())
            # Written first and read back: the load below reads a cut lineage.
            after_man = {**man, "run_activities": {**man["run_activities"], **written["run_activities"]}}
            acts = ingest.public(state.table("run_activities", manifest=after_man))
            fresh = metrics.training_load(acts.join(athletes, "athlete_id", "left_semi"), as_of)
            load_buckets = state.touched(athletes, "athlete_id")
            kept = state.table("training_load", load_buckets, man).join(athletes, "athlete_id", "left_anti")
            written["training_load"] = state.write(folder, "training_load", kept.unionByName(fresh), load_buckets)
        state.commit(batch_id, folder, written, man, ingest.rejected_inputs(activity_payloads=batch))

    stream = landing_stream(spark, landing_dir, S.ACTIVITY_PAYLOADS, file_glob, max_files_per_trigger)
    _run(stream, handle, checkpoint_dir, available_now)
    return state
