"""Tables that are replaced as a set, and read by name from their current version."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.columns import literal_rows
from stridelake.session import shared_root


class VersionedTables:
    """The tables under ``root``, each published version in folders of its own.

    A job writes its tables to a new folder and then publishes them with one small
    file, which names the folder of every table. The newest such file counts, so
    readers see all tables of a version or none, and a job that fails leaves the
    current version as it is. One job publishes at a time. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new_folder(self) -> str:
        return f"{self.root}/tables/{uuid.uuid4().hex}"

    def _published(self) -> tuple[int, dict[str, str]]:
        """Number and folders of the current version; 0 and none before the first."""
        try:
            versions = self.spark.read.parquet(f"{self.root}/versions")
        except AnalysisException:
            return 0, {}
        last = versions.agg(F.max("version")).first()[0]
        return last, {r["name"]: r["path"] for r in versions.where(F.col("version") == last).collect()}

    def publish(self, paths: dict[str, str]) -> None:
        """Make the Parquet folders ``paths`` current; tables that it doesn't name stay as they are."""
        last, before = self._published()
        rows = [(last + 1, name, path) for name, path in {**before, **paths}.items()]
        literal_rows(self.spark, rows, "version bigint, name string, path string").coalesce(1).write.mode("append").parquet(
            f"{self.root}/versions")

    def current(self) -> dict[str, DataFrame]:
        """Every table of the current version by name."""
        return {name: self.spark.read.parquet(path) for name, path in self._published()[1].items()}


def versions_of(spark: SparkSession, base_dir: str) -> VersionedTables:
    """The versions that jobs make of the tables under ``base_dir``, in the shared folder."""
    name = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return VersionedTables(spark, f"{shared_root(spark)}/stridelake/versions/{name}")
