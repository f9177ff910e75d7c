"""stridelake: running and training analytics for many athletes on Apache Spark.

Every public function takes DataFrames (or a SparkSession and paths) and returns a
lazy DataFrame, so callers compose them into one Catalyst plan and decide when to
act. Subpackages:

- ``functions``  column expressions (units, pace, calendar parts, labels)
- ``sources``    table readers, landed JSON documents, CSV exports, GPX and device files
- ``operators``  cleaned views, marts, metrics, dashboard analytics and quality rules
- ``plans``      multi-step jobs: merges into the raw tables, backfill, sync, warehouse build
- ``streaming``  checkpointed file streams that keep the raw tables and load current
"""

__version__ = "0.1.0"
