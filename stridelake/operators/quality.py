"""Data-quality rule suites compiled to Spark aggregates.

A suite is a list of ``{"expectation_type": ..., "kwargs": {...}}`` rules, the
same shape as an expectations JSON file. Each suite compiles to a single
aggregation over its table (one scan), except uniqueness, which needs a group by
the checked column. A rule that cannot be evaluated (missing column or table)
reports ``failing_rows`` null and fails.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.columns import literal_rows

NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"

RULE_NAMES = {NOT_NULL: "not_null", UNIQUE: "unique", BETWEEN: "between"}

# The bronze suite checks run_activities; the silver suite checks stg_activities.
BRONZE_SUITE = [
    {"expectation_type": NOT_NULL, "kwargs": {"column": "activity_id"}},
    {"expectation_type": UNIQUE, "kwargs": {"column": "activity_id"}},
    {"expectation_type": NOT_NULL, "kwargs": {"column": "start_date"}},
    {"expectation_type": NOT_NULL, "kwargs": {"column": "sport_type"}},
]
SILVER_SUITE = [
    {"expectation_type": NOT_NULL, "kwargs": {"column": "activity_id"}},
    {"expectation_type": BETWEEN, "kwargs": {"column": "distance_km", "min_value": 0}},
    {"expectation_type": BETWEEN, "kwargs": {"column": "avg_pace_min_per_km", "min_value": 2.0, "max_value": 30.0}},
]

REPORT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failing_rows", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def load_suite(path: str) -> list[dict]:
    """Read a suite from an expectations JSON file (``{"expectations": [...]}``)."""
    with open(path, encoding="utf-8") as fh:
        doc = json.load(fh)
    return list(doc.get("expectations", doc))


def _failing_expr(df: DataFrame, rule: dict) -> F.Column | None:
    kind = rule["expectation_type"]
    column = rule["kwargs"]["column"]
    if column not in df.columns:
        return None
    c = F.col(column)
    if kind == NOT_NULL:
        return F.count_if(c.isNull())
    if kind == BETWEEN:
        lo, hi = rule["kwargs"].get("min_value"), rule["kwargs"].get("max_value")
        out = F.lit(False)
        if lo is not None:
            out = out | (c < F.lit(lo))
        if hi is not None:
            out = out | (c > F.lit(hi))
        valid = c.isNotNull()
        if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
            valid = valid & ~F.isnan(c)
        return F.count_if(valid & out)
    return None


def _unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-null value occurs at least twice (every copy counts)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.where(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n"))


def run_suite(spark: SparkSession, df: DataFrame | None, suite_name: str, rules: list[dict]) -> DataFrame:
    """One report row per rule of the suite, in rule order."""
    meta = []
    aggs = []
    parts = []
    for i, rule in enumerate(rules):
        kind = rule["expectation_type"]
        column = rule["kwargs"]["column"]
        name = RULE_NAMES.get(kind, kind)
        meta.append((suite_name, name, column, i))
        if df is None or column not in df.columns:
            parts.append(literal_rows(spark, [(i, None)], "i int, n bigint"))
        elif kind == UNIQUE:
            parts.append(_unique_failures(df, column).select(F.lit(i).alias("i"), "n"))
        else:
            expr = _failing_expr(df, rule)
            if expr is None:
                parts.append(literal_rows(spark, [(i, None)], "i int, n bigint"))
            else:
                aggs.append((i, expr))
    if aggs:
        wide = df.agg(*[e.cast("bigint").alias(f"r{i}") for i, e in aggs])
        stacked = wide.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("i"), F.col(f"r{i}").alias("n")) for i, _ in aggs])))
        parts.append(stacked)
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    labels = literal_rows(spark, meta, "suite string, rule string, column_name string, i int")
    out = labels.join(F.broadcast(counts), "i", "left").orderBy("i")
    return out.select("suite", "rule", "column_name", F.col("n").alias("failing_rows"),
                      F.coalesce(F.col("n") == 0, F.lit(False)).alias("passed"))


def check_not_null(spark: SparkSession, raw: DataFrame, stg: DataFrame) -> DataFrame:
    bronze = [r for r in BRONZE_SUITE if r["expectation_type"] == NOT_NULL]
    silver = [r for r in SILVER_SUITE if r["expectation_type"] == NOT_NULL]
    return run_suite(spark, raw, "bronze", bronze).unionByName(run_suite(spark, stg, "silver", silver))


def check_unique(spark: SparkSession, raw: DataFrame) -> DataFrame:
    return run_suite(spark, raw, "bronze", [r for r in BRONZE_SUITE if r["expectation_type"] == UNIQUE])


def check_between(spark: SparkSession, stg: DataFrame, rules: list[dict] | None = None) -> DataFrame:
    rules = rules if rules is not None else [r for r in SILVER_SUITE if r["expectation_type"] == BETWEEN]
    return run_suite(spark, stg, "silver", rules)


def quality_report(spark: SparkSession, raw: DataFrame | None, stg: DataFrame | None,
                   bronze_rules: list[dict] | None = None, silver_rules: list[dict] | None = None) -> DataFrame:
    """Both suites, always both, one row per rule."""
    bronze = run_suite(spark, raw, "bronze", bronze_rules or BRONZE_SUITE)
    silver = run_suite(spark, stg, "silver", silver_rules or SILVER_SUITE)
    return bronze.unionByName(silver)


def report_passed(report: DataFrame) -> bool:
    """True only when every rule passed (an action: one small aggregate)."""
    row = report.agg(F.bool_and(F.coalesce(F.col("passed"), F.lit(False))).alias("ok")).first()
    return bool(row["ok"]) if row is not None and row["ok"] is not None else False


def negative_distance_rows(fct: DataFrame) -> DataFrame:
    """Fact rows with negative distance; none means the check passes."""
    return fct.where(F.col("distance_km") < 0).select("activity_id", "athlete_id", "distance_km")


class QualityCheckFailed(RuntimeError):
    """Raised by jobs when a rule suite does not pass."""


def refetch_list(run_activities: DataFrame, samples: Sequence[DataFrame], lap_splits: DataFrame, gear_records: DataFrame) -> DataFrame:
    """Activities whose own row, samples, laps or gear never arrived.

    Every table is read once, for the ids it holds; all of them together are one
    aggregate by activity_id. Only gear ids are looked up in another table.
    """
    part = lambda table, name: table.select("activity_id", F.col("athlete_id").alias(f"{name}_athlete"), F.lit(True).alias(name))
    known = gear_records.select("gear_id").distinct().withColumn("gear_known", F.lit(True))
    own = run_activities.join(known, "gear_id", "left").select(
        "activity_id", F.col("athlete_id").alias("row_athlete"), F.lit(True).alias("row"),
        F.when(F.col("gear_known").isNull() & (F.col("gear_id") != ""), F.col("gear_id")).alias("gear_id"))
    parts = [own, *(part(s, "samples") for s in samples), part(lap_splits, "laps")]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.col("activity_id").isNotNull())
    names = ("row", "samples", "laps")
    found = every.groupBy("activity_id").agg(*(F.max(n).alias(n) for n in names), *(F.min(f"{n}_athlete").alias(f"{n}_athlete") for n in names),
                                             F.max("gear_id").alias("gear_id"))
    lacks = {"lacks_activity": F.col("row").isNull(), "lacks_samples": F.col("samples").isNull(), "lacks_laps": F.col("laps").isNull(),
             "lacks_gear": F.col("gear_id").isNotNull()}
    return found.where(reduce(lambda a, b: a | b, lacks.values())).select(
        "activity_id", F.coalesce("row_athlete", F.least("samples_athlete", "laps_athlete")).alias("athlete_id"),
        *(c.alias(n) for n, c in lacks.items()), "gear_id")
