"""Warehouse build and scheduled jobs."""

from __future__ import annotations

from helpers import assert_rows_match, spark_rows
from stridelake import cli
from stridelake.plans import ingest, warehouse
from stridelake.plans import queries as Q
from stridelake.session import new_run_folder
from stridelake.sources.tables import read_raw, read_table


def test_build_writes_all_relations_with_their_counts(spark, tiny_dir):
    version, manifest = warehouse.build_warehouse(spark, read_raw(spark, tiny_dir),
                                                  new_run_folder(spark, "test_build"))
    counts = {r.relation: r.row_count for r in manifest.collect()}
    assert set(counts) == set(warehouse.RELATIONS)
    for name in ("training_load", "fct_activities", "stg_heartrate_zones"):
        assert counts[name] == getattr(Q, name)(spark, tiny_dir).count()
        assert warehouse.read_relation(spark, version, name).count() == counts[name]


def test_backfill_is_repeat_safe(spark, tiny_dir):
    raw = read_raw(spark, tiny_dir)
    landing = [read_table(spark, tiny_dir, n) for n in ("activity_payloads", "stream_payloads", "gear_payloads")]
    once = ingest.backfill_bronze(spark, raw, *landing, new_run_folder(spark, "test_backfill"))
    again_raw = {n: once[n] for n in ("run_activities", "sensor_samples", "lap_splits", "gear_records")}
    twice = ingest.backfill_bronze(spark, again_raw, *landing, new_run_folder(spark, "test_backfill"))
    keys = {"run_activities": ["activity_id"], "sensor_samples": ["activity_id", "time_offset"],
            "lap_splits": ["activity_id", "lap_index"], "gear_records": ["gear_id"]}
    for name, key in keys.items():
        a, b = ingest.public(once[name]), ingest.public(twice[name])
        if "ingested_at" in a.columns:
            a, b = a.drop("ingested_at"), b.drop("ingested_at")
        assert_rows_match(spark_rows(b), spark_rows(a), key)


def test_nightly_job_reports_and_fails_on_a_broken_rule(spark, tiny_dir):
    report = Q.nightly_sync_and_build(spark, tiny_dir)
    rows = {(r.suite, r.rule, r.column_name): r for r in report.collect()}
    assert len(rows) == 7
    failing = [k for k, r in rows.items() if not r.passed]
    assert cli.main(["nightly", "--tables", tiny_dir]) == (1 if failing else 0)
