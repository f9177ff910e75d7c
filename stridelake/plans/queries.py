"""Named queries over a folder of stored tables.

Each function takes ``(spark, base_dir)`` plus the query's parameters with their
defaults, reads the tables it needs from ``base_dir`` and returns a lazy
DataFrame. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import dashboard as D
from stridelake.operators import gear as G
from stridelake.operators import laps as L
from stridelake.operators import load as LD
from stridelake.operators import maps, marts, metrics, quality, recordings, staging
from stridelake.plans import archives, ingest, warehouse
from stridelake.plans.versions import VersionedTables, versions_of
from stridelake.sources import sql_tables
from stridelake.streaming import incremental
from stridelake.session import new_run_folder
from stridelake.sources import files, payloads
from stridelake.sources.tables import read_raw, read_table, table_path


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---- cleaned views ---------------------------------------------------------

def stg_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stg_activities(_t(spark, base_dir, "run_activities"))


def classify_workouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.classify_workouts(_t(spark, base_dir, "run_activities"))


def stg_gps_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stg_gps_points(_t(spark, base_dir, "sensor_samples"))


def stg_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stg_splits(_t(spark, base_dir, "lap_splits"))


def sample_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.sample_durations(_t(spark, base_dir, "sensor_samples"))


def stg_heartrate_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stg_heartrate_zones(_t(spark, base_dir, "sensor_samples"))


def hr_zone_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default bands; they classify the sample table's heart rates."""
    return staging.hr_zone_bands(spark)


# ---- marts -----------------------------------------------------------------

def dim_date(spark: SparkSession, base_dir: str, start=marts.CALENDAR_START,
             end=marts.CALENDAR_END) -> DataFrame:
    return marts.dim_date(spark, start, end)


def dim_gear(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.dim_gear(_t(spark, base_dir, "gear_records"), _t(spark, base_dir, "run_activities"))


def fct_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.fct_activities(_t(spark, base_dir, "run_activities"),
                                _t(spark, base_dir, "gear_records"))


def fct_daily_training_log(spark: SparkSession, base_dir: str,
                           as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return marts.fct_daily_training_log(_t(spark, base_dir, "run_activities"), as_of)


def fct_weekly_summary(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF,
                       week_key: str = "calendar") -> DataFrame:
    return marts.fct_weekly_summary(_t(spark, base_dir, "run_activities"), as_of, week_key)


def fct_monthly_volume(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return marts.fct_monthly_volume(_t(spark, base_dir, "run_activities"), as_of)


# ---- metrics ---------------------------------------------------------------

def training_load(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return metrics.training_load(_t(spark, base_dir, "run_activities"), as_of)


def pace_trend(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return metrics.pace_trend(_t(spark, base_dir, "run_activities"), as_of)


def expected_heartrate(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.expected_heartrate(stg_activities(spark, base_dir))


def hr_zone_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.hr_zone_distribution(_t(spark, base_dir, "run_activities"), _t(spark, base_dir, "sensor_samples"))


def _fct(spark: SparkSession, base_dir: str) -> DataFrame:
    return fct_activities(spark, base_dir)


def _load(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return training_load(spark, base_dir, as_of)


# ---- filters and overview --------------------------------------------------

_R30 = D.PRESET_30_DAYS
_R90 = D.PRESET_3_MONTHS
_R7 = D.PRESET_7_DAYS


def preset_date_range(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return D.preset_date_range(spark, as_of)


def filter_activities(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                      sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.filter_activities(_fct(spark, base_dir), start, end, sports, workouts)


def period_kpis(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.period_kpis(_fct(spark, base_dir), start, end, sports, workouts)


def period_comparison(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                      sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.period_comparison(_fct(spark, base_dir), start, end, sports, workouts)


def kpi_card_texts(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                   sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.kpi_card_texts(period_comparison(spark, base_dir, start, end, sports, workouts))


def lifetime_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.lifetime_stats(_fct(spark, base_dir))


def latest_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.latest_activity(_fct(spark, base_dir))


def latest_tsb(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return D.latest_tsb(_load(spark, base_dir, as_of))


def home_summary(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return D.home_summary(_fct(spark, base_dir), _load(spark, base_dir, as_of))


def daily_activity_summary(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                           sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.daily_activity_summary(_fct(spark, base_dir), start, end, sports, workouts)


def activity_heatmap(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                     sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.activity_heatmap(_fct(spark, base_dir), start, end, sports, workouts)


def calendar_grid(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                  sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.calendar_grid(D.activity_heatmap(_fct(spark, base_dir), start, end, sports, workouts))


def workout_mix(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.workout_mix(_fct(spark, base_dir), start, end, sports, workouts)


def workout_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.workout_types(_fct(spark, base_dir))


def distance_trend_daily(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                         as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return D.distance_trend_daily(fct_daily_training_log(spark, base_dir, as_of), start, end)


def distance_trend_weekly(spark: SparkSession, base_dir: str, start=_R90[0], end=_R90[1],
                          as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return D.distance_trend_weekly(fct_weekly_summary(spark, base_dir, as_of), start, end)


def pace_vs_heartrate(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                      sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.pace_vs_heartrate(_fct(spark, base_dir), start, end, sports, workouts)


def weekly_pace_range(spark: SparkSession, base_dir: str, start=_R90[0], end=_R90[1],
                      as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return D.weekly_pace_range(pace_trend(spark, base_dir, as_of), start, end)


def daily_pace_lookup(spark: SparkSession, base_dir: str, start=_R7[0], end=_R7[1],
                      as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return D.daily_pace_lookup(pace_trend(spark, base_dir, as_of), start, end)


def zone_totals(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1]) -> DataFrame:
    return D.zone_totals(hr_zone_distribution(spark, base_dir), start, end)


def zone_time_by_workout(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                         sports=D.DEFAULT_SPORTS) -> DataFrame:
    """Heart-rate zone minutes per athlete and workout type over a range."""
    return D.zone_time_by_workout(stg_heartrate_zones(spark, base_dir), _fct(spark, base_dir), start, end, sports)


def cadence_by_workout(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                       sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return D.cadence_by_workout(_fct(spark, base_dir), start, end, sports, workouts)


# ---- training load page ----------------------------------------------------

def training_load_range(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1]) -> DataFrame:
    return LD.training_load_range(_load(spark, base_dir), start, end)


def ramp_rate(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1]) -> DataFrame:
    return LD.ramp_rate(_load(spark, base_dir), start, end)


def form_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.form_status(_load(spark, base_dir))


def ramp_status(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1]) -> DataFrame:
    return LD.ramp_status(_load(spark, base_dir), start, end)


def ramp_risk_periods(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                      threshold: float = LD.RAMP_RISK_THRESHOLD) -> DataFrame:
    return LD.ramp_risk_periods(_load(spark, base_dir), start, end, threshold)


def form_snapshot(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1]) -> DataFrame:
    return LD.form_snapshot(_load(spark, base_dir), start, end)


def ramp_weekly_samples(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1]) -> DataFrame:
    return LD.ramp_weekly_samples(_load(spark, base_dir), start, end)


def load_extremes(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1]) -> DataFrame:
    return LD.load_extremes(_load(spark, base_dir), start, end)


# ---- gear ------------------------------------------------------------------

def gear_wear(spark: SparkSession, base_dir: str, max_life_km: float = G.MAX_LIFE_KM) -> DataFrame:
    return G.gear_wear(dim_gear(spark, base_dir), max_life_km)


def gear_weekly_usage(spark: SparkSession, base_dir: str, start=_R90[0], end=_R90[1]) -> DataFrame:
    return G.gear_weekly_usage(_fct(spark, base_dir), start, end)


def weekly_gear_mileage_by_sport(spark: SparkSession, base_dir: str, start=_R90[0], end=_R90[1]) -> DataFrame:
    """Weekly km per gear name and sport type over a range."""
    return G.weekly_gear_mileage_by_sport(_fct(spark, base_dir), start, end)


def gear_week_grid(spark: SparkSession, base_dir: str, start=_R90[0], end=_R90[1]) -> DataFrame:
    return G.gear_week_grid(G.gear_weekly_usage(_fct(spark, base_dir), start, end))


def gear_rotation(spark: SparkSession, base_dir: str, start=_R90[0], end=_R90[1]) -> DataFrame:
    grid = G.gear_week_grid(G.gear_weekly_usage(_fct(spark, base_dir), start, end))
    return G.gear_rotation(grid, gear_wear(spark, base_dir))


# ---- explorer --------------------------------------------------------------

def activity_list(spark: SparkSession, base_dir: str, start=_R30[0], end=_R30[1],
                  sports=D.DEFAULT_SPORTS, workouts=None) -> DataFrame:
    return L.activity_list(_fct(spark, base_dir), start, end, sports, workouts)


def activity_splits(spark: SparkSession, base_dir: str, activity_ids=None) -> DataFrame:
    return L.activity_splits(stg_splits(spark, base_dir), activity_ids)


def lap_pacing(spark: SparkSession, base_dir: str, activity_ids=None) -> DataFrame:
    return L.lap_pacing(L.activity_splits(stg_splits(spark, base_dir), activity_ids))


# ---- whole recordings ------------------------------------------------------

def personal_bests(spark: SparkSession, base_dir: str) -> DataFrame:
    return recordings.personal_bests(stg_activities(spark, base_dir), _t(spark, base_dir, "long_run_samples"),
                                     _t(spark, base_dir, "sensor_samples"))


def aerobic_decoupling(spark: SparkSession, base_dir: str) -> DataFrame:
    return recordings.aerobic_decoupling(stg_activities(spark, base_dir), _t(spark, base_dir, "long_run_samples"),
                                         _t(spark, base_dir, "sensor_samples"))


def map_tile_heatmap(spark: SparkSession, base_dir: str, zooms=tuple(range(15))) -> DataFrame:
    return maps.map_tile_heatmap([_t(spark, base_dir, "sensor_samples"), _t(spark, base_dir, "long_run_samples")], zooms)


# ---- quality ---------------------------------------------------------------

def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _t(spark, base_dir, "run_activities")
    return quality.check_not_null(spark, raw, staging.stg_activities(raw))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_unique(spark, _t(spark, base_dir, "run_activities"))


def check_between(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _t(spark, base_dir, "run_activities")
    return quality.check_between(spark, staging.stg_activities(raw))


def negative_distance_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.negative_distance_rows(_fct(spark, base_dir))


def refetch_list(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = [_t(spark, base_dir, "sensor_samples"), _t(spark, base_dir, "long_run_samples")]
    return quality.refetch_list(_t(spark, base_dir, "run_activities"), samples, _t(spark, base_dir, "lap_splits"),
                                _t(spark, base_dir, "gear_records"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both rule suites; the rules of a table or column that is missing have no count and do not pass."""
    try:
        raw = _t(spark, base_dir, "run_activities")
    except AnalysisException:
        return quality.quality_report(spark, None, None)
    try:
        cleaned = staging.stg_activities(raw)
    except AnalysisException:
        cleaned = None
    return quality.quality_report(spark, raw, cleaned)


# ---- landed documents --------------------------------------------------------

def normalize_activity_payloads(spark: SparkSession, base_dir: str, after: int | None = None,
                                before: int | None = None) -> DataFrame:
    return payloads.normalize_activity_payloads(_t(spark, base_dir, "activity_payloads"), after, before)


def stream_samples_from_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.stream_samples_from_payloads(_t(spark, base_dir, "stream_payloads"))


def laps_from_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.laps_from_payloads(_t(spark, base_dir, "activity_payloads"))


def normalize_gear_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.normalize_gear_payloads(_t(spark, base_dir, "gear_payloads"))


def recent_activities(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    docs = payloads.normalize_activity_payloads(_t(spark, base_dir, "activity_payloads"))
    return payloads.recent_activities(docs, n)


def referenced_gear(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = payloads.normalize_activity_payloads(_t(spark, base_dir, "activity_payloads"))
    gear = payloads.normalize_gear_payloads(_t(spark, base_dir, "gear_payloads"))
    return payloads.referenced_gear(docs, gear)


def rejected_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.rejected_inputs(_t(spark, base_dir, "activity_payloads"), _t(spark, base_dir, "stream_payloads"),
                                  _t(spark, base_dir, "gear_payloads"), _t(spark, base_dir, "track_files"))


def _written(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write a merged table to a fresh folder under the shared root and read it back."""
    path = f"{new_run_folder(spark, job)}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return ingest.public(spark.read.parquet(path))


def upsert_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = payloads.normalize_activity_payloads(_t(spark, base_dir, "activity_payloads"))
    merged = ingest.upsert_activities(_t(spark, base_dir, "run_activities"), docs)
    return _written(spark, merged, "upsert_activities", "run_activities")


def upsert_stream_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = payloads.stream_sample_rows(_t(spark, base_dir, "stream_payloads"))
    merged = ingest.upsert_stream_samples(_t(spark, base_dir, "sensor_samples"), rows)
    return _written(spark, merged, "upsert_stream_samples", "sensor_samples")


def upsert_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    laps = payloads.laps_from_documents(payloads.parse_activity_documents(_t(spark, base_dir, "activity_payloads")))
    merged = ingest.upsert_laps(_t(spark, base_dir, "lap_splits"), laps)
    return _written(spark, merged, "upsert_laps", "lap_splits")


def upsert_gear(spark: SparkSession, base_dir: str) -> DataFrame:
    gear = payloads.normalize_gear_payloads(_t(spark, base_dir, "gear_payloads"))
    merged = ingest.upsert_gear(_t(spark, base_dir, "gear_records"), gear)
    return _written(spark, merged, "upsert_gear", "gear_records")


def _landing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (_t(spark, base_dir, "activity_payloads"), _t(spark, base_dir, "stream_payloads"),
            _t(spark, base_dir, "gear_payloads"))


def backfill_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = ingest.backfill_bronze(spark, read_raw(spark, base_dir), *_landing(spark, base_dir),
                                    out_dir=new_run_folder(spark, "backfill_bronze"))
    return ingest.public(tables["run_activities"])


def sync_recent_activities(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    tables = ingest.sync_recent_activities(spark, read_raw(spark, base_dir), *_landing(spark, base_dir),
                                           out_dir=new_run_folder(spark, "sync_recent_activities"), n=n)
    return ingest.public(tables["run_activities"])


# ---- files -------------------------------------------------------------------

def parse_export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.parse_export_csv(_t(spark, base_dir, "export_files"))


def parse_gpx_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.parse_gpx_tracks(_t(spark, base_dir, "track_files"))


def normalize_device_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.normalize_device_records(_t(spark, base_dir, "device_records"))


def load_export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge export rows into run_activities; rows without a key and broken files are written as rejects."""
    folder = new_run_folder(spark, "load_export_csv")
    rows, rejects = ingest.export_rows_for_load(_t(spark, base_dir, "export_files"),
                                                _t(spark, base_dir, "gear_records"))
    rejects.write.mode("errorifexists").parquet(f"{folder}/rejected_inputs.parquet")
    merged = ingest.merge_export_rows(_t(spark, base_dir, "run_activities"), rows)
    merged.write.mode("errorifexists").parquet(f"{folder}/run_activities.parquet")
    return ingest.public(spark.read.parquet(f"{folder}/run_activities.parquet"))


def load_gpx_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge track points into sensor_samples; files that are not XML are written as rejects."""
    tracks = _t(spark, base_dir, "track_files")
    merged = ingest.load_gpx_tracks(_t(spark, base_dir, "sensor_samples"), tracks)
    paths = ingest.write_tables({"sensor_samples": merged, "rejected_inputs": ingest.rejected_inputs(track_files=tracks)},
                                new_run_folder(spark, "load_gpx_tracks"))
    return ingest.public(spark.read.parquet(paths["sensor_samples"]))


def load_device_records(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = ingest.load_device_records(_t(spark, base_dir, "sensor_samples"),
                                        _t(spark, base_dir, "device_records"))
    return _written(spark, merged, "load_device_records", "sensor_samples")


def init_bronze_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the raw tables in a fresh folder of the shared root (the stored
    tables under ``base_dir`` are only read, never altered)."""
    return ingest.init_bronze_tables(spark, new_run_folder(spark, "init_bronze_tables"))


# ---- jobs --------------------------------------------------------------------

def build_warehouse(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Rebuild all relations from the tables under ``base_dir``, in place of those built before."""
    tables = VersionedTables(spark, out_root) if out_root else versions_of(spark, base_dir)
    version, manifest = warehouse.build_warehouse(spark, read_raw(spark, base_dir), tables.new_folder(), as_of)
    tables.publish(warehouse.relation_paths(version))
    return manifest


def nightly_sync_and_build(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """The nightly job, on the tables that earlier runs left under ``out_root`` (a new folder by default)."""
    return warehouse.nightly_sync_and_build(spark, read_raw(spark, base_dir), *_landing(spark, base_dir),
                                            out_root=out_root or new_run_folder(spark, "nightly_sync_and_build"), as_of=as_of)


def backfill_and_build(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """The history job; ``out_root`` as for the nightly one."""
    return warehouse.backfill_and_build(spark, read_raw(spark, base_dir), *_landing(spark, base_dir),
                                        out_root=out_root or new_run_folder(spark, "backfill_and_build"), as_of=as_of)


def successive_nightly_runs(spark: SparkSession, base_dir: str,
                            nights=(dt.date(2026, 10, 31), dt.date(2026, 11, 30), dt.date(2026, 12, 31))) -> DataFrame:
    """Run the nightly job for each night on what the one before left; returns the runs in the warehouse afterwards."""
    tables = warehouse.successive_nightly_runs(spark, read_raw(spark, base_dir), *_landing(spark, base_dir),
                                               new_run_folder(spark, "successive_nightly_runs"), nights)
    return tables.current()["fct_activities"]


def import_archives(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return archives.import_archives(spark, read_raw(spark, base_dir), *(_t(spark, base_dir, n) for n in ("export_files", "track_files", "fit_files")),
                                    new_run_folder(spark, "import_archives"), as_of)


def query_tables(spark: SparkSession, base_dir: str, sql: str | None = None, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over the raw tables and the built views (registered as
    temporary views). By default: weekly kilometres per athlete since a date."""
    return sql_tables.query_tables(spark, base_dir, sql or sql_tables.WEEKLY_KM_SINCE_SQL,
                                   args if args is not None else {"since": marts.CALENDAR_START})


# ---- streams -----------------------------------------------------------------

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_folder(spark, job)
    return f"{root}/state", f"{root}/checkpoint"


def _landed(base_dir: str, name: str) -> str:
    """A table's path for a file stream, be it one file or a folder of files."""
    return f"{table_path(base_dir, name)}*"


def incremental_activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    state_dir, checkpoint = _stream_dirs(spark, "incremental_activity_stream")
    state = incremental.incremental_activity_stream(
        spark, _landed(base_dir, "activity_payloads"), _t(spark, base_dir, "run_activities"),
        _t(spark, base_dir, "lap_splits"), state_dir, checkpoint)
    return ingest.public(state.current()["run_activities"])


def incremental_stream_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    state_dir, checkpoint = _stream_dirs(spark, "incremental_stream_samples")
    state = incremental.incremental_stream_samples(
        spark, _landed(base_dir, "stream_payloads"), _t(spark, base_dir, "sensor_samples"), state_dir, checkpoint)
    return ingest.public(state.current()["sensor_samples"])


def incremental_training_load(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    state_dir, checkpoint = _stream_dirs(spark, "incremental_training_load")
    state = incremental.incremental_training_load(
        spark, _landed(base_dir, "activity_payloads"), _t(spark, base_dir, "run_activities"),
        state_dir, checkpoint, as_of)
    return state.current()["training_load"]
