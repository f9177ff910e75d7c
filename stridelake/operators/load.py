"""Training-load insights: range cuts, ramp rate, status labels, risk periods.

Ramp is taken after the range filter, as the load page shows it; pass a wide
range to get full-history ramp. Windows are per athlete over at most one row per
day of the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.dashboard import PRESET_30_DAYS, _d

RAMP_RISK_THRESHOLD = 8.0
RAMP_LAG_DAYS = 7


def form_status_label(tsb: str | F.Column = "tsb") -> F.Column:
    t = F.col(tsb) if isinstance(tsb, str) else tsb
    return (F.when(t.isNull(), "NO DATA").when(t > 10, "DETRAINING").when(t > 3, "FRESH")
            .when(t >= -4, "OPTIMAL").when(t >= -10, "HEAVY").otherwise("OVERREACHING"))


def ramp_status_label(ramp: str | F.Column = "ramp_rate") -> F.Column:
    r = F.col(ramp) if isinstance(ramp, str) else ramp
    return (F.when(r.isNull(), "NO DATA").when(r < 0, "DETRAINING").when(r <= 3, "CONSERVATIVE")
            .when(r <= 5, "OPTIMAL BUILD").when(r <= 8, "AGGRESSIVE").otherwise("HIGH INJURY RISK"))


def training_load_range(load: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1]) -> DataFrame:
    return load.where(F.col("date_day").between(_d(start), _d(end)))


def with_ramp(load: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
              lag_days: int = RAMP_LAG_DAYS) -> DataFrame:
    """Range rows with ramp_rate = ctl minus ctl seven kept rows earlier."""
    w = Window.partitionBy("athlete_id").orderBy("date_day")
    kept = training_load_range(load, start, end)
    return kept.withColumn("ramp_rate", F.col("ctl") - F.lag("ctl", lag_days).over(w))


def ramp_rate(load: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1]) -> DataFrame:
    return with_ramp(load, start, end).select("athlete_id", "date_day", "ctl", "ramp_rate")


def form_status(load: DataFrame) -> DataFrame:
    return load.select("athlete_id", "date_day", "tsb", form_status_label("tsb").alias("form_status"))


def ramp_status(load: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1]) -> DataFrame:
    return ramp_rate(load, start, end).select(
        "athlete_id", "date_day", "ramp_rate", ramp_status_label("ramp_rate").alias("ramp_status"))


def ramp_risk_periods(load: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1],
                      threshold: float = RAMP_RISK_THRESHOLD) -> DataFrame:
    """Maximal runs of days with ramp > threshold (gaps and islands).

    A period ends on the first day after it (not at risk), or on the athlete's
    last day if it is still open.
    """
    w = Window.partitionBy("athlete_id").orderBy("date_day")
    rows = ramp_rate(load, start, end).select(
        "athlete_id", "date_day",
        F.coalesce(F.col("ramp_rate") > F.lit(threshold), F.lit(False)).alias("at_risk"))
    rows = rows.withColumn("_next", F.lead("date_day").over(w))
    rows = rows.withColumn("_rn", F.row_number().over(w))
    risky = rows.where("at_risk")
    risky = risky.withColumn(
        "_island", F.col("_rn") - F.row_number().over(Window.partitionBy("athlete_id").orderBy("date_day")))
    return risky.groupBy("athlete_id", "_island").agg(
        F.min("date_day").alias("start_date"),
        F.max_by(F.coalesce(F.col("_next"), F.col("date_day")), F.col("date_day")).alias("end_date"),
    ).select("athlete_id", "start_date", "end_date")


def form_snapshot(load: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1]) -> DataFrame:
    """Latest tsb and ramp per athlete with labels and week-ago values."""
    rows = with_ramp(load, start, end)
    back = Window.partitionBy("athlete_id").orderBy(F.col("date_day").desc())
    rows = rows.withColumn("_from_end", F.row_number().over(back))
    snap = rows.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("date_day", "tsb", "ramp_rate"), F.col("date_day")).alias("_last"),
        F.min_by(F.col("tsb"), F.col("date_day")).alias("_first_tsb"),
        F.max(F.when(F.col("_from_end") == 8, F.col("tsb"))).alias("_tsb8"),
        F.max(F.when(F.col("_from_end") == 8, F.col("ramp_rate"))).alias("_ramp8"),
    )
    n = F.col("_n")
    return snap.select(
        "athlete_id",
        F.col("_last.date_day").alias("latest_date"),
        F.col("_last.tsb").alias("latest_tsb"),
        form_status_label(F.col("_last.tsb")).alias("form_status"),
        F.when(n > 7, F.col("_tsb8")).when(n > 1, F.col("_first_tsb")).otherwise(F.col("_last.tsb"))
        .alias("tsb_week_ago"),
        F.col("_last.ramp_rate").alias("latest_ramp"),
        ramp_status_label(F.col("_last.ramp_rate")).alias("ramp_status"),
        F.when(n > 7, F.col("_ramp8")).otherwise(F.lit(0.0)).alias("ramp_week_ago"),
    )


def ramp_weekly_samples(load: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1]) -> DataFrame:
    """Every seventh non-null ramp value counting back from the latest."""
    rows = ramp_rate(load, start, end).where(F.col("ramp_rate").isNotNull())
    back = Window.partitionBy("athlete_id").orderBy(F.col("date_day").desc())
    rows = rows.withColumn("_k", F.row_number().over(back) - 1)
    return rows.where((F.col("_k") % 7) == 0).select("athlete_id", "date_day", "ramp_rate")


def load_extremes(load: DataFrame, start=PRESET_30_DAYS[0], end=PRESET_30_DAYS[1]) -> DataFrame:
    rows = training_load_range(load, start, end)
    return rows.groupBy("athlete_id").agg(
        F.min(F.least("ctl", "atl", "tsb")).alias("min_value"),
        F.max(F.greatest("ctl", "atl", "tsb")).alias("max_value"),
        F.max("daily_distance").alias("max_daily_distance"),
    )
