"""What whole recordings tell about a run: personal bests and aerobic decoupling.

A recording is one activity's samples, at most one a second, so it fits in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions import columns as C

BEST_DISTANCES = (1000.0, 5000.0, 10000.0, 21097.5, 42195.0)
Recording = tuple[np.ndarray, np.ndarray, np.ndarray]  # seconds, metres and heart rates; the last two may be NaN


def _from_recordings(runs: DataFrame, long_run_samples: DataFrame, sensor_samples: DataFrame,
                     measure: Callable[[Recording], list[tuple]], schema: str) -> DataFrame:
    """Rows that ``measure`` finds in each run's recording, with its activity_id.

    A run's samples are those of the whole recordings or, if it has none there, the others.
    """
    columns = ["activity_id", "time_offset", "distance", "heartrate"]
    samples = long_run_samples.select(*columns, F.lit(True).alias("whole")).unionByName(
        sensor_samples.select(*columns, F.lit(False).alias("whole"))).join(runs.select("activity_id"), "activity_id", "left_semi")
    fields = pa.schema([(name, {"long": pa.int64(), "double": pa.float64()}[kind]) for name, kind in map(str.split, schema.split(", "))])

    def run(group: pa.Table) -> pa.Table:
        whole = group["whole"].to_numpy()
        if whole.any():
            group = group.filter(pa.array(whole))
        time, first = np.unique(group["time_offset"].to_numpy(), return_index=True)  # in order, without copies
        found = measure((time, *(group[c].to_numpy()[first].astype(np.float64) for c in ("distance", "heartrate"))))
        activity = group["activity_id"][0].as_py()
        return pa.Table.from_pylist([dict(zip(fields.names, (activity, *row), strict=True)) for row in found], fields)

    return samples.groupBy("activity_id").applyInArrow(run, schema)


def shortest_time(time: np.ndarray, distance: np.ndarray, wanted: float) -> int | None:
    """Least time between two samples whose distances differ by ``wanted`` or more, the later one ahead.

    For each sample, the best start is the latest earlier one that lies far enough back.
    Where distances never fall later on, that is found by bisection among the least
    distances from each sample to the end. Samples before a later fall are looked at
    again, with the recording cut off after the last of them.
    """
    best, todo = None, np.arange(len(time))
    while len(todo):
        least = np.minimum.accumulate(distance[todo[-1] :: -1])[::-1]
        start = np.searchsorted(least, distance[todo] - wanted + 1e-6, side="right") - 1
        open_still = start >= todo
        while (short := (start >= 0) & ~open_still & (distance[todo] - distance[start] < wanted)).any():
            start[short] -= 1
        found = (start >= 0) & ~open_still
        if found.any():
            shortest = int((time[todo[found]] - time[start[found]]).min())
            best = shortest if best is None else min(best, shortest)
        todo = todo[open_still]
    return best


def personal_bests(stg: DataFrame, long_run_samples: DataFrame, sensor_samples: DataFrame) -> DataFrame:
    """Each athlete's fastest time over each distance within any run, and the run it was set in.

    Ties go to the earliest start (unknown ones last), then to the smallest activity_id.
    """
    def measure(recording: Recording) -> list[tuple]:
        time, distance, _ = recording
        known = ~np.isnan(distance)
        times = ((d, shortest_time(time[known], distance[known], d)) for d in BEST_DISTANCES)
        return [(d, t) for d, t in times if t is not None]

    found = _from_recordings(stg, long_run_samples, sensor_samples, measure, "activity_id long, distance_m double, best_seconds long")
    runs = stg.select("activity_id", "athlete_id", "start_date")
    order = F.struct("best_seconds", F.col("start_date").isNull(), "start_date", "activity_id")
    best = found.join(runs, "activity_id").groupBy("athlete_id", "distance_m").agg(F.min(order).alias("best"))
    return best.select("athlete_id", "distance_m", F.col("best.best_seconds").cast("int").alias("best_seconds"), "best.activity_id",
                       C.utc_day("best.start_date").alias("date_day"))


def aerobic_decoupling(stg: DataFrame, long_run_samples: DataFrame, sensor_samples: DataFrame) -> DataFrame:
    """How many percent fewer metres a heartbeat brings in the second half of each long run.

    Halves are cut at the middle of the time between the first and the last sample that has
    both a distance and a heart rate.
    """
    def measure(recording: Recording) -> list[tuple]:
        time, distance, heartrate = recording
        known = ~np.isnan(distance) & (heartrate > 0)
        time, distance, heartrate = time[known], distance[known], heartrate[known]
        if len(time) < 4:
            return []
        first = time * 2 <= time[0] + time[-1]
        ratios = []
        for half in (first, ~first):
            t, d = time[half], distance[half]
            if len(t) < 2:
                return []
            ratios.append(float((d[-1] - d[0]) / ((t[-1] - t[0]) / 60.0) / heartrate[half].mean()))
        return [tuple(ratios)] if min(ratios) > 0 else []

    runs = stg.where(F.col("workout_type") == "Long Run")
    found = _from_recordings(runs, long_run_samples, sensor_samples, measure,
                             "activity_id long, first_half_ratio double, second_half_ratio double")
    before, after = F.col("first_half_ratio"), F.col("second_half_ratio")
    return runs.select("activity_id", "athlete_id", C.utc_day("start_date").alias("date_day")).join(found, "activity_id").select(
        "activity_id", "athlete_id", "date_day", before, after, ((before - after) / before * 100.0).alias("decoupling_pct"))
