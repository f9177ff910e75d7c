"""Import of an exported archive, made up for the test."""

from __future__ import annotations

import base64
import datetime as dt

from helpers import activities, activity, samples
from pyspark.sql import functions as F

from stridelake.plans import ingest
from stridelake.session import new_run_folder

TRACK = '<gpx><trk><trkseg><trkpt lat="1" lon="2"><time>2026-05-03T07:00:00Z</time></trkpt></trkseg></trk></gpx>'
LIST = ("Activity ID,Activity Type,Activity Date,Distance,Moving Time,Average Heart Rate,Average Cadence,Gear\n"
        '1,Run,"May 01, 2026, 06:12:00 AM",5.0,1500,150,85,Shoe\n,Run,,1,1,1,1,\n2,Ride,"May 02, 2026, 06:12:00 AM",5.0,1500,150,85,Shoe\n')


def test_samples_of_other_activities_stay_out_of_the_merge_s_shuffle(spark):
    """Made-up samples of three activities, one of which changes; one has no activity."""
    stored = samples(spark, [{"activity_id": a, "time_offset": t, "athlete_id": 1, "heartrate": 100.0} for a in (1, 2, None) for t in range(3)])
    rows = samples(spark, [{"activity_id": a, "time_offset": 2, "athlete_id": 1, "heartrate": 150.0, "source": "fit"} for a in (2, 3)]).withColumns(
        {"file_path": F.lit("f"), "_index": F.lit(0)})
    path = new_run_folder(spark, "test-concerned")
    rows.select("activity_id").write.parquet(path)
    whole, parted = (ingest.overwrite_samples(stored, rows, F.lit(dt.datetime(2026, 5, 9)), concerned)
                     for concerned in (None, spark.read.parquet(path)))
    assert parted.schema.simpleString() == whole.schema.simpleString()
    assert sorted(map(str, parted.collect())) == sorted(map(str, whole.collect())) and parted.count() == 10
    assert "LeftAnti" in (plan := parted._jdf.queryExecution().executedPlan().toString()) and "BroadcastHashJoin" in plan
