"""Counts of activities and athletes per map tile."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LATITUDE = 85.0511  # where the square Web Mercator map ends


def map_tile_heatmap(samples: Sequence[DataFrame], zooms: Sequence[int] = tuple(range(15))) -> DataFrame:
    """Activities and athletes per tile with a point in it, at every zoom level.

    ``samples`` are tables with ``activity_id, athlete_id, latitude, longitude``. Points become
    tiles of the finest level, once per activity. An activity's tiles then stand together, so
    that those of the coarser levels are made of them before anything is counted.
    """
    finest = max(zooms)
    latitude, longitude = F.col("latitude"), F.col("longitude")
    points = reduce(DataFrame.unionByName, [s.select("activity_id", "athlete_id", latitude, longitude) for s in samples]).where(
        latitude.between(-MAX_LATITUDE, MAX_LATITUDE) & (longitude >= -180) & (longitude < 180))
    angle = F.radians(latitude)
    column = F.floor((longitude + 180) / 360 * float(2**finest))
    row = F.floor((1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2 * float(2**finest))
    tiles = points.groupBy("activity_id", "athlete_id").agg(F.collect_set(F.struct(column.alias("x"), row.alias("y"))).alias("tiles"))
    levels = tiles.select("activity_id", "athlete_id", "tiles", F.explode(F.array(*map(F.lit, sorted(set(zooms))))).alias("zoom"))
    above = F.array_distinct(F.transform("tiles", lambda t: F.struct(
        *(F.floor(t[c] / F.pow(F.lit(2.0), F.lit(finest) - F.col("zoom"))).cast("int").alias(f"tile_{c}") for c in "xy"))))
    return levels.select("zoom", "activity_id", "athlete_id", F.inline(above)).groupBy("zoom", "tile_x", "tile_y").agg(
        F.count_distinct("activity_id").alias("activities"), F.count_distinct("athlete_id").alias("athletes"))
