"""Declared schemas of the raw (bronze) tables and of the landed documents."""

from __future__ import annotations

from pyspark.sql import types as T

RUN_ACTIVITIES = T.StructType([
    T.StructField("activity_id", T.LongType(), False),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sport_type", T.StringType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("moving_time", T.IntegerType()),
    T.StructField("elapsed_time", T.IntegerType()),
    T.StructField("total_elevation_gain", T.DoubleType()),
    T.StructField("average_speed", T.DoubleType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("average_heartrate", T.DoubleType()),
    T.StructField("max_heartrate", T.DoubleType()),
    T.StructField("average_cadence", T.DoubleType()),
    T.StructField("calories", T.DoubleType()),
    T.StructField("gear_id", T.StringType()),
    T.StructField("start_latlng", T.ArrayType(T.DoubleType())),
    T.StructField("map_polyline", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SENSOR_SAMPLES = T.StructType([
    T.StructField("activity_id", T.LongType(), False),
    T.StructField("time_offset", T.IntegerType(), False),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("heartrate", T.DoubleType()),
    T.StructField("cadence", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LAP_SPLITS = T.StructType([
    T.StructField("activity_id", T.LongType(), False),
    T.StructField("lap_index", T.IntegerType(), False),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("elapsed_time", T.IntegerType()),
    T.StructField("moving_time", T.IntegerType()),
    T.StructField("average_speed", T.DoubleType()),
    T.StructField("average_heartrate", T.DoubleType()),
    T.StructField("max_heartrate", T.DoubleType()),
    T.StructField("average_cadence", T.DoubleType()),
])

GEAR_RECORDS = T.StructType([
    T.StructField("gear_id", T.StringType(), False),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("retired", T.BooleanType()),
])

# Raw table -> (schema, key columns).
RAW_TABLES = {
    "run_activities": (RUN_ACTIVITIES, ("activity_id",)),
    "sensor_samples": (SENSOR_SAMPLES, ("activity_id", "time_offset")),
    "lap_splits": (LAP_SPLITS, ("activity_id", "lap_index")),
    "gear_records": (GEAR_RECORDS, ("gear_id",)),
}

# Activity fields a document may set, in table order (the key and athlete are separate).
ACTIVITY_FIELDS = [f.name for f in RUN_ACTIVITIES.fields
                   if f.name not in ("activity_id", "athlete_id", "ingested_at")]
SAMPLE_FIELDS = ["heartrate", "cadence", "latitude", "longitude", "altitude", "velocity", "distance"]
LAP_FIELDS = ["distance", "elapsed_time", "moving_time", "average_speed",
              "average_heartrate", "max_heartrate", "average_cadence"]
GEAR_FIELDS = ["name", "distance", "brand_name", "model_name", "retired"]

# Landing tables: one row per landed document or file.
ACTIVITY_PAYLOADS = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
STREAM_PAYLOADS = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
GEAR_PAYLOADS = ACTIVITY_PAYLOADS



def _json_types(fields: list[T.StructField]) -> list[T.StructField]:
    """Fields as they are read from JSON: those stored as text or time keep their JSON
    value (a variant), since Spark would turn any value into text and numbers into times."""
    spelled = (T.StringType, T.TimestampType)
    return [T.StructField(f.name, T.VariantType() if isinstance(f.dataType, spelled) else f.dataType) for f in fields]


# The JSON document schemas. Entries of arrays that are read as text keep their raw JSON, so
# that they can be inspected for the keys they actually carry.
ACTIVITY_DOC = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("activity_id", T.LongType()),
     T.StructField("type", T.VariantType()),
     T.StructField("map", T.StructType([T.StructField("summary_polyline", T.VariantType())])),
     T.StructField("splits_metric", T.ArrayType(T.StringType()))]
    + _json_types([f for f in RUN_ACTIVITIES.fields if f.name in ACTIVITY_FIELDS])
)
LAP_DOC = T.StructType(
    [T.StructField("split", T.IntegerType()), T.StructField("lap_index", T.IntegerType())]
    + [f for f in LAP_SPLITS.fields if f.name in LAP_FIELDS]
)
GEAR_DOC = T.StructType([T.StructField("id", T.VariantType()), *_json_types([f for f in GEAR_RECORDS.fields if f.name in GEAR_FIELDS])])
# Stream channels that are stored, and the ones that are read only to check lengths.
STREAM_CHANNELS = {
    "time": T.ArrayType(T.DoubleType()),
    "distance": T.ArrayType(T.DoubleType()),
    "latlng": T.ArrayType(T.ArrayType(T.DoubleType())),
    "altitude": T.ArrayType(T.DoubleType()),
    "velocity_smooth": T.ArrayType(T.DoubleType()),
    "heartrate": T.ArrayType(T.DoubleType()),
    "cadence": T.ArrayType(T.DoubleType()),
}
STREAM_DOC = T.StructType([
    T.StructField(name, T.StructType([T.StructField("data", typ)]))
    for name, typ in STREAM_CHANNELS.items()
])
# Sample column -> the stream channel that carries it.
SAMPLE_CHANNEL = {
    "heartrate": "heartrate", "cadence": "cadence", "latitude": "latlng", "longitude": "latlng",
    "altitude": "altitude", "velocity": "velocity_smooth", "distance": "distance",
}


def ddl(schema: T.StructType) -> str:
    """Column list in Spark SQL DDL, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
