"""Bulk-export CSV files, GPX tracks and device (FIT) records as Spark rows.

Each landed file is one row holding its whole content. Parsing stays per file
and row-local: CSV records and fields are split with regular expressions (Spark's
own CSV reader cannot take a header per row), GPX documents are parsed by Spark's
built-in ``from_xml``, and everything after the split (header lookup, typing,
offsets, unit fixes) is plain Spark expressions. Nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Export header -> (raw column, type), in output order.
EXPORT_COLUMNS = (
    ("Activity ID", "activity_id", "bigint"),
    ("Activity Date", "activity_date", "string"),
    ("Activity Name", "name", "string"),
    ("Activity Type", "sport_type", "string"),
    ("Elapsed Time", "elapsed_time", "int"),
    ("Distance", "distance", "double"),
    ("Moving Time", "moving_time", "int"),
    ("Max Speed", "max_speed", "double"),
    ("Average Speed", "average_speed", "double"),
    ("Elevation Gain", "total_elevation_gain", "double"),
    ("Max Heart Rate", "max_heartrate", "double"),
    ("Average Heart Rate", "average_heartrate", "double"),
    ("Average Cadence", "average_cadence", "double"),
    ("Calories", "calories", "double"),
    ("Gear", "gear_name", "string"),
    ("Filename", "filename", "string"),
)
EXPORT_DATE_PATTERN = "MMM dd, yyyy, hh:mm:ss a"
SEMICIRCLE_TO_DEGREES = 180.0 / 2 ** 31


# A cell: a quoted text (which may hold commas, doubled quotes and line breaks) and
# what follows it, or everything up to the next comma or line break. Quotes inside an
# unquoted cell are ordinary characters, and so is a lone carriage return. Possessive
# quantifiers keep the match linear.
CSV_CELL = r'(?:"(?:[^"]++|"")*+"|(?!"))(?:[^,\r\n]++|\r(?!\n|\z))*+'
CSV_RECORD = rf"(?!\r?+(?:\n|\z)){CSV_CELL}(?:,{CSV_CELL})*+"
# A text in which every quoted cell is closed.
CSV_TEXT = rf"\A(?:{CSV_CELL}(?:[,\r\n]|\z))*+\z"
CSV_QUOTED = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'


def csv_records(content: str | Column) -> Column:
    """Split CSV text into records, each an array of field texts (quotes removed,
    doubled quotes undone). Blank lines are not records. Runs as JVM regular
    expressions, one file per row."""
    text = F.col(content) if isinstance(content, str) else content
    records = F.regexp_extract_all(text, F.lit(CSV_RECORD), 0)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, CSV_QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"'), F.concat(inner, F.regexp_extract(f, CSV_QUOTED, 2))).otherwise(f)

    # With a comma put in front of the record, no match is ever empty.
    return F.transform(records, lambda r: F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(f",({CSV_CELL})"), 1), unquote))


def csv_is_malformed(content: str | Column) -> Column:
    """Whether a quoted cell is left open, so that records cannot be told apart."""
    return ~F.coalesce(F.regexp_like(content, F.lit(CSV_TEXT)), F.lit(False))


def _cell(record: Column, header: Column, name: str, typ: str) -> Column:
    idx = F.array_position(header, F.lit(name))
    raw = F.when(idx > 0, F.get(record, (idx - 1).cast("int")))
    raw = F.when(raw != "", raw)
    if typ in ("int", "bigint"):  # "1800.0" is a whole number too
        number = raw.try_cast("double")
        return F.coalesce(raw.try_cast(typ), F.when(number == F.floor(number), number.try_cast(typ)))
    return raw if typ == "string" else raw.try_cast(typ)


def export_records(export_files: DataFrame) -> DataFrame:
    """One row per data record, with the ``header`` and ``exported_at`` of its file."""
    files = export_files.where(~csv_is_malformed("content")).select(
        "file_path", "athlete_id", "exported_at", csv_records("content").alias("_records"))
    files = files.where(F.size("_records") >= 1).select(
        "file_path", "athlete_id", "exported_at", F.col("_records")[0].alias("header"),
        F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"))
    rows = files.select("file_path", "athlete_id", "exported_at", "header",
                        F.posexplode("_data").alias("_i", "_record"))
    return rows.select(
        "file_path", (F.col("_i") + 1).cast("int").alias("row_number"), "athlete_id",
        *[_cell(F.col("_record"), F.col("header"), h, t).alias(c) for h, c, t in EXPORT_COLUMNS],
        F.when(F.array_contains("header", "Activity ID"), F.lit("bulk_export")).alias("source"),
        "header", "exported_at",
    )


def parse_export_csv(export_files: DataFrame) -> DataFrame:
    """One row per data record of each export file, columns named as raw columns.

    Units and dates are not converted; a header missing from a file gives null. A
    file with a quoted cell that is never closed gives no rows.
    """
    return export_records(export_files).drop("header", "exported_at")


# ---- GPX -----------------------------------------------------------------------

_GPX_SCHEMA = (
    "trk array<struct<trkseg: array<struct<trkpt: array<struct<"
    "_lat: string, _lon: string, ele: string, time: string, extensions: string>>>>>>, "
    "_corrupt_record string"
)
_GPX_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                "ignoreNamespace": "true"}


def _extension_int(ext: Column, suffix: str) -> Column:
    """Integer text of the first extension element whose local name ends in ``suffix``."""
    pattern = r"<(?:[A-Za-z_][\w.\-]*:)?[\w.\-]*" + suffix + r"(?:\s[^>]*)?>([^<]*)<"
    text = F.regexp_extract(F.coalesce(ext, F.lit("")), pattern, 1)
    found = F.regexp_like(F.coalesce(ext, F.lit("")), F.lit(pattern))
    trimmed = F.trim(text)
    return F.when(found & F.regexp_like(trimmed, F.lit(r"^[+-]?\d+$")), trimmed.try_cast("int"))


# What may stand around the root element, and a text with one root element.
_XML_AROUND = r"(?:\s++|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?+>)*+"
_XML_TEXT = (rf"(?s)\A\uFEFF?+{_XML_AROUND}<([A-Za-z_][\w.:\-]*+)"
             rf"(?>[^>]*+(?<=/)>|.*?</\1\s*+>){_XML_AROUND}\z")


def parse_gpx_documents(track_files: DataFrame) -> DataFrame:
    """Track files with the parsed document, and whether it is all that the file holds."""
    return track_files.select(
        "file_path", "athlete_id", F.from_xml("content", _GPX_SCHEMA, _GPX_OPTIONS).alias("_gpx"),
        F.regexp_like("content", F.lit(_XML_TEXT)).alias("_alone"))


def gpx_is_malformed() -> Column:
    return F.col("_gpx").isNull() | F.col("_gpx._corrupt_record").isNotNull() | ~F.col("_alone")


def activity_id_from_path(path: Column, extension: str) -> Column:
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, "(?i)\\." + extension + "$", "").try_cast("bigint")


def parse_gpx_tracks(track_files: DataFrame) -> DataFrame:
    """One row per timed track point of each well-formed GPX file."""
    docs = parse_gpx_documents(track_files).where(~gpx_is_malformed())
    points = F.flatten(F.transform(
        F.coalesce(F.col("_gpx.trk"), F.array()),
        lambda t: F.flatten(F.transform(F.coalesce(t["trkseg"], F.array()),
                                        lambda s: F.coalesce(s["trkpt"], F.array())))))
    docs = docs.select("file_path", "athlete_id", points.alias("_pts"))
    first = F.array_min(F.transform("_pts", lambda p: p["time"].try_cast("timestamp")))
    docs = docs.withColumn("_first", first)
    rows = docs.select("file_path", "athlete_id", "_first", F.posexplode("_pts").alias("point_index", "_p"))
    t = F.col("_p.time").try_cast("timestamp")
    rows = rows.withColumn("point_time", t).where(F.col("point_time").isNotNull())
    offset = F.floor((F.unix_micros("point_time") - F.unix_micros("_first")) / F.lit(1_000_000))
    return rows.select(
        "file_path", F.col("point_index").cast("int"), "athlete_id",
        activity_id_from_path(F.col("file_path"), "gpx").alias("activity_id"),
        "point_time", offset.cast("int").alias("time_offset"),
        F.col("_p._lat").try_cast("double").alias("latitude"),
        F.col("_p._lon").try_cast("double").alias("longitude"),
        F.col("_p.ele").try_cast("double").alias("elevation"),
        _extension_int(F.col("_p.extensions"), "hr").alias("heartrate"),
        _extension_int(F.col("_p.extensions"), "cad").alias("cadence"),
    )


# ---- device (FIT) records -----------------------------------------------------------

def normalize_device_records(device_records: DataFrame) -> DataFrame:
    """Decoded record messages -> samples: offsets from the file's first record,
    renamed fields, semicircles converted to degrees per file and axis.

    The per-file maxima and first timestamp are one aggregate (partial
    aggregation map-side) joined back by file; adaptive execution broadcasts it
    when small and splits a skewed file's partition otherwise, so a single large
    file never lands in one task.
    """
    per_file = device_records.groupBy(F.col("file_path").alias("_file")).agg(
        F.max(F.abs("position_lat")).alias("_lat_max"),
        F.max(F.abs("position_long")).alias("_lon_max"),
        F.min("timestamp").alias("_first"),
    )
    rows = device_records.where(F.col("timestamp").isNotNull())
    rows = rows.join(per_file, rows["file_path"].eqNullSafe(per_file["_file"]), "left")
    scale = F.lit(SEMICIRCLE_TO_DEGREES)

    def degrees(c: str, mx: str) -> Column:
        return F.when(F.col(mx) > 200, F.col(c) * scale).otherwise(F.col(c))

    offset = F.floor((F.unix_micros("timestamp") - F.unix_micros("_first")) / F.lit(1_000_000))
    return rows.select(
        "file_path", "record_index", "athlete_id",
        activity_id_from_path(F.col("file_path"), "fit").alias("activity_id"),
        offset.cast("int").alias("time_offset"),
        F.col("heart_rate").cast("double").alias("heartrate"),
        F.col("cadence").cast("double").alias("cadence"),
        degrees("position_lat", "_lat_max").alias("latitude"),
        degrees("position_long", "_lon_max").alias("longitude"),
        "altitude", "speed", "distance",
    )
