"""Landed JSON documents -> typed rows that remember which fields were set.

Values come from ``from_json`` with a declared schema (a value of the wrong type
becomes null without losing the rest of the document). Which keys a document
actually carries, explicit nulls included, comes from ``json_object_keys``; the
merge needs that to tell an absent field from a null one. Everything here is
row-local: no shuffle until the caller aggregates or merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.columns import nan_to_null
from stridelake.sources import schemas as S


def _has(keys: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(keys, name), F.lit(False))


def _present_list(flags: dict[str, Column]) -> Column:
    """Sorted names whose flag is true."""
    return F.array_sort(F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])))


def _alone(body: str) -> Column:
    """Whether nothing but blanks follows the JSON value of a text."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1, F.lit(False))


def _text(value: Column) -> Column:
    """A JSON value's text; null if it is anything but a string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _time(text: Column) -> Column:
    """The moment an ISO-8601 text names, in UTC unless it names a zone."""
    return F.coalesce(*(F.concat(text, F.lit(end)).try_cast("timestamp") for end in ("Z", "T00:00:00Z", "")))


def _field(doc: Column, schema: T.StructType, name: str) -> Column:
    """A document's field; null if its JSON value has another type than its column."""
    kind = schema[name].dataType
    return _text(doc[name]) if isinstance(kind, T.StringType) else _time(_text(doc[name])) if isinstance(kind, T.TimestampType) else doc[name]


# ---- activity documents ------------------------------------------------------

def parse_activity_documents(payloads: DataFrame) -> DataFrame:
    """Every payload row with parse status, key and typed fields (accepted or not)."""
    keys = F.when(_alone("body"), F.expr("json_object_keys(body)"))
    rows = payloads.select("file_path", "athlete_id", "landed_at", keys.alias("_keys"),
                           F.from_json("body", S.ACTIVITY_DOC).alias("_doc"))
    k, d = F.col("_keys"), F.col("_doc")
    key = F.when(_has(k, "id"), d["id"]).otherwise(d["activity_id"])
    reason = (F.when(k.isNull(), F.lit("unparsable"))
              .when(key.isNull() | (key == 0), F.lit("missing_key")))
    polyline = d["map"]["summary_polyline"]  # a JSON null is not null, but a missing key is
    values = {}
    present = {}
    for f in S.ACTIVITY_FIELDS:
        values[f] = _field(d, S.RUN_ACTIVITIES, f)
        present[f] = _has(k, f)
    values["sport_type"] = F.when(_has(k, "sport_type"), values["sport_type"]).otherwise(_text(d["type"]))
    present["sport_type"] = _has(k, "sport_type") | _has(k, "type")
    values["map_polyline"] = F.when(polyline.isNotNull(), _text(polyline)).otherwise(values["map_polyline"])
    present["map_polyline"] = polyline.isNotNull() | _has(k, "map_polyline")
    values["source"] = F.when(_has(k, "source"), values["source"]).otherwise(F.lit("api"))
    present["source"] = F.lit(True)
    return rows.select(
        "file_path", key.alias("activity_id"), "athlete_id", "landed_at",
        *[values[f].alias(f) for f in S.ACTIVITY_FIELDS],
        _present_list(present).alias("fields_present"),
        d["splits_metric"].alias("_splits"),
        reason.alias("_reject_reason"),
    )


def normalize_activity_payloads(payloads: DataFrame, after: int | None = None,
                                before: int | None = None) -> DataFrame:
    """Accepted activity documents as typed rows with ``fields_present``.

    ``after`` / ``before`` are exclusive epoch-second bounds on start_date.
    """
    rows = parse_activity_documents(payloads).where(F.col("_reject_reason").isNull())
    if after is not None:
        rows = rows.where(F.unix_seconds("start_date") > F.lit(int(after)))
    if before is not None:
        rows = rows.where(F.unix_seconds("start_date") < F.lit(int(before)))
    return rows.drop("_splits", "_reject_reason")


def laps_from_documents(parsed: DataFrame) -> DataFrame:
    """One row per lap of accepted documents, with ``_pos`` (its place in the splits
    array) and ``fields_present`` (which measures its entry holds). Where a document
    repeats a lap, the later entry counts alone."""
    ok = parsed.where(F.col("_reject_reason").isNull() & F.col("_splits").isNotNull())
    entries = ok.select("file_path", "activity_id", "athlete_id", "landed_at",
                        F.posexplode("_splits").alias("_pos", "_entry"))
    keys = F.expr("json_object_keys(_entry)")
    lap = F.from_json("_entry", S.LAP_DOC)
    entries = entries.select("file_path", "activity_id", "athlete_id", "landed_at", "_pos",
                             keys.alias("_k"), lap.alias("_lap"))
    k, lp = F.col("_k"), F.col("_lap")
    lap_index = F.when(_has(k, "split"), lp["split"]).when(_has(k, "lap_index"), lp["lap_index"])
    out = entries.select(
        "file_path", "activity_id", "athlete_id", "landed_at", "_pos",
        lap_index.alias("lap_index"),
        *[lp[f].alias(f) for f in S.LAP_FIELDS],
        _present_list({f: _has(k, f) for f in S.LAP_FIELDS}).alias("fields_present"),
    )
    key = ("file_path", "lap_index")
    last = out.where(F.col("lap_index").isNotNull()).groupBy(*key).agg(
        F.max_by(F.struct(*[c for c in out.columns if c not in key]), F.col("_pos")).alias("r"))
    return last.select(*key, "r.*")


def laps_from_payloads(payloads: DataFrame) -> DataFrame:
    """Lap rows of accepted documents; a repeated lap_index keeps the later entry."""
    return laps_from_documents(parse_activity_documents(payloads)).select(
        "file_path", "activity_id", "athlete_id", "landed_at", "lap_index", *S.LAP_FIELDS)


# ---- stream documents --------------------------------------------------------

def parse_stream_documents(payloads: DataFrame) -> DataFrame:
    """Stream payloads with parse status; accepted rows keep their typed channels."""
    keys = F.when(_alone("body"), F.expr("json_object_keys(body)"))
    lengths = F.from_json("body", "map<string, struct<data: array<string>>>")
    rows = payloads.select("file_path", "athlete_id", "activity_id", "landed_at",
                           keys.alias("_keys"), F.from_json("body", S.STREAM_DOC).alias("_doc"),
                           F.transform(F.map_values(lengths), lambda v: F.size(v["data"])).alias("_sizes"))
    k = F.col("_keys")
    sizes = F.col("_sizes")
    same = (F.coalesce(F.size(F.array_distinct(sizes)), F.lit(2)) <= 1) & ~F.exists(
        sizes, lambda s: s.isNull() | (s < 0))
    reason = (F.when(k.isNull(), F.lit("unparsable"))
              .when(~_has(k, "time") | F.col("_doc.time.data").isNull(), F.lit("no_time"))
              .when(~same, F.lit("unequal_lengths")))
    return rows.withColumn("_reject_reason", reason)


def stream_sample_rows(payloads: DataFrame) -> DataFrame:
    """One row per (document, position) with a non-null time.

    Keeps ``_pos`` and ``fields_present`` (sample columns whose channel the document
    holds) so that merges can resolve repeats without a separate de-duplication pass.
    The channel arrays are zipped and inlined, so each generated row carries only
    its own sample (exploding positions would copy the whole document per row).
    """
    parsed = parse_stream_documents(payloads)
    d = F.col("_doc")
    n = F.size(d["time"]["data"])

    def data(name: str, typ: str) -> Column:
        return F.coalesce(d[name]["data"], F.array_repeat(F.lit(None).cast(typ), n))

    # Rejected documents zip to nothing; filtering inside the generator keeps each
    # body parsed once (a separate filter would be pushed below and re-parse it).
    zipped = F.arrays_zip(
        F.sequence(F.lit(0), n - 1).alias("_pos"),
        d["time"]["data"].alias("_t"),
        data("heartrate", "double").alias("heartrate"),
        data("cadence", "double").alias("cadence"),
        data("latlng", "array<double>").alias("latlng"),
        data("altitude", "double").alias("altitude"),
        data("velocity_smooth", "double").alias("velocity"),
        data("distance", "double").alias("distance"),
    )
    keep = F.col("_reject_reason").isNull() & (n > 0)
    present = {col: _has(F.col("_keys"), ch) for col, ch in S.SAMPLE_CHANNEL.items()}
    exploded = parsed.select("file_path", "activity_id", "athlete_id", "landed_at",
                             _present_list(present).alias("fields_present"),
                             F.inline(F.when(keep, zipped)))
    exploded = exploded.where(F.col("_t").isNotNull() & ~F.isnan("_t"))
    values = {
        "heartrate": nan_to_null("heartrate"),
        "cadence": nan_to_null("cadence"),
        "latitude": nan_to_null(F.get(F.col("latlng"), 0)),
        "longitude": nan_to_null(F.get(F.col("latlng"), 1)),
        "altitude": nan_to_null("altitude"),
        "velocity": nan_to_null("velocity"),
        "distance": nan_to_null("distance"),
    }
    return exploded.select(
        "file_path", "activity_id", "athlete_id", "landed_at",
        F.col("_t").cast("int").alias("time_offset"),
        *[values[c].alias(c) for c in S.SAMPLE_FIELDS],
        "fields_present", F.col("_pos").cast("int").alias("_pos"),
    )


def stream_samples_from_payloads(payloads: DataFrame) -> DataFrame:
    """Accepted stream documents as one row per sample; a repeated time keeps the
    first position of its document."""
    rows = stream_sample_rows(payloads)
    best = rows.groupBy("file_path", "time_offset").agg(
        F.min_by(F.struct("activity_id", "athlete_id", "landed_at", *S.SAMPLE_FIELDS), F.col("_pos")).alias("r"))
    return best.select("file_path", "r.activity_id", "r.athlete_id", "r.landed_at", "time_offset",
                       *[F.col("r." + c).alias(c) for c in S.SAMPLE_FIELDS])


# ---- gear documents ----------------------------------------------------------

def parse_gear_documents(payloads: DataFrame) -> DataFrame:
    keys = F.when(_alone("body"), F.expr("json_object_keys(body)"))
    rows = payloads.select("file_path", "athlete_id", "landed_at", keys.alias("_keys"),
                           F.from_json("body", S.GEAR_DOC).alias("_doc"))
    k, d = F.col("_keys"), F.col("_doc")
    gear_id = _text(d["id"])
    reason = (F.when(k.isNull(), F.lit("unparsable"))
              .when(gear_id.isNull() | (gear_id == ""), F.lit("missing_key")))
    return rows.select(
        "file_path", gear_id.alias("gear_id"), "athlete_id", "landed_at",
        *[_field(d, S.GEAR_RECORDS, f).alias(f) for f in S.GEAR_FIELDS],
        _present_list({f: _has(k, f) for f in S.GEAR_FIELDS}).alias("fields_present"),
        reason.alias("_reject_reason"),
    )


def normalize_gear_payloads(payloads: DataFrame) -> DataFrame:
    return parse_gear_documents(payloads).where(F.col("_reject_reason").isNull()).drop("_reject_reason")


# ---- selection ---------------------------------------------------------------

def latest_document_per_activity(docs: DataFrame) -> DataFrame:
    """Per activity id, the document with the latest landed_at (ties: greater path)."""
    cols = [c for c in docs.columns if c != "activity_id"]
    best = docs.groupBy("activity_id").agg(
        F.max_by(F.struct(*cols), F.struct("landed_at", "file_path")).alias("r"))
    return best.select("activity_id", *[F.col("r." + c).alias(c) for c in cols])


def recent_activities(docs: DataFrame, n: int = 5) -> DataFrame:
    """Per athlete, the n most recent activities of the landed documents.

    ``row_number() <= n`` over a window is planned with a per-partition group
    limit before the shuffle, so the busiest athlete ships only n rows per task.
    """
    from pyspark.sql import Window

    latest = latest_document_per_activity(docs.select("activity_id", "athlete_id", "start_date",
                                                      "landed_at", "file_path"))
    w = Window.partitionBy("athlete_id").orderBy(F.col("start_date").desc_nulls_last(),
                                                 F.col("activity_id").desc())
    ranked = latest.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("athlete_id", "activity_id", "start_date",
                                                   F.col("rank").cast("int").alias("rank"))


def referenced_gear(activity_docs: DataFrame, gear_docs: DataFrame) -> DataFrame:
    """Gear documents needed by a batch: each used gear id once, its latest document."""
    used = activity_docs.where(F.col("gear_id").isNotNull()).select("gear_id").distinct()
    candidates = gear_docs.join(used, "gear_id", "left_semi")
    best = candidates.groupBy("gear_id").agg(
        F.max_by(F.struct("athlete_id", "file_path"), F.struct("landed_at", "file_path")).alias("r"))
    return best.select("gear_id", "r.athlete_id", "r.file_path")
