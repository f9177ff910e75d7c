"""Column expressions shared by the models and dashboard queries.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Workout types by name: the first matching lower-case substring wins.
# (substrings, workout type) in test order; anything else is "Base Run".
WORKOUT_RULES = (
    (("tempo",), "Tempo"),
    (("interval", "workout"), "Intervals"),
    (("long",), "Long Run"),
    (("easy", "recovery"), "Easy"),
    (("race",), "Race"),
)
DEFAULT_WORKOUT = "Base Run"
# Label shown for a missing workout type in the filtered views.
NO_WORKOUT_LABEL = "Regular"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; other characters compare exactly."""
    return F.translate(col(c), _UPPER, _LOWER)


def workout_type(name: str | Column) -> Column:
    """Workout type from an activity name (null or unmatched names are base runs)."""
    lowered = ascii_lower(name)
    expr = None
    for needles, label in WORKOUT_RULES:
        cond = None
        for needle in needles:
            test = F.coalesce(F.instr(lowered, needle) > 0, F.lit(False))
            cond = test if cond is None else (cond | test)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_WORKOUT))


def km(metres: str | Column) -> Column:
    return col(metres) / F.lit(1000.0)


def minutes(seconds: str | Column) -> Column:
    return col(seconds) / F.lit(60.0)


def pace_min_per_km(seconds: str | Column, metres: str | Column) -> Column:
    """Minutes per kilometre; null unless the distance is positive."""
    m = col(metres)
    return F.when(m > 0, (col(seconds) / F.lit(60.0)) / (m / F.lit(1000.0)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den when den > 0, else null."""
    d = col(den)
    return F.when(d > 0, col(num) / d)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def iso_weekday(day: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(col(day)) + 1


def week_monday(day: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col(day)).cast("date")


def round_half_even_scaled(c: str | Column, places: int = 1) -> Column:
    """Round on the scaled double, halves to even: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def format_pace(pace: str | Column, null_text: str | None = None, suffix: str = "") -> Column:
    """M:SS from minutes per km, truncating: M = floor(p), SS = floor((p - M) * 60).

    A null pace gives ``null_text`` (which may itself be null).
    """
    p = col(pace)
    whole = F.floor(p)
    secs = F.floor((p - whole) * F.lit(60.0))
    text = F.format_string("%d:%02d" + suffix.replace("%", "%%"), whole, secs)
    return F.when(p.isNull(), F.lit(null_text)).otherwise(text)


def workout_or_regular(c: str | Column = "workout_type") -> Column:
    return F.coalesce(col(c), F.lit(NO_WORKOUT_LABEL))


def week_label(day: str | Column) -> Column:
    """Calendar year, '-W' and the two-digit ISO week number: '2027-W53'."""
    d = col(day)
    return F.format_string("%d-W%02d", F.year(d), F.weekofyear(d))


def literal_rows(spark, rows, schema):
    """A small table of literal rows, built inside the JVM.

    ``schema`` is a ``StructType`` or DDL string. The rows become one
    ``inline(array(struct(...)))`` over a single-row range, so the plan needs no
    Python worker (unlike ``createDataFrame`` from a list) and can be broadcast.
    """
    from pyspark.sql import types as T

    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def utc_day(moment) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def utc_midnight(day) -> Column:
    """The moment a day begins in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
