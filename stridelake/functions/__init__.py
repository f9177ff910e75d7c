"""Column expressions: units, pace, calendar parts, workout types and labels."""

from stridelake.functions.columns import (
    DEFAULT_WORKOUT,
    NO_WORKOUT_LABEL,
    WORKOUT_RULES,
    ascii_lower,
    format_pace,
    iso_weekday,
    km,
    literal_rows,
    minutes,
    nan_to_null,
    pace_min_per_km,
    round_half_even_scaled,
    safe_ratio,
    week_label,
    week_monday,
    workout_or_regular,
    workout_type,
)

__all__ = [
    "DEFAULT_WORKOUT", "NO_WORKOUT_LABEL", "WORKOUT_RULES", "ascii_lower", "format_pace",
    "iso_weekday", "km", "literal_rows", "minutes", "nan_to_null", "pace_min_per_km", "round_half_even_scaled",
    "safe_ratio", "week_label", "week_monday", "workout_or_regular", "workout_type",
]
