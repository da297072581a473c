"""Column expressions shared by the jobs: calendar fields, flag encodings,
one-hot columns, exact money sums and unit scaling. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from salescast.functions.columns import (
    calendar_year,
    delay_days,
    delay_micros,
    encode_flag,
    exact_mean,
    exact_sum,
    is_friday,
    iso_week,
    one_hot,
    parse_date,
    scale_units,
    sum_or_zero,
)

__all__ = [
    "calendar_year",
    "delay_days",
    "delay_micros",
    "encode_flag",
    "exact_mean",
    "exact_sum",
    "is_friday",
    "iso_week",
    "one_hot",
    "parse_date",
    "scale_units",
    "sum_or_zero",
]
