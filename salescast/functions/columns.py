"""Scalar and aggregate column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money carries cents, so sums are taken as exact decimals and converted to
# double once at the end: the result is independent of row order and
# partitioning, and equal in any engine that sums decimals.
MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_friday(date: str | Column) -> Column:
    """True when the date is a Friday (Spark numbers Sunday as 1)."""
    return F.dayofweek(_col(date)) == 6


def parse_date(text: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """ISO date text to a date (null when it does not parse)."""
    return F.try_to_date(_col(text), fmt)


def calendar_year(date: str | Column) -> Column:
    """Calendar year as int."""
    return F.year(_col(date)).cast("int")


def iso_week(date: str | Column) -> Column:
    """ISO-8601 week number as int; Friday 1 January falls in week 53."""
    return F.weekofyear(_col(date)).cast("int")


def encode_flag(flag: str | Column) -> Column:
    """True to 1, false to 0, null stays null."""
    return _col(flag).cast("int")


def one_hot(value: str | Column, categories: Iterable[str], prefix: str) -> list[Column]:
    """One 0.0/1.0 column per category, named ``<prefix>_<category lower>``.

    No level is dropped. A null input gives null in every column.
    """
    v = _col(value)
    return [
        F.when(v.isNull(), F.lit(None).cast("double"))
        .otherwise((v == F.lit(cat)).cast("double"))
        .alias(f"{prefix}_{cat.lower()}")
        for cat in categories
    ]


def exact_sum(amount: str | Column) -> Column:
    """Sum of money amounts as an exact decimal, returned as double.

    Null amounts are ignored; the sum of no amounts is null.
    """
    return F.sum(_col(amount).cast(MONEY)).cast("double")


def sum_or_zero(amount: str | Column) -> Column:
    """Exact money sum, 0.0 when every amount is null."""
    return F.coalesce(exact_sum(amount), F.lit(0.0))


def exact_mean(amount: str | Column) -> Column:
    """Mean of money amounts from the exact sum; null when none is present."""
    a = _col(amount)
    return exact_sum(a) / F.count(a)


def scale_units(value: str | Column, divisor: float) -> Column:
    """Divide to thousands or millions."""
    return _col(value) / F.lit(float(divisor))


MICROS_PER_DAY = 86_400_000_000


def delay_micros(received_at: str | Column, date: str | Column) -> Column:
    """Microseconds from 00:00 UTC of ``date`` to ``received_at``, computed in
    integers and independent of the session time zone."""
    return F.unix_micros(_col(received_at)) - (
        F.unix_date(_col(date)).cast("long") * F.lit(MICROS_PER_DAY)
    )


def delay_days(received_at: str | Column, date: str | Column) -> Column:
    """Whole days from 00:00 UTC of ``date`` to ``received_at``, rounded down."""
    return F.floor(delay_micros(received_at, date) / F.lit(MICROS_PER_DAY)).cast("int")
