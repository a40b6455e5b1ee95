"""Delay arithmetic on timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delay_total_hours(actual: Column, scheduled: Column) -> Column:
    """Whole hours of ``actual - scheduled``, truncated toward zero (90 min -> 1, -90 min -> -1)."""
    return F.timestamp_diff("HOUR", scheduled, actual)


def delay_hour_field(actual: Column, scheduled: Column) -> Column:
    """The hour field of the interval ``actual - scheduled``: -23..23, sign kept.

    59 min gives 0, -90 min gives -1, 24 h gives 0, 25.5 h gives 1. Spark's
    ``%`` keeps the sign of the dividend, which is what the hour field needs.
    """
    return (delay_total_hours(actual, scheduled) % 24).cast("int")


def minutes_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in minutes as a double, seconds kept as fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)
