"""Aggregate expressions with exact results at any scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(column: Column | str) -> Column:
    """Mean of the non-NULL values rounded half away from zero to BIGINT.

    Computed from an exact decimal sum and a count, both of which Spark
    combines map-side, so no floating-point error creeps in for large groups.
    NULL when the group has no value.
    """
    col = F.col(column) if isinstance(column, str) else column
    total = F.sum(col.cast("decimal(38,0)"))
    n = F.count(col)
    halves = F.call_function("div", F.abs(total) * 2 + n, n * 2)
    return F.when(n > 0, F.when(total < 0, -halves).otherwise(halves)).cast("bigint")


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
