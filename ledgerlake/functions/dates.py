"""Calendar arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers are time zone independent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, floor, lit, lpad, pmod

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_index(time_col: str = "transaction_date") -> Column:
    """Return the calendar month as an integer index. It is cheap to group by, and consecutive months differ by 1."""
    return expr(f"year({time_col}) * 12 + month({time_col}) - 1")


def format_month_index(index: Column | str) -> Column:
    """Format a month index as ``yyyy-MM``."""
    index = col(index) if isinstance(index, str) else index
    year = floor(index / 12)
    month = pmod(index, lit(12)) + 1
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )


def format_month(time_col: str = "transaction_date") -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return format_month_index(month_index(time_col))


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal, truncated to whole seconds."""
    return expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")


def time_bucket_index(time_col: str, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    epoch_seconds = expr(f"floor(CAST({time_col} - {_EPOCH} AS DECIMAL(18,6)))").cast(
        "long"
    )
    return floor(epoch_seconds / int(duration.total_seconds()))


def time_bucket_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return expr(_EPOCH) + interval(duration) * index
