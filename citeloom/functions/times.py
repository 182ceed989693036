"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_iso_timestamp(iso_text: str) -> Column:
    """Parse an ISO date or datetime into a timestamp, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(iso_text)
    return timestamp_micros(
        lit(to_micros(parsed.replace(tzinfo=parsed.tzinfo or timezone.utc) - _EPOCH))
    )


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period of length ``duration`` containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def equal_period_filters(df: DataFrame, ts_col: str, n_periods: int) -> list[Column]:
    """Return filters that split the time range of ``df`` into equal periods. Each row matches exactly one."""
    min_ts, max_ts = (
        ts or 0
        for ts in df.agg(unix_micros(F.min(ts_col)), unix_micros(F.max(ts_col))).first()
    )
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // n_periods))
        for i in range(n_periods + 1)
    ]
    return [
        (col(ts_col) >= start) & (col(ts_col) < end) for start, end in pairwise(bounds)
    ]


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    day = date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))
    return date_sub(day, weekday(day))
