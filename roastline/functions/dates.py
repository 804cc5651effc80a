"""Calendar arithmetic for report windows.

Report windows are fixed by one reporting instant ``as_of`` that the caller
passes in; nothing here reads the clock. Bounds are computed once, as literals,
so Catalyst folds them and pushes the comparisons down.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value: str | datetime) -> datetime:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (or a date alone) into a naive datetime."""
    if isinstance(value, datetime):
        return value
    text = value.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {value!r}")


def add_months(ts: datetime, months: int) -> datetime:
    """Shift by whole months, keeping the time of day.

    The last day of a month maps to the last day of the target month, and a
    day that does not exist in the target month is clamped to its last day.
    """
    total = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    was_last = ts.day == calendar.monthrange(ts.year, ts.month)[1]
    day = last if was_last else min(ts.day, last)
    return ts.replace(year=year, month=month, day=day)


def month_start(ts: datetime) -> datetime:
    return ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def year_start(ts: datetime) -> datetime:
    return ts.replace(month=1, day=1, hour=0, minute=0, second=0, microsecond=0)


def day_start(ts: datetime) -> datetime:
    return ts.replace(hour=0, minute=0, second=0, microsecond=0)


def ts_literal(ts: datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
