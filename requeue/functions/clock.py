"""The run clock: one ``as_of`` per run and the day boundaries derived from it.

All times are zone-free (``TIMESTAMP_NTZ``).  Boundaries are computed once on
the driver and enter plans as literals, so filters compare raw column values
with constants and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def parse_time(value: str | datetime) -> datetime:
    """Accept ``datetime`` or ISO text such as ``2025-06-18 09:30:00``."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ts_lit(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; no session time zone is involved."""
    return F.lit(parse_time(value).strftime(_FORMAT)).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def run_day(as_of: str | datetime) -> date:
    return parse_time(as_of).date()


def midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def window_start(as_of: str | datetime, days: int) -> datetime:
    """Midnight ``days`` days before the run day: the start of the look-back window."""
    return midnight(run_day(as_of) - timedelta(days=days))


def micros_between(start: str, end: str) -> Column:
    """Microseconds from one zone-free timestamp to another; no session time zone is involved."""
    span = F.col(end) - F.col(start)
    part = lambda unit: F.extract(F.lit(unit), span)
    minutes = (part("DAY").cast("bigint") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint")


def day_range(column: str, day: date) -> Column:
    """True when the timestamp falls on ``day``, at any time of that day."""
    c = F.col(column)
    return (c >= ts_lit(midnight(day))) & (c < ts_lit(midnight(day + timedelta(days=1))))
