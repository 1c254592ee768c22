"""Row filters shared by the jobs.

Each filter keeps whole rows unchanged and keeps repeated rows repeated.
Text compares exactly; a NULL or empty value never equals anything.  Time
filters compare the raw timestamp with a midnight literal, so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.clock import day_range, midnight, run_day, ts_lit, window_start
from requeue.functions.text import differs_from, present
from requeue.settings import DEFAULT_SETTINGS, Settings


def for_ticket(worklist: DataFrame, ticket: str | None) -> DataFrame:
    """Worklist rows whose ticket equals ``ticket`` exactly; blank matches nothing."""
    if ticket is None or ticket == "":
        return worklist.filter(F.lit(False))
    return worklist.filter(F.col("ticket") == F.lit(ticket))


def is_pending(settings: Settings = DEFAULT_SETTINGS) -> Column:
    return F.col("status") == F.lit(settings.pending_status)


def pending(stage: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Staged records waiting for screening (exact status text)."""
    return stage.filter(is_pending(settings))


def of_tax_kind(stage: DataFrame, kind: int) -> DataFrame:
    return stage.filter(F.col("tax_kind") == F.lit(kind))


def keeps_source(column: str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Not the excluded source; like SQL ``!=``, NULL and blank fail too."""
    return differs_from(column, settings.excluded_source)


def exclude_source(df: DataFrame, column: str = "origin", settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return df.filter(keeps_source(column, settings))


def is_unanswered() -> Column:
    return ~present("screening_status") & ~present("registry_status")


def unanswered(log: DataFrame) -> DataFrame:
    """Requests with neither a bureau nor a registry answer."""
    return log.filter(is_unanswered())


def in_window(column: str, as_of: str | datetime, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """On or after midnight ``look_back_days`` before the run day; no upper bound."""
    return F.col(column) >= ts_lit(window_start(as_of, settings.look_back_days))


def recent(df: DataFrame, as_of: str | datetime, column: str = "request_ts",
           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return df.filter(in_window(column, as_of, settings))


def is_retry_due(as_of: str | datetime, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Never stamped, or stamped on the day before the run day.

    A stamp two or more days old is never due again, unless the
    ``retry_older_stamps`` correction is on, which accepts any earlier day.
    """
    day = run_day(as_of)
    stamp = F.col("retry_ts")
    if settings.retry_older_stamps:
        return stamp.isNull() | (stamp < ts_lit(midnight(day)))
    return stamp.isNull() | day_range("retry_ts", day - timedelta(days=1))


def retry_due(stage: DataFrame, as_of: str | datetime, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return stage.filter(is_retry_due(as_of, settings))


def is_stale_stamp(as_of: str | datetime) -> Column:
    """Stamped on or before two days before the run day."""
    return F.col("retry_ts") < ts_lit(midnight(run_day(as_of) - timedelta(days=1)))


def has_update_time(stage: DataFrame) -> DataFrame:
    return stage.filter(F.col("last_update_ts").isNotNull())
