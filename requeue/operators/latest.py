"""Newest-per-key selections: latest requests and surviving stage records.

Each rule keeps the rows that carry the maximum of a column among rows with
the same key, ties included.  It is written as a grouped maximum joined back
with a left-semi join on ``(key..., value)`` rather than as a window over the
key: the maximum is pre-aggregated on the map side, so a key holding a third
of all rows costs one small partial row per task, and the join back hashes on
the value too, which spreads a hot key over many partitions.  The maxima table
grows with the number of keys, so the join strategy is left to Spark's size
estimates and adaptive execution rather than a forced broadcast.

A NULL or empty key never equals another row's key, as in the correlated
subqueries these rules come from, so such rows never survive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.text import present
from requeue.operators.predicates import in_window
from requeue.settings import DEFAULT_SETTINGS, Settings


def holders_of_max(df: DataFrame, keys: list[str], value: str, among: Column | None = None) -> DataFrame:
    """Rows whose ``value`` equals the maximum over rows of the same ``keys``.

    ``among`` restricts which rows feed the maximum; every row of the group
    carrying that maximum survives, whether it passes ``among`` or not.
    """
    keyed = df
    for key in keys:
        keyed = keyed.filter(present(key)) if dict(df.dtypes)[key] == "string" else keyed.filter(F.col(key).isNotNull())
    feed = keyed if among is None else keyed.filter(among)
    best = feed.groupBy(*keys).agg(F.max(value).alias(value))
    return keyed.join(best, on=[*keys, value], how="left_semi").select(*df.columns)


def latest_requests(log: DataFrame) -> DataFrame:
    """The newest request or requests of every tax number, in any type or state."""
    return holders_of_max(log, ["tax_number"], "request_ts")


def latest_recent_requests(log: DataFrame, as_of: str | datetime, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``latest_requests`` restricted to the look-back window.

    A request inside the window is the newest of its tax number exactly when
    it is the newest among the window's requests, since every older-than-window
    request is older than it.  So the window filter can run first and reach
    the scan; only the last days of the history are read.
    """
    return latest_requests(log.filter(in_window("request_ts", as_of, settings)))


def surviving_customers(stage: DataFrame) -> DataFrame:
    """Rows with the highest id of their status, origin and tax number.

    Only rows with a last update time feed the maximum.  A group with no such
    row has no survivor, and a stale or not-due survivor is not replaced.
    """
    return holders_of_max(
        stage, ["status", "origin", "tax_number"], "entity_id", among=F.col("last_update_ts").isNotNull()
    )


def surviving_establishments(stage: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The establishment sweep's survivor rule.

    By the standard rule, each row's id is compared with the maximum of its
    own id, so every row with an id survives.  The ``fix_establishment_survivor``
    correction keeps the highest id per status and tax number instead.
    """
    if settings.fix_establishment_survivor:
        return holders_of_max(stage, ["status", "tax_number"], "entity_id")
    return stage.filter(F.col("entity_id").isNotNull())


def gate_establishments(stage: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The establishment gate's survivor rule: the highest id per tax number, any status."""
    if settings.fix_establishment_survivor:
        return holders_of_max(stage, ["status", "tax_number"], "entity_id")
    return holders_of_max(stage, ["tax_number"], "entity_id")
