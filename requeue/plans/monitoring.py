"""Backlog monitoring: open parties per request type and stranded records."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.operators.latest import surviving_customers
from requeue.operators.predicates import in_window, is_pending, is_stale_stamp, keeps_source
from requeue.operators.sweep import open_requests
from requeue.settings import COMPANY_KIND, COMPANY_TAX_TYPE, DEFAULT_SETTINGS, PERSON_KIND, PERSON_TAX_TYPE, Settings

# Distinct values up to 2 to this power are counted exactly; beyond, the error is about 1%.
SKETCH_BITS = 14


def approx_open_parties(log: DataFrame, as_of: str | datetime,
                        tax_types: tuple[str, ...] = (COMPANY_TAX_TYPE, PERSON_TAX_TYPE),
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct tax numbers with an open request, per type, for monitoring.

    One sketch per type, merged from small partial states; exact for small
    counts.  Types with no open request give 0.
    """
    parts = [
        open_requests(log, as_of, t, settings)
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("tax_number", SKETCH_BITS)).alias("estimate"))
        .select(F.lit(t).alias("tax_type"), F.coalesce("estimate", F.lit(0)).cast("double").alias("estimate"))
        for t in tax_types
    ]
    return reduce(DataFrame.unionByName, parts)


def stranded_records(stage: DataFrame, as_of: str | datetime, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Survivors that would be due but for a stamp two or more days old.

    A stamp only ages, so no later sweep resends them until something else
    clears the stamp.
    """
    return surviving_customers(stage).filter(
        is_pending(settings)
        & F.col("tax_kind").isin(PERSON_KIND, COMPANY_KIND)
        & keeps_source("origin", settings)
        & in_window("last_update_ts", as_of, settings)
        & is_stale_stamp(as_of)
    )
