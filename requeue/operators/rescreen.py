"""Screening re-requests: pick the staged records a command names and build
one request per pending tax number and organisation.

A command names records either through a ticket (the ids its worklist rows
list, whatever origin they give) or through its own ``(origin, entity_id)``.
Three branches feed one request outbox and are never deduplicated against
each other: persons and companies from the customer stage (one scan, split by
kind) and establishments from the establishment stage (any kind, sent as
companies).  Within a branch, one request per command, tax number and
organisation carries the group's highest staged request id; NULL tax numbers
and organisations form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.functions.payload import PAYLOAD_COLUMNS, payload_columns
from requeue.functions.text import blank, present
from requeue.operators.predicates import is_pending
from requeue.operators.routing import RESCREEN
from requeue.settings import (
    COMPANY_KIND,
    COMPANY_TAX_TYPE,
    DEFAULT_SETTINGS,
    PERSON_KIND,
    PERSON_TAX_TYPE,
    Settings,
)

PERSON, COMPANY, ESTABLISHMENT = "person", "company", "establishment"


def ticket_commands(commands: DataFrame, option: int) -> DataFrame:
    return commands.filter((F.col("option") == F.lit(option)) & present("ticket"))


def key_commands(commands: DataFrame, option: int) -> DataFrame:
    return commands.filter((F.col("option") == F.lit(option)) & blank("ticket"))


def ticket_ids(commands: DataFrame, worklist: DataFrame) -> DataFrame:
    """``(command_id, entity_id)`` once per id a command's ticket lists.

    Repeats inside a ticket are removed before the join (partial aggregation,
    so a bulk ticket costs little), and the worklist origin is ignored.
    """
    ids = (
        worklist.filter(present("ticket") & F.col("entity_id").isNotNull())
        .select("ticket", "entity_id")
        .distinct()
    )
    return commands.select("command_id", "ticket").join(ids, "ticket").select("command_id", "entity_id")


def in_worklist(commands: DataFrame, worklist: DataFrame, stage: DataFrame) -> DataFrame:
    """Stage rows whose id the ticket of a rescreen command lists."""
    ids = ticket_ids(ticket_commands(commands, RESCREEN), worklist)
    return ids.join(stage, "entity_id").select("command_id", *stage.columns)


def for_key(commands: DataFrame, stage: DataFrame) -> DataFrame:
    """Stage rows with the origin and id of a single-record rescreen command."""
    keys = key_commands(commands, RESCREEN).select("command_id", "origin", "entity_id")
    return keys.join(stage, ["origin", "entity_id"]).select("command_id", *stage.columns)


def _requests(grouped: DataFrame, branch, tax_type, settings: Settings) -> DataFrame:
    cols = payload_columns(tax_type, settings)
    return grouped.select(
        F.col("command_id").cast("bigint").alias("command_id"),
        branch.alias("branch"),
        *[cols[name].alias(name) for name in PAYLOAD_COLUMNS],
    )


def requests_for_targets(customers: DataFrame, establishments: DataFrame,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Requests for stage rows already tagged with a ``command_id``.

    Persons and companies come from one grouped pass over the customer rows;
    the aggregation is partial, so a tax number that dominates the stage is
    combined on the map side before it is shuffled.
    """
    kinds = F.col("tax_kind").isin(PERSON_KIND, COMPANY_KIND)
    customer_groups = (
        customers.filter(is_pending(settings) & kinds)
        .groupBy("command_id", "tax_kind", "tax_number", "org_id")
        .agg(F.max("request_id").alias("request_id"))
    )
    is_person = F.col("tax_kind") == F.lit(PERSON_KIND)
    from_customers = _requests(
        customer_groups,
        F.when(is_person, F.lit(PERSON)).otherwise(F.lit(COMPANY)),
        F.when(is_person, F.lit(PERSON_TAX_TYPE)).otherwise(F.lit(COMPANY_TAX_TYPE)),
        settings,
    )
    establishment_groups = (
        establishments.filter(is_pending(settings))
        .groupBy("command_id", "tax_number", "org_id")
        .agg(F.max("request_id").alias("request_id"))
    )
    from_establishments = _requests(
        establishment_groups, F.lit(ESTABLISHMENT), F.lit(COMPANY_TAX_TYPE), settings
    )
    return from_customers.unionByName(from_establishments)


def max_request_per_party(stage: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per pending company tax number and organisation with its highest request id."""
    return (
        stage.filter(is_pending(settings) & (F.col("tax_kind") == F.lit(COMPANY_KIND)))
        .groupBy("tax_number", "org_id")
        .agg(F.max("request_id").alias("request_id"))
    )


def request_payload(stage: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The request fields of every person or company record, one per row."""
    kind = F.col("tax_kind")
    tax_type = F.when(kind == F.lit(PERSON_KIND), F.lit(PERSON_TAX_TYPE)).otherwise(F.lit(COMPANY_TAX_TYPE))
    cols = payload_columns(tax_type, settings)
    return stage.filter(kind.isin(PERSON_KIND, COMPANY_KIND)).select(
        *[cols[name].alias(name) for name in PAYLOAD_COLUMNS]
    )
