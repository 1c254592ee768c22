"""Routing rules: which job a command selects, which queue a message goes to
and which handler takes a contract.  All are plain column expressions, so they
run inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.text import blank
from requeue.settings import DEFAULT_SETTINGS, Settings

PUBLISH, ROUTE, RESCREEN = 0, 1, 2

# Job names by (option, ticket given).
JOBS = {
    (PUBLISH, True): "publish_by_ticket",
    (ROUTE, True): "route_contracts_by_ticket",
    (RESCREEN, True): "rescreen_by_ticket",
    (PUBLISH, False): "publish_by_key",
    (ROUTE, False): "route_contracts_by_key",
    (RESCREEN, False): "rescreen_by_key",
}


def job_of() -> Column:
    """The job a command selects; a ticket wins over the single-record key."""
    by_ticket = ~blank("ticket")
    expr = F.lit(None).cast("string")
    for (option, with_ticket), name in JOBS.items():
        cond = (F.col("option") == F.lit(option)) & (by_ticket if with_ticket else ~by_ticket)
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def classify_commands(commands: DataFrame) -> DataFrame:
    return commands.select("command_id", job_of().alias("job"))


def queue_of(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The message queue of an entity type; NULL when it has none."""
    t = F.col("entity_type")
    return F.when(t.isin(*settings.message_types), t).otherwise(F.lit(None).cast("string"))


def route_by_type(commands: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return commands.filter(F.col("option") == F.lit(PUBLISH)).select(
        "command_id", "entity_type", queue_of(settings).alias("queue")
    )


def handler_of(column: str = "origin", settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The contract handler of a source system, NULL for systems without one."""
    origin = F.col(column)
    expr = F.lit(None).cast("string")
    for source, handler in reversed(settings.contract_routes):
        expr = F.when(origin == F.lit(source), F.lit(handler)).otherwise(expr)
    return expr


def strict_handler_of(column: str = "origin", settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Single-record routing: only the strict origin has a handler.

    The standard single-record branches for the other handlers require the
    origin to equal two values at once and never match.  The
    ``fix_key_routing`` correction uses the full routing table instead.
    """
    if settings.fix_key_routing:
        return handler_of(column, settings)
    origin = F.col(column)
    target = settings.handler_of()[settings.strict_route_origin]
    return F.when(origin == F.lit(settings.strict_route_origin), F.lit(target)).otherwise(
        F.lit(None).cast("string")
    )


def route_by_origin(worklist: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Worklist rows with the handler of their origin; other systems are dropped."""
    routed = worklist.withColumn("handler", handler_of("origin", settings))
    return routed.filter(F.col("handler").isNotNull())


def route_by_origin_strict(commands: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return commands.filter(F.col("option") == F.lit(ROUTE)).select(
        "command_id", "origin", strict_handler_of("origin", settings).alias("handler")
    )
