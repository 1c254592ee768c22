"""Support commands: publish messages, route contracts and re-request screening.

A command selects its job by option (0 publish, 1 route, 2 rescreen) and by
whether it names a ticket; a ticket wins over the single record the command
also names.  Every command is handled on its own, so one Spark job serves any
number of them and splitting commands across runs gives the same union.
Spark broadcasts the commands into the joins where they are small, and splits
a bulk ticket's partition where they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue import schemas
from requeue.functions.text import blank, present
from requeue.operators.rescreen import (
    key_commands,
    requests_for_targets,
    ticket_commands,
    ticket_ids,
)
from requeue.operators.routing import PUBLISH, RESCREEN, ROUTE, handler_of, strict_handler_of
from requeue.settings import DEFAULT_SETTINGS, Settings
from requeue.sources.outbox import (
    RunStore,
    read_contracts,
    read_messages,
    read_rejects,
    read_requests,
    write_contracts,
    write_messages,
    write_rejects,
    write_requests,
)
from requeue.sources.tables import Tables


def _known_type(settings: Settings):
    return F.col("entity_type").isin(*settings.message_types)


def publish_by_ticket(commands: DataFrame, worklist: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One message per worklist row of the command's ticket, labelled with the command's type."""
    cmds = ticket_commands(commands, PUBLISH).filter(_known_type(settings)).select(
        "command_id", "entity_type", "ticket"
    )
    rows = worklist.filter(present("ticket")).select("ticket", "origin", "entity_id")
    return cmds.join(rows, "ticket").select(
        "command_id", "entity_type", "origin", "entity_id"
    )


def publish_by_key(commands: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One message for the record a ticketless command names; reads no table."""
    return key_commands(commands, PUBLISH).filter(_known_type(settings)).select(
        "command_id", "entity_type", "origin", "entity_id"
    )


def route_contracts_by_ticket(commands: DataFrame, worklist: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each worklist row of the ticket goes to the handler of its own origin; others are skipped."""
    cmds = ticket_commands(commands, ROUTE).select("command_id", "ticket")
    rows = (
        worklist.filter(present("ticket"))
        .withColumn("handler", handler_of("origin", settings))
        .filter(F.col("handler").isNotNull())
        .select("ticket", "handler", "origin", "entity_id")
    )
    return cmds.join(rows, "ticket").select(
        "command_id", "handler", "origin", "entity_id"
    )


def route_contracts_by_key(commands: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The named contract goes to the single-record handler, if its origin has one."""
    routed = key_commands(commands, ROUTE).withColumn("handler", strict_handler_of("origin", settings))
    return routed.filter(F.col("handler").isNotNull()).select("command_id", "handler", "origin", "entity_id")


def rescreen_by_ticket(commands: DataFrame, worklist: DataFrame, customers: DataFrame,
                       establishments: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Requests for the pending records whose ids the command's ticket lists."""
    cmds = ticket_commands(commands, RESCREEN)
    ids = ticket_ids(cmds, worklist)
    return requests_for_targets(
        customers.join(ids, "entity_id"), establishments.join(ids, "entity_id"), settings
    )


def rescreen_by_key(commands: DataFrame, customers: DataFrame, establishments: DataFrame,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Requests for the pending records with the command's origin and id, in both stages."""
    keys = key_commands(commands, RESCREEN).select("command_id", "origin", "entity_id")
    return requests_for_targets(
        customers.join(keys, ["origin", "entity_id"]), establishments.join(keys, ["origin", "entity_id"]), settings
    )


def rejected_commands(commands: DataFrame, worklist: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Commands that end a run with an error, as rows instead of failures.

    A publish command of an unknown type fails when it names no ticket, or
    when its ticket has at least one worklist row; a ticketless contract
    command fails unless its origin has a single-record handler.
    """
    unknown = (F.col("option") == F.lit(PUBLISH)) & ~F.coalesce(_known_type(settings), F.lit(False))
    tickets = worklist.filter(present("ticket")).select("ticket").distinct()
    publish_key = commands.filter(unknown & blank("ticket"))
    publish_ticket = commands.filter(unknown & present("ticket")).join(tickets, "ticket", "left_semi")
    route_key = commands.filter(
        (F.col("option") == F.lit(ROUTE)) & blank("ticket") & strict_handler_of("origin", settings).isNull()
    )
    return (
        publish_key.select("command_id", "option")
        .unionByName(publish_ticket.select("command_id", "option"))
        .unionByName(route_key.select("command_id", "option"))
    )


def _as_actions(df: DataFrame, outbox: str) -> DataFrame:
    cols = []
    for field in schemas.ACTION.fields:
        if field.name == "outbox":
            cols.append(F.lit(outbox).alias("outbox"))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def messages(tables: Tables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return publish_by_ticket(tables.commands, tables.worklist, settings).unionByName(
        publish_by_key(tables.commands, settings)
    )


def contracts(tables: Tables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return route_contracts_by_ticket(tables.commands, tables.worklist, settings).unionByName(
        route_contracts_by_key(tables.commands, settings)
    )


def requests(tables: Tables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    by_ticket = rescreen_by_ticket(
        tables.commands, tables.worklist, tables.customers, tables.establishments, settings
    )
    by_key = rescreen_by_key(tables.commands, tables.customers, tables.establishments, settings)
    return by_ticket.unionByName(by_key)


def actions(msgs: DataFrame, ctrs: DataFrame, reqs: DataFrame) -> DataFrame:
    """One table of every action of a run, with the outbox it goes to."""
    return (
        _as_actions(msgs, "message")
        .unionByName(_as_actions(ctrs, "contract"))
        .unionByName(_as_actions(reqs, "request"))
    )


def run_commands(tables: Tables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every command through the job it selects, as one action table (nothing written)."""
    return actions(
        messages(tables, settings), contracts(tables, settings), requests(tables, settings)
    )


def execute_commands(tables: Tables, store: RunStore, run_id: str,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the commands and write every outbox and the rejects under ``run_id``.

    A rerun with the same id replaces that run's folders.  Returns the actions
    as read back from the outboxes.
    """
    spark = tables.commands.sparkSession
    paths = (
        write_messages(messages(tables, settings), store, run_id),
        write_contracts(contracts(tables, settings), store, run_id),
        write_requests(requests(tables, settings), store, run_id),
    )
    write_rejects(rejected_commands(tables.commands, tables.worklist, settings), store, run_id)
    return actions(
        read_messages(spark, paths[0]), read_contracts(spark, paths[1]), read_requests(spark, paths[2])
    )


def read_run_rejects(tables: Tables, store: RunStore, run_id: str) -> DataFrame:
    return read_rejects(tables.commands.sparkSession, store.outbox_run("rejects", run_id))
