"""Declared schemas of the input tables and of every output the jobs write.

Inputs are read with these schemas and never inferred; a file whose column
names or types differ is rejected before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def columns(spec: str) -> T.StructType:
    """A nullable schema from ``"name TYPE, ..."`` with the flat types used here."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


REQUEST_LOG = columns(
    "request_id BIGINT, tax_number STRING, tax_type STRING, subsystem STRING, "
    "request_ts TIMESTAMP_NTZ, screening_status STRING, registry_status STRING"
)

ANSWERS = columns(
    "answer_id BIGINT, request_id BIGINT, answered_ts TIMESTAMP_NTZ, screening_status STRING, registry_status STRING"
)

STAGE = columns(
    "entity_id BIGINT, tax_number STRING, tax_kind INT, org_id BIGINT, request_id BIGINT, "
    "status STRING, origin STRING, last_update_ts TIMESTAMP_NTZ, retry_ts TIMESTAMP_NTZ"
)

WORKLIST = columns("entity_id BIGINT, origin STRING, ticket STRING, batch_limit BIGINT")

COMMANDS = columns(
    "command_id BIGINT, option INT, entity_id BIGINT, origin STRING, entity_type STRING, "
    "ticket STRING, issued_ts TIMESTAMP_NTZ"
)

# File name (without extension) of each input table inside a tables folder.
TABLE_FILES = {
    "request_log": "screening_requests",
    "answers": "screening_answers",
    "customers": "customer_staging",
    "establishments": "establishment_staging",
    "worklist": "ticket_worklist",
    "commands": "support_commands",
}

TABLE_SCHEMAS = {
    "screening_requests": REQUEST_LOG,
    "customer_staging": STAGE,
    "establishment_staging": STAGE,
    "ticket_worklist": WORKLIST,
    "support_commands": COMMANDS,
}

MESSAGE = columns("command_id BIGINT, entity_type STRING, origin STRING, entity_id BIGINT")

CONTRACT = columns("command_id BIGINT, handler STRING, origin STRING, entity_id BIGINT")

REQUEST = columns(
    "command_id BIGINT, branch STRING, system STRING, subsystem STRING, org_id BIGINT, "
    "request_type STRING, tax_type STRING, tax_number STRING, party_id INT, birth_date DATE, "
    "request_id BIGINT"
)

REJECT = columns("command_id BIGINT, option INT")

SENT = columns(
    "entity_id BIGINT, origin STRING, org_id BIGINT, tax_number STRING, request_id BIGINT, "
    "request_ts TIMESTAMP_NTZ, system STRING, subsystem STRING, request_type STRING, "
    "tax_type STRING, party_id INT, birth_date DATE"
)

PAIR = columns(
    "request_id BIGINT, request_ts TIMESTAMP_NTZ, tax_number STRING, entity_id BIGINT, "
    "origin STRING, org_id BIGINT"
)

# A record row that a sweep may count at its gate (``gate_requests`` set) or send (``request_id``
# set), with the request it would get, up to and including ``last_day``.
CANDIDATE = columns(
    "sweep STRING, entity_id BIGINT, origin STRING, org_id BIGINT, tax_number STRING, retry_ts TIMESTAMP_NTZ, "
    "request_id BIGINT, request_ts TIMESTAMP_NTZ, gate_requests BIGINT, last_day DATE"
)

# One row per record id a sweep sent: the stamp that sweep applies, and the
# sweep's place in the series of sweeps run on the same stage.
STAMP = columns("entity_id BIGINT, seq INT, stamp_ts TIMESTAMP_NTZ")

# How many stage rows each stamp of a series changed.
STAMP_EFFECT = columns("stage STRING, entity_id BIGINT, seq INT, stamped_rows BIGINT")

# The unanswered newest requests of a tax number: their number and the first that may be resent.
OFFER = columns("tax_type STRING, tax_number STRING, request_ts TIMESTAMP_NTZ, gate_requests BIGINT, request_id BIGINT")

RUN_REPORT = columns(
    "sweep STRING, as_of TIMESTAMP_NTZ, gate_count BIGINT, has_work BOOLEAN, sent BIGINT, "
    "stamped BIGINT, error STRING"
)

ACTION = columns(
    "outbox STRING, command_id BIGINT, entity_type STRING, handler STRING, branch STRING, "
    "origin STRING, entity_id BIGINT, tax_number STRING, org_id BIGINT, request_id BIGINT, "
    "tax_type STRING, birth_date DATE"
)


def same_columns(found: T.StructType, declared: T.StructType) -> bool:
    """True when both schemas have the same column names and types, in order."""
    return [(f.name, f.dataType) for f in found.fields] == [
        (f.name, f.dataType) for f in declared.fields
    ]
