"""Fields of a screening request sent to the outside bureau.

Every request carries the same system, subsystem, type and party id; the
organisation, tax type, tax number and request id come from the record; a
person also carries the placeholder birth date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from requeue.functions.clock import date_lit
from requeue.settings import DEFAULT_SETTINGS, PERSON_TAX_TYPE, Settings

PAYLOAD_COLUMNS = (
    "system",
    "subsystem",
    "org_id",
    "request_type",
    "tax_type",
    "tax_number",
    "party_id",
    "birth_date",
    "request_id",
)


def birth_date_for(tax_type: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The placeholder birth date for persons, NULL for companies."""
    return F.when(tax_type == F.lit(PERSON_TAX_TYPE), date_lit(settings.person_birth_date)).otherwise(
        F.lit(None).cast("date")
    )


def payload_columns(tax_type: Column, settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Column expressions of the request payload, given the request's tax type.

    The row must carry ``org_id``, ``tax_number`` and ``request_id``.
    """
    return {
        "system": F.lit(settings.request_system),
        "subsystem": F.lit(settings.request_subsystem),
        "org_id": F.col("org_id").cast("bigint"),
        "request_type": F.lit(settings.request_type),
        "tax_type": tax_type,
        "tax_number": F.col("tax_number"),
        "party_id": F.lit(settings.party_id).cast("int"),
        "birth_date": birth_date_for(tax_type, settings),
        "request_id": F.col("request_id").cast("bigint"),
    }
