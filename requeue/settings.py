"""Business constants of the back office and the three opt-in corrections.

Every rule that compares against a fixed value reads it from one frozen
``Settings`` object, so a deployment can change a status text or a route
without touching the operators.  The defaults are the values the back office
uses today.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Tax kind codes on staged records and the matching request type names.
PERSON_KIND = 1
COMPANY_KIND = 2
PERSON_TAX_TYPE = "CPF"
COMPANY_TAX_TYPE = "CNPJ"


@dataclass(frozen=True)
class Settings:
    # Processing status of a staged record that waits for screening.
    pending_status: str = "SOLICITADA HIGIENIZACAO"
    # Source system whose records and requests the sweeps never touch.
    excluded_source: str = "REPOM"
    # The look-back window covers this many days before the run day, plus the run day.
    look_back_days: int = 7
    # Entity types that have a message queue of their own.
    message_types: tuple[str, ...] = ("CLIENTE", "ESTABELECIMENTO", "CONTRATO")
    # Contract routing by source system: (origin, handler).
    contract_routes: tuple[tuple[str, str], ...] = (
        ("TEP", "TEP"),
        ("TICKETSHOP", "TEP"),
        ("SIMULADOR", "CN"),
        ("SALESFORCE", "CN"),
        ("NGAT", "NGAT"),
    )
    # The single-record contract route only knows this origin (and handler).
    strict_route_origin: str = "NGAT"
    # Fixed fields of every screening request sent to the bureau.
    request_system: str = "ERP"
    request_subsystem: str = "STAGING-CUSTOMERS"
    request_type: str = "C"
    party_id: int = 1
    # Placeholder birth date sent for every person; the bureau needs one.
    person_birth_date: date = date(1969, 10, 29)
    # Opt-in: single-record contract routing uses the full origin table.
    fix_key_routing: bool = False
    # Opt-in: a stamp from any day before the run day makes a record due again.
    retry_older_stamps: bool = False
    # Opt-in: establishments keep only the highest id per status and tax number.
    fix_establishment_survivor: bool = False

    def handler_of(self) -> dict[str, str]:
        return dict(self.contract_routes)


DEFAULT_SETTINGS = Settings()
