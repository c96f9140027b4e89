"""Ledger table schemas: columns, types, defaults and constraints.

Readers, loaders and integrity checks all share these definitions, so each rule is declared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from graphlib import TopologicalSorter

MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"
VALUATION = "decimal(30,2)"
PRICE = "decimal(15,4)"
RATE = "decimal(10,4)"
TIME = "timestamp_ntz"

# Codes and names of the three transaction types.
WITHDRAWAL, DEPOSIT, TRANSFER = 1, 2, 3
TYPE_NAMES = {WITHDRAWAL: "Withdrawal", DEPOSIT: "Deposit", TRANSFER: "Transfer"}

# Screening thresholds: an amount is large above the first, and near a limit above the given fraction of it.
LARGE_AMOUNT_THRESHOLD = Decimal("5000")
NEAR_LIMIT_RATIO = Decimal("0.8")

# Sentinel default for timestamp columns: use the time the row was received.
ARRIVAL_TIME = "arrival time"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is given as raw input text and applies only to omitted values."""

    name: str
    type: str
    required: bool = True
    default: str | None = None
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    unique: bool = False
    parent: str | None = None


class Table:
    """A table schema: a name and an ordered list of fields."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.fields = fields

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Mapping from each foreign key column to its parent table name."""
        return {field.name: field.parent for field in self.fields if field.parent}

    def without(self, *columns: str, name: str | None = None) -> Table:
        return Table(
            name or self.name,
            *(field for field in self.fields if field.name not in columns),
        )


_ID = Field("id", "bigint")

COUNTRIES = Table(
    "countries",
    _ID,
    Field("name", "string", max_length=100),
    Field("currency", "string", max_length=10),
    Field("withdrawal_rate", RATE),
)
BANKS = Table(
    "banks",
    _ID,
    Field("name", "string", max_length=100),
    Field("country_id", "bigint", parent="countries"),
    Field("currency", "string", max_length=10),
    Field("withdrawal_limit", MONEY),
)
STOCKS = Table(
    "stock_market",
    _ID,
    Field("stock_name", "string", max_length=100),
    Field("unit_value", PRICE),
    Field("evolution_daily", RATE, default="0"),
)
USERS = Table(
    "bank_users",
    _ID,
    Field("name", "string", max_length=150),
    Field("sex", "string", required=False, allowed=("M", "F", "O")),
    Field("age", "int", required=False),
    Field("email", "string", max_length=255, unique=True),
    Field("phone_number", "string", required=False, max_length=20),
    Field("address", "string", required=False, max_length=255),
    Field("start_date", "date", default="2024-01-01"),
)
ACCOUNTS = Table(
    "bank_accounts",
    _ID,
    Field("owner", "bigint", parent="bank_users"),
    Field("bank_id", "bigint", parent="banks"),
    Field("status", "string", default="active", max_length=20),
    Field("start_date", "date", default="2024-01-01"),
    Field("iban", "string", max_length=34, unique=True),
    Field("transfer_limit", MONEY, default="0"),
    Field("withdrawal_limit", MONEY, default="0"),
    Field("overdrawn_limit", MONEY, default="0"),
    Field("balance", MONEY, default="0"),
    Field("stock_value", MONEY, default="0"),
)
CARDS = Table(
    "bank_cards",
    _ID,
    Field("number", "string", max_length=20, unique=True),
    Field("account_id", "bigint", parent="bank_accounts"),
    Field("type", "string", max_length=30),
    Field("deposit_limit", MONEY, default="0"),
    Field("withdrawal_limit", MONEY, default="0"),
    Field("payment_limit", MONEY, default="0"),
    Field("transaction_date", "date", required=False),
    Field("transaction_country_rate", RATE, default="1"),
    Field("country_id", "bigint", required=False, parent="countries"),
)
HOLDINGS = Table(
    "holdings",
    _ID,
    Field("account_id", "bigint", parent="bank_accounts"),
    Field("stock_market_id", "bigint", parent="stock_market"),
    Field("stock_name", "string", max_length=100),
    Field("unit_value", PRICE),
    Field("nb_shares", "int", default="0"),
    Field("total_stock_value", MONEY, default="0"),
)
TRANSACTION_TYPES = Table(
    "transaction_type", _ID, Field("name", "string", max_length=50, unique=True)
)
TRANSACTIONS = Table(
    "bank_transactions",
    _ID,
    Field("account_id", "bigint", parent="bank_accounts"),
    Field("type_id", "bigint", parent="transaction_type"),
    Field("amount", MONEY),
    Field("transaction_date", TIME, default=ARRIVAL_TIME),
    Field("fraud_label", "int", required=False),
)
DETAILS = Table(
    "transaction_details",
    _ID,
    Field("transaction_id", "bigint", parent="bank_transactions"),
    Field("kind", "string"),
    Field("amount", MONEY),
    Field("rate", RATE, required=False, default="1"),
    Field("reference", "string", required=False, max_length=100, unique=True),
    Field("user_destination_id", "bigint", required=False, parent="bank_users"),
    Field("transaction_date", TIME, default=ARRIVAL_TIME),
)
AUDIT_LOGS = Table(
    "audit_logs",
    _ID,
    Field("user_id", "bigint", parent="bank_users"),
    Field("type", "string", max_length=50),
    Field("amount", MONEY, required=False),
    Field("transaction_date", TIME, default=ARRIVAL_TIME),
)

# The database stores each detail kind in a separate table named after the kind.
DETAIL_KINDS = (
    DETAILS.without("kind", "reference", "user_destination_id", name="withdrawal"),
    DETAILS.without("kind", "rate", "reference", "user_destination_id", name="deposit"),
    DETAILS.without("kind", "rate", name="transfer"),
)

TRANSFER_REQUESTS = Table(
    "transfer_requests",
    Field("request_id", "bigint"),
    Field("batch_id", "bigint"),
    Field("source_account_id", "bigint", parent="bank_accounts"),
    Field("dest_account_id", "bigint", parent="bank_accounts"),
    Field("initiator_user_id", "bigint", parent="bank_users"),
    Field("amount", MONEY),
    Field("requested_at", TIME),
)
LOAD_ROWS = Table(
    "load_rows",
    Field("line_id", "bigint"),
    Field("statement_id", "bigint"),
    Field("target", "string"),
    Field("payload", "string", required=False),
    Field("received_at", TIME),
)

EXTRACTS = (
    COUNTRIES,
    BANKS,
    STOCKS,
    USERS,
    ACCOUNTS,
    CARDS,
    HOLDINGS,
    TRANSACTIONS,
    DETAILS,
    AUDIT_LOGS,
)
FEEDS = (TRANSFER_REQUESTS, LOAD_ROWS)
TABLES = {table.name: table for table in (*EXTRACTS, *FEEDS, TRANSACTION_TYPES)}

# The columns a load feed line may set for each target table. Only stock quotes supply their own id.
USER_LINES = USERS.without("id")
ACCOUNT_LINES = ACCOUNTS.without("id")
CARD_LINES = CARDS.without("id")
TRANSACTION_LINES = TRANSACTIONS.without("id", "fraud_label")
LINE_TARGETS = (USER_LINES, ACCOUNT_LINES, CARD_LINES, TRANSACTION_LINES, STOCKS)


def iter_dependency_levels(tables: Iterable[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, with parents before the tables that reference them."""
    by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {
            name: by_name.keys() & table.foreign_keys.values()
            for name, table in by_name.items()
        }
    )
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        yield [by_name[name] for name in ready]
        sorter.done(*ready)
