"""Equivalent DuckDB SQL for each loading job's output on a fresh store, using views named after the tables."""

from ledgerlake.functions.equivalent_sql import MONTH, VOLUME_AGGREGATES, normalize_text
from ledgerlake.sources.equivalent_sql import (
    TRANSACTIONS_WITH_ACCOUNT,
    DATE,
    ID_CAST,
    MONEY_CAST,
    TRANSACTION_FIELDS,
    TRANSACTION_LINES,
    validate_lines_sql,
    decimal,
    cast_if_matches,
    text,
    flag_duplicates_sql,
)


def _build_insert_sql(table: str, fields: dict[str, str], lines_sql: str) -> str:
    select_list = ", ".join(
        f"if(outcome = 'loaded', {name}, NULL) AS {name}" for name in fields
    )
    next_id = f"(SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (PARTITION BY outcome ORDER BY line_id)"
    return f"SELECT line_id, outcome, if(outcome = 'loaded', {next_id}, NULL) AS id, {select_list} FROM {lines_sql}"


def _build_unique_insert_sql(
    table: str,
    unique_key: str,
    fields: dict[str, str],
    defaults: dict[str, str],
    **rules,
) -> str:
    return _build_insert_sql(
        table,
        fields,
        flag_duplicates_sql(
            validate_lines_sql(table, fields, defaults, **rules), table, unique_key
        ),
    )


LOAD_TRANSACTIONS = _build_insert_sql(
    "bank_transactions", TRANSACTION_FIELDS, TRANSACTION_LINES
)

LOAD_USERS = _build_unique_insert_sql(
    "bank_users",
    "email",
    {
        "name": text(150),
        "sex": f"CASE WHEN {normalize_text('@')} IN ('m', 'f', 'o') THEN @ END",
        "age": cast_if_matches("-?[0-9]+", "INT"),
        "email": text(255),
        "phone_number": text(20),
        "address": text(255),
        "start_date": DATE,
    },
    {"start_date": "DATE '2024-01-01'"},
    nullable=("sex", "age", "phone_number", "address"),
)

_ACCOUNT_AMOUNTS = (
    "transfer_limit",
    "withdrawal_limit",
    "overdrawn_limit",
    "balance",
    "stock_value",
)

LOAD_ACCOUNTS = _build_unique_insert_sql(
    "bank_accounts",
    "iban",
    {
        "owner": ID_CAST,
        "bank_id": ID_CAST,
        "status": text(20),
        "start_date": DATE,
        "iban": text(34),
        **dict.fromkeys(_ACCOUNT_AMOUNTS, MONEY_CAST),
    },
    {
        "status": "'active'",
        "start_date": "DATE '2024-01-01'",
        **dict.fromkeys(_ACCOUNT_AMOUNTS, "0"),
    },
    orphan="owner NOT IN (SELECT id FROM bank_users) OR bank_id NOT IN (SELECT id FROM banks)",
)

_CARD_LIMITS = ("deposit_limit", "withdrawal_limit", "payment_limit")

LOAD_CARDS = _build_unique_insert_sql(
    "bank_cards",
    "number",
    {
        "number": text(20),
        "account_id": ID_CAST,
        "type": text(30),
        **dict.fromkeys(_CARD_LIMITS, MONEY_CAST),
        "transaction_date": DATE,
        "transaction_country_rate": decimal(10, 4),
        "country_id": ID_CAST,
    },
    {"transaction_country_rate": "1", **dict.fromkeys(_CARD_LIMITS, "0")},
    nullable=("transaction_date", "country_id"),
    orphan="account_id NOT IN (SELECT id FROM bank_accounts) "
    "OR (country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM countries))",
)

LOAD_STATEMENTS_ATOMICALLY = f"""
SELECT statement_id, count(*) AS line_count, count(*) FILTER (outcome != 'loaded') AS bad_lines,
       min(line_id) FILTER (outcome != 'loaded') AS first_bad_line_id, bad_lines = 0 AS committed,
       if(bad_lines = 0, sum(amount), 0) AS stored_amount
FROM {TRANSACTION_LINES} GROUP BY statement_id
"""

_CONTACT_LINES = validate_lines_sql(
    "bank_users",
    dict.fromkeys(("name", "email", "phone_number", "address"), "@"),
    {},
    ("phone_number", "address"),
)

UPSERT_USERS = f"""
WITH winners AS (
    SELECT *, (SELECT min(id) FROM bank_users u WHERE {normalize_text("u.email")} = {normalize_text("l.email")}) AS id
    FROM {_CONTACT_LINES} l WHERE outcome = 'loaded'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {normalize_text("email")})
)
SELECT id, email, name, phone_number, address, 'kept' AS action FROM bank_users ANTI JOIN winners USING (id)
UNION ALL
SELECT id, u.email, w.name, w.phone_number, w.address, 'updated' FROM bank_users u JOIN winners w USING (id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM bank_users) + row_number() OVER (ORDER BY line_id),
       email, name, phone_number, address, 'inserted'
FROM winners WHERE id IS NULL
"""

_QUOTE_LINES = validate_lines_sql(
    "stock_market",
    {
        "id": ID_CAST,
        "stock_name": text(100),
        "unit_value": decimal(15, 4),
        "evolution_daily": decimal(10, 4),
    },
    {"evolution_daily": "0"},
)

UPSERT_STOCK_QUOTES = f"""
WITH winners AS (
    SELECT id, stock_name, unit_value, evolution_daily FROM {_QUOTE_LINES}
    WHERE outcome = 'loaded' QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT *, if(id IN (SELECT id FROM stock_market), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT *, 'kept' FROM stock_market ANTI JOIN winners USING (id)
"""

WRITE_QUERY_LAYOUT = f"""
SELECT {MONTH} AS month, type_id, {VOLUME_AGGREGATES}, count(DISTINCT account_id) AS account_count,
       count(DISTINCT owner) AS owner_count, min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM bank_transactions t LEFT JOIN bank_accounts a ON a.id = t.account_id GROUP BY ALL
"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT owner AS user_id, {MONTH} AS month, type_id, {VOLUME_AGGREGATES}, min(amount) AS min_amount, max(amount) AS max_amount
FROM {TRANSACTIONS_WITH_ACCOUNT} GROUP BY ALL
"""
