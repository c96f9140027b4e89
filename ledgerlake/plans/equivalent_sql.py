"""DuckDB SQL equivalents of each pipeline's output, using views named after the tables."""

from ledgerlake.monitoring import equivalent_sql as monitoring
from ledgerlake.reports import equivalent_sql as reports
from ledgerlake.sources.equivalent_sql import (
    VALID_TRANSACTION_LINES,
    TRANSFER_LEGS,
    REQUESTS,
)

_UNION_ALL = "\nUNION ALL\n"
_UNSPLIT_TABLES = (
    "countries",
    "banks",
    "stock_market",
    "bank_users",
    "bank_accounts",
    "bank_cards",
    "holdings",
    "bank_transactions",
    "audit_logs",
)

CREATE_LEDGER_DATABASE = _UNION_ALL.join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id FROM {relation}"
    for name, relation in {
        **{table: table for table in _UNSPLIT_TABLES},
        **{
            kind: f"transaction_details WHERE kind = '{kind}'"
            for kind in ("withdrawal", "deposit", "transfer")
        },
        "transaction_type": "(VALUES (1), (2), (3)) types (id)",
    }.items()
)

LOAD_LEDGER_WITH_INTEGRITY = """
WITH loaded_countries AS (FROM countries), loaded_stock_market AS (FROM stock_market),
loaded_bank_users AS (FROM bank_users),
loaded_banks AS (FROM banks WHERE country_id IN (SELECT id FROM countries)),
loaded_bank_accounts AS (
    FROM bank_accounts WHERE owner IN (SELECT id FROM bank_users) AND bank_id IN (SELECT id FROM loaded_banks)
),
loaded_bank_cards AS (
    FROM bank_cards WHERE account_id IN (SELECT id FROM loaded_bank_accounts)
    AND (country_id IS NULL OR country_id IN (SELECT id FROM countries))
),
loaded_holdings AS (
    FROM holdings WHERE account_id IN (SELECT id FROM loaded_bank_accounts)
    AND stock_market_id IN (SELECT id FROM stock_market)
),
loaded_bank_transactions AS (
    FROM bank_transactions WHERE account_id IN (SELECT id FROM loaded_bank_accounts) AND type_id IN (1, 2, 3)
),
loaded_transaction_details AS (
    FROM transaction_details WHERE transaction_id IN (SELECT id FROM loaded_bank_transactions)
    AND (user_destination_id IS NULL OR user_destination_id IN (SELECT id FROM bank_users))
),
loaded_audit_logs AS (FROM audit_logs WHERE user_id IN (SELECT id FROM bank_users))
""" + _UNION_ALL.join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_read, count(l.id) AS rows_loaded, "
    f"count(*) - count(l.id) AS rows_rejected FROM {table} t LEFT JOIN loaded_{table} l ON l.id = t.id"
    for table in (*_UNSPLIT_TABLES, "transaction_details")
)

RUN_REPORT_SUITE = _UNION_ALL.join(
    f"SELECT '{report}' AS report, {position} AS position, count(*) AS row_count FROM ({sql})"
    for position, (report, sql) in enumerate(
        {
            "transactions_with_owner": reports.TRANSACTIONS_WITH_OWNER,
            "top_customers_by_volume": reports.TOP_CUSTOMERS_BY_VOLUME,
            "top_depositors": reports.TOP_DEPOSITORS,
            "monthly_deposit_trend": reports.MONTHLY_DEPOSIT_TREND,
            "account_ranking": reports.ACCOUNT_RANKING,
            "suspicious_transactions": monitoring.SUSPICIOUS_TRANSACTIONS,
            "withdrawal_outliers": monitoring.WITHDRAWAL_OUTLIERS,
            "monthly_behaviour_shifts": monitoring.MONTHLY_BEHAVIOUR_SHIFTS,
            "kpi_dashboard": reports.KPI_DASHBOARD,
        }.items(),
        start=1,
    )
)

RUN_LEDGER_END_TO_END = _UNION_ALL.join(
    f"""SELECT '{stage}' AS stage, (SELECT count(*) FROM bank_users) AS user_count, count(*) AS account_count,
       (SELECT count(*) FROM bank_transactions)
           + (SELECT count(*) FROM {REQUESTS} WHERE valid AND {is_posted}) AS txn_count,
       (SELECT count(*) FROM audit_logs) + (SELECT count(*) FROM {REQUESTS} WHERE valid AND {is_posted}) AS audit_count,
       (SELECT coalesce(sum(amount), 0) FROM bank_transactions)
           + (SELECT coalesce(sum(amount), 0) FROM {REQUESTS} WHERE valid AND {is_posted}) AS total_amount,
       coalesce(sum(balance + moved), 0) AS total_balance,
       count(*) FILTER (balance + moved < -overdrawn_limit) AS overdrawn_accounts
FROM (
    SELECT *, (SELECT coalesce(sum(delta), 0) FROM {TRANSFER_LEGS} l WHERE l.account_id = a.id AND {is_posted}) AS moved
    FROM bank_accounts a
)"""
    for stage, is_posted in (("loaded", "false"), ("posted", "true"))
)

_LIVE_TRANSACTIONS = f"""
    SELECT account_id, type_id, amount, transaction_date FROM bank_transactions
    UNION ALL SELECT account_id, type_id, amount, transaction_date FROM {VALID_TRANSACTION_LINES}
    UNION ALL SELECT source_account_id, 3, amount, requested_at FROM {REQUESTS} WHERE valid
"""

SERVE_REPORTS_FROM_LIVE_LEDGER = f"WITH live_transactions AS ({_LIVE_TRANSACTIONS})" + _UNION_ALL.join(
    f"""
SELECT '{stage}' AS stage, '{report}' AS report, {key_column}::VARCHAR AS subject, txn_count, total_amount
FROM ({sql.replace("bank_transactions", table)})
"""
    for stage, table in (
        ("stored", "bank_transactions"),
        ("current", "live_transactions"),
    )
    for report, key_column, sql in (
        ("top_depositors", "user_id", reports.TOP_DEPOSITORS),
        ("top_customers_by_volume", "user_id", reports.TOP_CUSTOMERS_BY_VOLUME),
        ("monthly_deposit_trend", "month", reports.MONTHLY_DEPOSIT_TREND),
    )
)
