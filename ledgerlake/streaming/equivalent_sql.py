"""DuckDB SQL for each streaming job's output after all input is processed, over views named after the tables."""

from ledgerlake.functions.equivalent_sql import (
    AUDIT_TYPE_ID,
    MEAN,
    MONTH,
    TOTALS_BY_TYPE,
    VOLUME_AGGREGATES,
    cents,
)
from ledgerlake.monitoring.equivalent_sql import RULE_ALERTS
from ledgerlake.sources.equivalent_sql import (
    TRANSACTIONS_WITH_ACCOUNT,
    VALID_TRANSACTION_LINES,
    ID_CAST,
    TRANSFER_LEGS,
    validate_lines_sql,
    decimal,
)

STREAM_LOAD_TRANSACTIONS = f"""
SELECT line_id, account_id, type_id, amount, transaction_date FROM {VALID_TRANSACTION_LINES}
"""

STREAM_POST_TRANSFERS = f"""
SELECT a.id AS account_id, count(debit) AS sent_count, count(credit) AS received_count,
       a.balance + coalesce(sum(delta), 0) AS balance
FROM bank_accounts a LEFT JOIN {TRANSFER_LEGS} l ON l.account_id = a.id GROUP BY a.id, a.balance
"""

STREAM_SUSPICIOUS_TRANSACTIONS = f"""
SELECT transaction_id, owner AS user_id, email, iban, amount, transaction_date, reason FROM {RULE_ALERTS}
"""

STREAM_DAILY_KPIS = f"""
SELECT transaction_date::DATE AS txn_day, {VOLUME_AGGREGATES}, {MEAN} AS avg_amount, {TOTALS_BY_TYPE},
       count(*) FILTER (amount > 5000) AS large_txn_count
FROM bank_transactions GROUP BY txn_day
"""

STREAM_MONTHLY_DEPOSITS = f"""
SELECT bank_id, {MONTH} AS month, {VOLUME_AGGREGATES}, min(amount) AS min_amount, max(amount) AS max_amount,
       count(DISTINCT owner) AS active_customers
FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id = 2 GROUP BY ALL
"""

STREAM_AUDIT_GAPS = f"""
SELECT type_id, amount, transaction_date,
       count(*) FILTER (booked) AS txn_count, count(*) FILTER (NOT booked) AS audit_count,
       if(txn_count > audit_count, 'unaudited', 'no_transaction') AS status
FROM (
    SELECT type_id, amount, transaction_date, true AS booked FROM bank_transactions
    UNION ALL
    SELECT {AUDIT_TYPE_ID}, amount, transaction_date, false FROM audit_logs WHERE amount IS NOT NULL
)
WHERE type_id IN (1, 2, 3) GROUP BY type_id, amount, transaction_date HAVING txn_count != audit_count
"""

STREAM_WITHDRAWAL_VELOCITY = f"""
SELECT account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, {VOLUME_AGGREGATES}, withdrawal_limit
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_date) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id = 1 AND amount > 0
)
GROUP BY account_id, window_start, withdrawal_limit HAVING txn_count >= 3 AND total_amount > withdrawal_limit
"""

STREAM_WITHDRAWAL_PROFILES = f"""
SELECT owner AS user_id, count(*) AS txn_count, {MEAN} AS user_mean,
       sqrt(count(*) * sum(x * x) - sum(x) * sum(x)) / count(*) / 100 AS user_stddev, max(amount) AS max_amount,
       max(transaction_date) AS last_at, last(amount ORDER BY transaction_date, id) AS last_amount
FROM (SELECT *, {cents("amount")} AS x FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id = 1) GROUP BY owner
"""

STREAM_ACTIVITY_BURSTS = f"""
SELECT account_id, min(transaction_date) AS first_at, max(transaction_date) AS last_at, {VOLUME_AGGREGATES}
FROM (
    SELECT *, sum(if(transaction_date > previous + INTERVAL 10 MINUTE, 1, 0))
              OVER (PARTITION BY account_id ORDER BY transaction_date) AS burst
    FROM (
        SELECT *, lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date) AS previous
        FROM bank_transactions
    )
)
GROUP BY account_id, burst HAVING txn_count >= 3
"""

STREAM_PORTFOLIO_VALUES = f"""
WITH quotes AS (
    SELECT id, arg_max(unit_value, line_id) AS price
    FROM {validate_lines_sql("stock_market", {"id": ID_CAST, "unit_value": decimal(15, 4)}, {})}
    WHERE outcome = 'loaded' GROUP BY id
)
SELECT account_id, count(*) AS holding_count, round(sum(nb_shares * s.unit_value::DECIMAL(25,4)), 2) AS opening_value,
       round(sum(nb_shares * coalesce(price, s.unit_value)::DECIMAL(25,4)), 2) AS current_value
FROM holdings JOIN stock_market s ON s.id = stock_market_id LEFT JOIN quotes q ON q.id = s.id GROUP BY account_id
"""
