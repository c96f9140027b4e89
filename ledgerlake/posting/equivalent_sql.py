"""DuckDB SQL equivalents of each posting job's output on a new store, using views named after the tables."""

from ledgerlake.functions.equivalent_sql import TYPE_NAME
from ledgerlake.sources.equivalent_sql import (
    VALID_TRANSACTION_LINES,
    TRANSFER_LEGS,
    REQUESTS,
)

POST_TRANSFERS = f"""
SELECT a.id AS account_id, iban, balance AS balance_before, coalesce(sum(debit), 0) AS debited,
       coalesce(sum(credit), 0) AS credited, balance - debited + credited AS balance_after,
       count(debit) + (SELECT count(*) FROM bank_transactions t WHERE t.account_id = a.id) AS txn_count
FROM bank_accounts a LEFT JOIN {TRANSFER_LEGS} l ON l.account_id = a.id GROUP BY a.id, iban, balance
"""

JOURNAL_TRANSFERS = f"""
SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM bank_transactions) + row_number() OVER (ORDER BY request_id) AS transaction_id,
       (SELECT coalesce(max(id), 0) FROM audit_logs) + row_number() OVER (ORDER BY request_id) AS audit_id,
       source_account_id AS account_id, 3::BIGINT AS type_id, initiator_user_id AS user_id, 'TRANSFER' AS audit_type,
       amount, requested_at AS transaction_date
FROM {REQUESTS} WHERE valid
"""

PREVIEW_POSTINGS = f"""
SELECT account_id, balance AS stored_balance, sum(l.delta) AS delta, balance + sum(l.delta) AS projected_balance,
       projected_balance < -overdrawn_limit AS would_breach
FROM {TRANSFER_LEGS} l JOIN bank_accounts a ON a.id = l.account_id GROUP BY account_id, balance, overdrawn_limit
"""

SCREEN_TRANSFER_BATCHES = f"""
WITH breaches AS (
    SELECT batch_id FROM {TRANSFER_LEGS} l JOIN bank_accounts a ON a.id = l.account_id
    GROUP BY batch_id, account_id, balance, overdrawn_limit
    HAVING sum(delta) < 0 AND balance + sum(delta) < -overdrawn_limit
)
SELECT *, if(invalid_count > 0, 'invalid', if(breach_count > 0, 'overdraft', 'accepted')) AS decision
FROM (
    SELECT batch_id, count(*) AS request_count, count(*) FILTER (NOT valid) AS invalid_count,
           coalesce(sum(amount) FILTER (valid), 0) AS valid_amount,
           (SELECT count(*) FROM breaches b WHERE b.batch_id = r.batch_id) AS breach_count
    FROM {REQUESTS} r GROUP BY batch_id
)
"""

INTERBANK_SETTLEMENT = f"""
SELECT requested_at::DATE AS settlement_date, least(s.bank_id, d.bank_id) AS bank_a,
       greatest(s.bank_id, d.bank_id) AS bank_b, count(*) AS request_count,
       coalesce(sum(amount) FILTER (s.bank_id < d.bank_id), 0) AS a_to_b,
       coalesce(sum(amount) FILTER (s.bank_id > d.bank_id), 0) AS b_to_a, a_to_b - b_to_a AS net_amount
FROM {REQUESTS} JOIN bank_accounts s ON s.id = source_account_id JOIN bank_accounts d ON d.id = dest_account_id
WHERE valid AND s.bank_id != d.bank_id GROUP BY settlement_date, bank_a, bank_b
"""

APPLY_BALANCE_DELTAS = f"""
SELECT a.id AS account_id, balance AS balance_before, count(line_id) AS posting_count,
       coalesce(sum(if(type_id = 2, amount, -amount)), 0) AS delta, balance + delta AS balance_after
FROM bank_accounts a LEFT JOIN {VALID_TRANSACTION_LINES} l ON l.account_id = a.id GROUP BY a.id, balance
"""

APPEND_AUDIT = f"""
SELECT line_id, (SELECT coalesce(max(id), 0) FROM audit_logs) + row_number() OVER (ORDER BY line_id) AS id,
       owner AS user_id, upper({TYPE_NAME}) AS type, amount, transaction_date
FROM {VALID_TRANSACTION_LINES} l JOIN bank_accounts a ON a.id = l.account_id
"""

REVALUE_HOLDINGS = """
WITH refreshed AS (
    SELECT h.id, account_id, stock_market_id, nb_shares, s.stock_name, s.unit_value,
           round(nb_shares * s.unit_value::DECIMAL(25,4), 2) AS total_stock_value
    FROM holdings h JOIN stock_market s ON s.id = stock_market_id
    UNION ALL BY NAME
    SELECT * FROM holdings WHERE stock_market_id NOT IN (SELECT id FROM stock_market)
)
SELECT r.*, (r.stock_name, r.unit_value, r.total_stock_value)
           != (h.stock_name, h.unit_value, h.total_stock_value) AS changed,
       if(r.account_id IN (SELECT id FROM bank_accounts),
          sum(r.total_stock_value) OVER (PARTITION BY r.account_id), NULL) AS account_stock_value
FROM refreshed r JOIN holdings h ON h.id = r.id
"""
