"""DuckDB SQL equivalents of the network reports, written against views named after the source tables."""

from ledgerlake.sources.equivalent_sql import TRANSACTIONS_WITH_CUSTOMER

TRANSFERS = f"""(
    SELECT t.id AS transaction_id, owner AS sender_id, user_destination_id AS recipient_id,
           t.amount, t.transaction_date, fraud_label
    FROM {TRANSACTIONS_WITH_CUSTOMER} t
    JOIN (SELECT DISTINCT ON (transaction_id) * FROM transaction_details WHERE kind = 'transfer' ORDER BY id) d
      ON d.transaction_id = t.id
    WHERE type_id = 3 AND user_destination_id IN (SELECT id FROM bank_users) AND user_destination_id != owner
)"""

TRANSFER_COUNTERPARTIES = f"""
WITH links AS (
    SELECT sender_id, recipient_id, count(*) AS transfer_count, sum(amount) AS total_amount,
           min(transaction_date) AS first_at, max(transaction_date) AS last_at
    FROM {TRANSFERS} GROUP BY ALL
)
SELECT l.*, coalesce(back.total_amount, 0) AS returned_amount
FROM links l LEFT JOIN links back ON back.sender_id = l.recipient_id AND back.recipient_id = l.sender_id
"""

CIRCULAR_TRANSFERS = f"""
WITH links AS (SELECT sender_id, recipient_id, sum(amount) AS total FROM {TRANSFERS} GROUP BY ALL HAVING total > 5000)
SELECT a.sender_id AS user_a, b.sender_id AS user_b, c.sender_id AS user_c,
       a.total AS a_to_b, b.total AS b_to_c, c.total AS c_to_a, least(a.total, b.total, c.total) AS circulated_amount
FROM links a
JOIN links b ON b.sender_id = a.recipient_id
JOIN links c ON c.sender_id = b.recipient_id AND c.recipient_id = a.sender_id
WHERE a.sender_id < least(b.sender_id, c.sender_id)
"""

TRACE_FRAUD_PROCEEDS = f"""
WITH RECURSIVE transfers AS MATERIALIZED (FROM {TRANSFERS} WHERE amount > 0),
traced AS (
    SELECT *, 0 AS hop FROM transfers WHERE fraud_label = 1
    UNION
    SELECT t.*, hop + 1 FROM traced r JOIN transfers t ON t.sender_id = r.recipient_id
    WHERE t.transaction_date > r.transaction_date AND t.transaction_date <= r.transaction_date + INTERVAL 72 HOUR
)
SELECT transaction_id, sender_id, recipient_id, amount, transaction_date, min(hop) AS hop FROM traced GROUP BY ALL
"""
