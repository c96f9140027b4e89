"""DuckDB reference queries for the checks and reconciliations, run against views named after the tables."""

from ledgerlake.functions.equivalent_sql import AUDIT_TYPE_ID, TYPE_NAME, normalize_text
from ledgerlake.sources.equivalent_sql import FEED_LINES, decimal

_UNION_ALL = "\nUNION ALL\n"

CHECK_NOT_NULL = f"""
WITH targets (target, required, defaulted) AS (VALUES
    ('bank_users', ['name', 'email'], ['start_date']),
    ('bank_accounts', ['owner', 'bank_id', 'iban'],
        ['status', 'start_date', 'transfer_limit', 'withdrawal_limit', 'overdrawn_limit', 'balance', 'stock_value']),
    ('bank_cards', ['number', 'account_id', 'type'],
        ['deposit_limit', 'withdrawal_limit', 'payment_limit', 'transaction_country_rate']),
    ('bank_transactions', ['account_id', 'type_id', 'amount'], ['transaction_date']),
    ('stock_market', ['id', 'stock_name', 'unit_value'], ['evolution_daily'])
)
SELECT target AS table_name, rule, line_id AS row_id
FROM (
    SELECT *, unnest(if(doc IS NULL, ['payload'], required || defaulted)) AS rule
    FROM {FEED_LINES} JOIN targets USING (target)
)
WHERE doc IS NULL OR ((doc ->> rule) IS NULL AND list_contains(required || json_keys(doc), rule))
"""

CHECK_TYPE_BOUNDS = f"""
SELECT target AS table_name, rule, line_id AS row_id, CASE
    WHEN length(sent) > max_length THEN 'too_long'
    WHEN fits IS NOT NULL AND NOT regexp_full_match(sent, '-?[0-9]+([.][0-9]+)?') THEN 'not_a_number'
    WHEN NOT fits THEN 'out_of_range'
END AS problem
FROM (
    SELECT *, doc ->> rule AS sent,
           CASE rule WHEN 'name' THEN 150 WHEN 'email' THEN 255 WHEN 'phone_number' THEN 20 WHEN 'address' THEN 255
                WHEN 'status' THEN 20 WHEN 'iban' THEN 34 WHEN 'number' THEN 20 WHEN 'type' THEN 30
                WHEN 'stock_name' THEN 100 END AS max_length,
           CASE WHEN rule IN ('amount', 'balance', 'stock_value', 'transfer_limit', 'withdrawal_limit',
                              'overdrawn_limit', 'deposit_limit', 'payment_limit') THEN {decimal(15, 2)} IS NOT NULL
                WHEN rule = 'unit_value' THEN {decimal(15, 4)} IS NOT NULL
                WHEN rule IN ('evolution_daily', 'transaction_country_rate') THEN {decimal(10, 4)} IS NOT NULL
           END AS fits
    FROM (SELECT *, unnest(json_keys(doc)) AS rule FROM {FEED_LINES})
)
WHERE sent IS NOT NULL AND problem IS NOT NULL
""".replace("@", "sent")

_MAX_LENGTHS = {
    "bank_users": {"name": 150, "email": 255, "phone_number": 20, "address": 255},
    "bank_accounts": {"status": 20, "iban": 34},
    "bank_cards": {"number": 20, "type": 30},
    "holdings": {"stock_name": 100},
    "transaction_details": {"reference": 100},
    "audit_logs": {"type": 50},
    "banks": {"name": 100, "currency": 10},
    "countries": {"name": 100, "currency": 10},
    "stock_market": {"stock_name": 100},
}

CHECK_DOMAIN = _UNION_ALL.join(
    [
        "SELECT 'bank_users' AS table_name, 'sex' AS rule, id AS row_id, sex AS value "
        f"FROM bank_users WHERE {normalize_text('sex')} NOT IN ('m', 'f', 'o')",
        *(
            f"SELECT '{table}', '{column}', id, {column} FROM {table} WHERE length({column}) > {length}"
            for table, lengths in _MAX_LENGTHS.items()
            for column, length in lengths.items()
        ),
    ]
)

CHECK_UNIQUE = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS rule, id AS row_id,
       min(id) OVER (PARTITION BY {key}) AS first_id, count(*) OVER (PARTITION BY {key}) AS group_size
FROM {table} WHERE {column} IS NOT NULL QUALIFY group_size > 1"""
    for table, column, key in [
        ("bank_users", "email", normalize_text("email")),
        ("bank_accounts", "iban", normalize_text("iban")),
        ("bank_cards", "number", normalize_text("number")),
        ("transaction_details", "reference", normalize_text("reference")),
        ("transaction_details", "transaction_id", "transaction_id, kind"),
    ]
)

CHECK_FOREIGN_KEYS = "WITH types (id) AS (VALUES (1), (2), (3))\n" + _UNION_ALL.join(
    f"SELECT '{table}' AS table_name, '{column}' AS rule, id AS row_id, {column} AS missing_id "
    f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"
    for table, column, parent in [
        ("banks", "country_id", "countries"),
        ("bank_accounts", "owner", "bank_users"),
        ("bank_accounts", "bank_id", "banks"),
        ("bank_cards", "account_id", "bank_accounts"),
        ("bank_cards", "country_id", "countries"),
        ("holdings", "account_id", "bank_accounts"),
        ("holdings", "stock_market_id", "stock_market"),
        ("bank_transactions", "account_id", "bank_accounts"),
        ("bank_transactions", "type_id", "types"),
        ("transaction_details", "transaction_id", "bank_transactions"),
        ("transaction_details", "user_destination_id", "bank_users"),
        ("audit_logs", "user_id", "bank_users"),
    ]
)

RECONCILE_TRANSACTION_DETAILS = f"""
SELECT t.id AS transaction_id, type_id, t.amount, t.transaction_date,
       count(d.id) OVER (PARTITION BY t.id) AS detail_count,
       CASE WHEN detail_count = 0 THEN 'missing' WHEN detail_count > 1 THEN 'multiple'
            WHEN kind IS DISTINCT FROM lower({TYPE_NAME}) THEN 'wrong_type'
            WHEN d.amount != t.amount THEN 'amount_differs'
            WHEN d.transaction_date != t.transaction_date THEN 'date_differs' ELSE 'ok' END AS status,
       rate, reference, user_destination_id
FROM bank_transactions t LEFT JOIN transaction_details d ON d.transaction_id = t.id
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY d.id) = 1
"""

CARD_CURRENT_RATES = """
SELECT k.id AS card_id, account_id, country_id, transaction_date, transaction_country_rate AS historical_rate,
       name AS country_name, withdrawal_rate AS current_rate, withdrawal_rate - transaction_country_rate AS rate_change
FROM bank_cards k LEFT JOIN countries c ON c.id = k.country_id
"""

RECONCILE_AUDIT = f"""
WITH booked AS (
    SELECT t.id AS transaction_id, owner AS owner_id, type_id, amount, transaction_date, owner AS user_id,
           row_number() OVER (PARTITION BY type_id, amount, transaction_date, owner ORDER BY t.id) AS n
    FROM bank_transactions t LEFT JOIN bank_accounts a ON a.id = t.account_id WHERE type_id IN (1, 2, 3)
),
logged AS (
    SELECT id AS audit_id, user_id AS initiator_id, type_id, amount, transaction_date, user_id,
           row_number() OVER (PARTITION BY type_id, amount, transaction_date, user_id ORDER BY id) AS n
    FROM (SELECT *, {AUDIT_TYPE_ID} AS type_id FROM audit_logs) WHERE type_id IS NOT NULL
),
by_owner AS (SELECT * FROM booked JOIN logged USING (type_id, amount, transaction_date, user_id, n))
SELECT transaction_id, owner_id, audit_id, initiator_id, type_id, amount, transaction_date, 'by_owner' AS status
FROM by_owner
UNION ALL
SELECT transaction_id, owner_id, audit_id, initiator_id, type_id, amount, transaction_date,
       CASE WHEN audit_id IS NULL THEN 'unaudited' WHEN transaction_id IS NULL THEN 'no_transaction' ELSE 'by_other' END
FROM (
    SELECT *, row_number() OVER (PARTITION BY type_id, amount, transaction_date ORDER BY transaction_id) AS m
    FROM booked ANTI JOIN by_owner USING (transaction_id)
) FULL JOIN (
    SELECT *, row_number() OVER (PARTITION BY type_id, amount, transaction_date ORDER BY audit_id) AS m
    FROM logged ANTI JOIN by_owner USING (audit_id)
) USING (type_id, amount, transaction_date, m)
"""

BANK_INTEGRITY_SCORECARD = f"""
SELECT bank_id, count(DISTINCT a.id) AS account_count,
       count(DISTINCT a.id) FILTER (owner NOT IN (SELECT id FROM bank_users)) AS ownerless_accounts,
       count(DISTINCT a.id) FILTER (balance < -overdrawn_limit) AS overdrawn_accounts,
       count(DISTINCT a.id) FILTER (
           stock_value != (SELECT coalesce(sum(total_stock_value), 0) FROM holdings h WHERE h.account_id = a.id)
       ) AS misvalued_accounts,
       count(t.id) AS txn_count,
       count(t.id) FILTER (t.id NOT IN (SELECT transaction_id FROM transaction_details)) AS undetailed_txns,
       count(t.id) FILTER (NOT EXISTS (
           SELECT 1 FROM audit_logs l
           WHERE {AUDIT_TYPE_ID} = t.type_id AND l.amount = t.amount AND l.transaction_date = t.transaction_date
       )) AS unaudited_txns
FROM bank_accounts a LEFT JOIN bank_transactions t ON t.account_id = a.id GROUP BY bank_id
"""

THIRD_PARTY_INITIATORS = f"""
SELECT initiator_id, count(DISTINCT owner_id) AS owner_count, count(*) AS txn_count, sum(amount) AS total_amount,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM ({RECONCILE_AUDIT}) WHERE initiator_id != owner_id GROUP BY initiator_id
"""

REPAIR_TRANSACTION_DETAILS = f"""
WITH due AS (
    SELECT *, lower({TYPE_NAME}) AS kind,
           (SELECT min(d.id) FROM transaction_details d
            WHERE transaction_id = t.id AND d.kind = lower({TYPE_NAME})) AS kept
    FROM bank_transactions t WHERE type_id IN (1, 2, 3)
)
SELECT d.transaction_id, d.id AS detail_id,
       CASE WHEN kept IS NULL THEN 'removed'
            WHEN d.amount = t.amount AND d.transaction_date = t.transaction_date THEN 'kept'
            ELSE 'corrected' END AS action,
       d.kind, coalesce(t.amount, d.amount) AS amount, rate,
       coalesce(t.transaction_date, d.transaction_date) AS transaction_date
FROM transaction_details d LEFT JOIN due t ON kept = d.id
UNION ALL
SELECT id, (SELECT coalesce(max(id), 0) FROM transaction_details) + row_number() OVER (ORDER BY id), 'created', kind,
       amount, if(type_id = 1, 1, NULL)::DECIMAL(10,4), transaction_date
FROM due WHERE kept IS NULL AND type_id != 3
UNION ALL
SELECT id, NULL, 'unrepairable', kind, amount, NULL, transaction_date FROM due WHERE kept IS NULL AND type_id = 3
"""

_FIRST_NON_NULL_AGGREGATES = ", ".join(
    f"first({name} ORDER BY id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("sex", "age", "phone_number", "address")
)

MERGE_DUPLICATE_CUSTOMERS = f"""
SELECT min(id) AS user_id, first(name ORDER BY id) AS name, first(email ORDER BY id) AS email,
       min(start_date) AS start_date, {_FIRST_NON_NULL_AGGREGATES}, count(*) AS group_size, sum(accounts)::BIGINT AS account_count,
       coalesce(sum(owned), 0) AS wealth, sum(details)::BIGINT AS received_count, sum(audits)::BIGINT AS audit_count
FROM (
    SELECT *, {normalize_text("email")} AS key,
           (SELECT count(*) FROM bank_accounts WHERE owner = u.id) AS accounts,
           (SELECT sum(balance + stock_value) FROM bank_accounts WHERE owner = u.id) AS owned,
           (SELECT count(*) FROM transaction_details WHERE user_destination_id = u.id) AS details,
           (SELECT count(*) FROM audit_logs WHERE user_id = u.id) AS audits
    FROM bank_users u
) GROUP BY key
"""
