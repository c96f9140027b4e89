"""Equivalent DuckDB SQL for each report, run against views named after the tables."""

from ledgerlake.functions.equivalent_sql import (
    MEAN,
    MONTH,
    TOTALS_BY_TYPE,
    VOLUME_AGGREGATES,
    ratio,
)
from ledgerlake.model import ACCOUNTS, TRANSACTIONS, USERS
from ledgerlake.sources.equivalent_sql import (
    TRANSACTIONS_WITH_ACCOUNT,
    TRANSACTIONS_WITH_CUSTOMER,
)

TRANSACTIONS_WITH_OWNER = f"""
SELECT id, account_id, type_id, amount, transaction_date, name FROM {TRANSACTIONS_WITH_CUSTOMER} WHERE type_id = 1
"""

TOP_CUSTOMERS_BY_VOLUME = f"""
SELECT owner AS user_id, name, email, {VOLUME_AGGREGATES}, {MEAN} AS avg_amount,
       rank() OVER (ORDER BY sum(amount) DESC) AS volume_rank
FROM {TRANSACTIONS_WITH_CUSTOMER} GROUP BY owner, name, email ORDER BY volume_rank, user_id LIMIT 10
"""

TOP_DEPOSITORS = f"""
SELECT owner AS user_id, name, email, {VOLUME_AGGREGATES}, max(amount) AS max_amount
FROM {TRANSACTIONS_WITH_CUSTOMER} WHERE type_id = 2 GROUP BY ALL ORDER BY total_amount DESC, user_id LIMIT 10
"""

TOP_CUSTOMERS_PER_BANK = f"""
SELECT *, rank() OVER (PARTITION BY bank_id, month ORDER BY total_amount DESC) AS volume_rank
FROM (
    SELECT bank_id, b.name AS bank_name, {MONTH} AS month, owner AS user_id, o.name, {VOLUME_AGGREGATES}
    FROM {TRANSACTIONS_WITH_CUSTOMER} o JOIN banks b ON b.id = o.bank_id GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY bank_id, month ORDER BY total_amount DESC, user_id) <= 10
"""

CUSTOMER_OVERVIEW = f"""
SELECT u.id AS user_id, u.name,
       (SELECT count(*) FROM bank_accounts WHERE owner = u.id) AS account_count,
       (SELECT count(*) FROM bank_cards JOIN bank_accounts a ON a.id = account_id WHERE a.owner = u.id) AS card_count,
       (SELECT count(*) FROM holdings JOIN bank_accounts a ON a.id = account_id WHERE a.owner = u.id) AS holding_count,
       (SELECT coalesce(sum(balance + stock_value), 0) FROM bank_accounts WHERE owner = u.id) AS wealth,
       count(b.id) AS txn_count, {TOTALS_BY_TYPE}, max(transaction_date) AS last_txn_at
FROM bank_users u LEFT JOIN {TRANSACTIONS_WITH_ACCOUNT} b ON b.owner = u.id GROUP BY u.id, u.name
"""

RANK_ALL_CUSTOMERS = f"""
SELECT *, rank() OVER (ORDER BY total_amount DESC) AS volume_rank,
       rank() OVER (ORDER BY txn_count DESC) AS activity_rank, rank() OVER (ORDER BY wealth DESC) AS wealth_rank
FROM (
    SELECT u.id AS user_id, coalesce(sum(amount), 0) AS total_amount, count(b.id) AS txn_count,
           (SELECT coalesce(sum(balance + stock_value), 0) FROM bank_accounts WHERE owner = u.id) AS wealth
    FROM bank_users u LEFT JOIN {TRANSACTIONS_WITH_ACCOUNT} b ON b.owner = u.id GROUP BY u.id
)
"""

COHORT_ACTIVITY = f"""
SELECT cohort, month, months_since_start, cohort_size, active_customers, total_amount,
       {ratio("100 * active_customers", "cohort_size")} AS active_pct
FROM (
    SELECT strftime(start_date, '%Y-%m') AS cohort, {MONTH} AS month,
           date_diff('month', start_date, transaction_date)::INT AS months_since_start,
           count(DISTINCT owner) AS active_customers, sum(amount) AS total_amount
    FROM {TRANSACTIONS_WITH_CUSTOMER} GROUP BY ALL
)
JOIN (SELECT strftime(start_date, '%Y-%m') AS cohort, count(*) AS cohort_size FROM bank_users GROUP BY ALL)
USING (cohort) WHERE months_since_start >= 0
"""

ACCOUNT_RANKING = """
SELECT *, rank() OVER (ORDER BY wealth DESC) AS wealth_rank, rank() OVER (ORDER BY txn_count DESC) AS activity_rank
FROM (
    SELECT a.id AS account_id, u.name AS owner_name, iban, balance, stock_value, balance + stock_value AS wealth,
           (SELECT count(*) FROM bank_transactions t WHERE t.account_id = a.id) AS txn_count
    FROM bank_accounts a JOIN bank_users u ON u.id = a.owner
)
ORDER BY wealth DESC, account_id LIMIT 10
"""

ACCOUNT_BALANCES = """
SELECT id, iban, balance FROM bank_accounts
WHERE id IN (SELECT source_account_id FROM transfer_requests UNION SELECT dest_account_id FROM transfer_requests)
"""

OVERDRAFT_BREACHES = """
SELECT id AS account_id, owner, iban, balance, overdrawn_limit, -overdrawn_limit - balance AS excess
FROM bank_accounts WHERE balance < -overdrawn_limit
"""

DORMANT_ACCOUNTS = """
SELECT id AS account_id, owner, iban, balance + stock_value AS wealth, last_txn_at,
       (reporting_day - coalesce(last_txn_at::DATE, start_date))::INT AS idle_days
FROM (
    SELECT *, (SELECT max(transaction_date) FROM bank_transactions t WHERE t.account_id = a.id) AS last_txn_at,
           (SELECT max(transaction_date)::DATE FROM bank_transactions) AS reporting_day
    FROM bank_accounts a WHERE lower(trim(status, ' ')) = 'active'
)
WHERE idle_days > 180
"""

ACCOUNT_RUNNING_TOTALS = """
SELECT id AS transaction_id, account_id, transaction_date, if(type_id = 2, amount, -amount) AS signed_amount,
       row_number() OVER history AS entry_number, sum(if(type_id = 2, amount, -amount)) OVER history AS running_total
FROM bank_transactions WHERE type_id IN (1, 2, 3)
WINDOW history AS (PARTITION BY account_id ORDER BY transaction_date, id)
"""

MONTHLY_ACCOUNT_STATEMENTS = f"""
WITH used AS (SELECT *, date_trunc('month', transaction_date) AS start FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id IN (1, 2, 3)),
calendar AS (
    SELECT account_id, iban, unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
    FROM used GROUP BY account_id, iban
),
months AS (
    SELECT account_id, iban, strftime(start, '%Y-%m') AS month, count(id) AS txn_count, {TOTALS_BY_TYPE},
           deposit_total - withdrawal_total - transfer_total AS net_flow
    FROM calendar LEFT JOIN used USING (account_id, iban, start) GROUP BY account_id, iban, start
)
SELECT *, sum(net_flow) OVER (PARTITION BY account_id ORDER BY month) AS cumulative_flow FROM months
"""

MONTHLY_DEPOSIT_TREND = f"""
SELECT *, {ratio("100 * (total_amount - prev_total)", "prev_total")} AS change_pct
FROM (
    SELECT {MONTH} AS month, {VOLUME_AGGREGATES}, {MEAN} AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
           count(DISTINCT owner) AS active_customers, lag(sum(amount)) OVER (ORDER BY {MONTH}) AS prev_total
    FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id = 2 GROUP BY {MONTH}
)
ORDER BY month DESC
"""

KPI_DASHBOARD = f"""
SELECT indicator, value FROM (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT (SELECT count(*) FROM bank_users) AS user_count, (SELECT count(*) FROM bank_accounts) AS account_count,
               {VOLUME_AGGREGATES}, {MEAN} AS avg_amount, sum(if(type_id = 2, amount, 0)) AS deposit_total,
               sum(if(type_id = 1, amount, 0)) AS withdrawal_total, sum(if(type_id = 3, amount, 0)) AS transfer_total,
               count(*) FILTER (amount > 5000) AS large_txn_count
        FROM bank_transactions
    )
) UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS(*)))
"""

VOLUME_BY_CURRENCY_COUNTRY_BANK = f"""
SELECT CASE grouping(country_id, bank_id) WHEN 0 THEN 'bank' WHEN 1 THEN 'country' ELSE 'currency' END AS level,
       month, currency, country_id, bank_id, count(*) AS txn_count, {TOTALS_BY_TYPE},
       count(DISTINCT owner) AS active_customers
FROM (SELECT t.*, {MONTH} AS month, currency, country_id FROM {TRANSACTIONS_WITH_ACCOUNT} t JOIN banks b ON b.id = t.bank_id)
WHERE type_id IN (1, 2, 3) GROUP BY month, currency, ROLLUP (country_id, bank_id)
"""

WITHDRAWAL_RATE_TOTALS = f"""
SELECT bank_id, {MONTH} AS month, b.currency, {VOLUME_AGGREGATES}, count(*) FILTER (rate IS NULL) AS unrated_count,
       round(coalesce(sum(amount::DECIMAL(25,2) * rate), 0), 2) AS at_recorded_rate,
       round(coalesce(sum(amount) FILTER (rate IS NOT NULL), 0) * max(c.withdrawal_rate), 2) AS at_current_rate
FROM {TRANSACTIONS_WITH_ACCOUNT} t
JOIN banks b ON b.id = t.bank_id
LEFT JOIN countries c ON c.id = b.country_id
LEFT JOIN (
    SELECT DISTINCT ON (transaction_id) transaction_id, rate FROM transaction_details
    WHERE kind = 'withdrawal' ORDER BY id
) d ON d.transaction_id = t.id
WHERE type_id = 1 GROUP BY ALL
"""

PORTFOLIO_VALUATION = """
SELECT a.id AS account_id, count(h.id) AS holding_count, a.stock_value AS stored_value,
       coalesce(sum(h.total_stock_value), 0) AS book_value,
       round(coalesce(sum(nb_shares * s.unit_value::DECIMAL(25,4)), 0), 2) AS market_value,
       count(h.id) - count(s.id) AS unpriced_count, market_value - a.stock_value AS difference
FROM bank_accounts a LEFT JOIN holdings h ON h.account_id = a.id LEFT JOIN stock_market s ON s.id = h.stock_market_id
GROUP BY a.id, a.stock_value
"""

STOCK_EXPOSURE = """
SELECT s.id AS stock_id, stock_name, evolution_daily, count(*) FILTER (shares > 0) AS holder_count,
       coalesce(sum(shares), 0)::BIGINT AS total_shares,
       round(total_shares * unit_value::DECIMAL(19,4), 2) AS market_value,
       first(owner ORDER BY shares DESC, owner) FILTER (shares > 0) AS top_holder_id,
       max(shares) FILTER (shares > 0) AS top_holder_shares
FROM stock_market s LEFT JOIN (
    SELECT stock_market_id, owner, sum(nb_shares)::BIGINT AS shares
    FROM holdings JOIN bank_accounts a ON a.id = account_id GROUP BY ALL
) ON stock_market_id = s.id
GROUP BY s.id, stock_name, evolution_daily, unit_value
"""

CUSTOMER_BALANCE_HISTORY = f"""
WITH stored AS (
    SELECT owner AS user_id, sum(balance) AS balance, sum(overdrawn_limit) AS allowed FROM bank_accounts GROUP BY 1
),
moves AS (
    SELECT owner AS user_id, transaction_date::DATE AS day, if(type_id = 2, amount, -amount) AS net, 0 AS received
    FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id IN (1, 2, 3)
    UNION ALL
    SELECT user_destination_id, t.transaction_date::DATE, t.amount, t.amount
    FROM {TRANSACTIONS_WITH_ACCOUNT} t JOIN transaction_details d ON d.transaction_id = t.id AND kind = 'transfer' AND type_id = 3
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY d.id) = 1
),
calendar AS (
    SELECT user_id,
           unnest(generate_series(date_trunc('month', min(day)), last_day(max(day)), INTERVAL 1 DAY))::DATE AS day
    FROM moves GROUP BY user_id
),
days AS (
    SELECT *, balance + net - sum(net) OVER (PARTITION BY user_id ORDER BY day DESC) AS cash
    FROM (
        SELECT user_id, day, coalesce(sum(net), 0) AS net, coalesce(sum(received), 0) AS received
        FROM calendar LEFT JOIN moves USING (user_id, day) GROUP BY user_id, day
    ) JOIN stored USING (user_id)
)
SELECT user_id, strftime(day, '%Y-%m') AS month, sum(received) AS received_total,
       first(cash - net ORDER BY day) AS opening_balance, last(cash ORDER BY day) AS closing_balance,
       min(cash) AS min_balance, {ratio("sum(cash)", "count(*)")} AS avg_balance,
       count(*) FILTER (cash < -allowed)::INT AS breach_days
FROM days GROUP BY user_id, month
"""

RECURRING_PAYMENTS = """
WITH months AS (
    SELECT account_id, type_id, amount, least(day(transaction_date), 28)::INT AS due_day,
           date_trunc('month', transaction_date) AS start, count(*) AS n
    FROM bank_transactions WHERE type_id IN (1, 2, 3) AND amount > 0 GROUP BY ALL
),
marked AS (
    SELECT *, start - INTERVAL 1 MONTH IS DISTINCT FROM lag(start) OVER series AS opens
    FROM months WINDOW series AS (PARTITION BY account_id, type_id, amount, due_day ORDER BY start)
)
SELECT account_id, type_id, amount, due_day, strftime(min(start), '%Y-%m') AS first_month,
       strftime(max(start), '%Y-%m') AS last_month, count(*)::INT AS month_count, sum(n)::BIGINT AS txn_count,
       max(start) + INTERVAL 2 MONTH <= (SELECT max(transaction_date) FROM bank_transactions) AS lapsed
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_id, type_id, amount, due_day ORDER BY start) AS run FROM marked
)
GROUP BY account_id, type_id, amount, due_day, run HAVING count(*) >= 3
"""

PROFILE_COLUMN_SELECTIVITY = "\nUNION ALL\n".join(f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       coalesce(max(matches), 0) AS top_count, count(DISTINCT value) / nullif(count(value), 0) AS selectivity,
       avg(nullif(matches, 0)) AS expected_matches
FROM (SELECT "{column}" AS value, count("{column}") OVER (PARTITION BY "{column}") AS matches FROM {table.name})
""" for table in (USERS, ACCOUNTS, TRANSACTIONS) for column in table.columns)
