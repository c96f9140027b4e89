"""DuckDB SQL equivalents of the detectors, written against views named after the source tables."""

from ledgerlake.functions.equivalent_sql import (
    TYPE_NAME,
    VOLUME_AGGREGATES,
    cents,
    ratio,
)
from ledgerlake.sources.equivalent_sql import (
    TRANSACTIONS_WITH_ACCOUNT,
    TRANSACTIONS_WITH_CUSTOMER,
    REQUESTS,
)

RULE_ALERTS = f"""(
    SELECT *, id AS transaction_id, coalesce(
        if(amount > 5000, 'large_amount', NULL),
        if(type_id = 1 AND 5 * amount > 4 * withdrawal_limit, 'near_withdrawal_limit', NULL),
        if(type_id = 3 AND 5 * amount > 4 * transfer_limit, 'near_transfer_limit', NULL)
    ) AS reason
    FROM {TRANSACTIONS_WITH_CUSTOMER} WHERE type_id IN (1, 2, 3) AND reason IS NOT NULL
)"""

SUSPICIOUS_TRANSACTIONS = f"""
SELECT transaction_id, name AS user_name, email, iban, {TYPE_NAME} AS txn_type, amount, transaction_date, reason
FROM {RULE_ALERTS} ORDER BY amount DESC, transaction_id
"""

FRAUD_RULE_BACKTEST = f"""
SELECT * EXCLUDE all_fraud, {ratio("100 * fraud_count", "labelled_count")} AS hit_pct,
       {ratio("100 * fraud_count", "all_fraud")} AS fraud_share_pct
FROM (
    SELECT {TYPE_NAME} AS txn_type, coalesce(reason, 'none') AS reason, count(*) AS txn_count,
           count(*) FILTER (fraud_label IN (0, 1)) AS labelled_count, count(*) FILTER (fraud_label = 1) AS fraud_count,
           sum(fraud_count) OVER (PARTITION BY type_id) AS all_fraud
    FROM {TRANSACTIONS_WITH_CUSTOMER} LEFT JOIN (SELECT id, reason FROM {RULE_ALERTS}) USING (id)
    WHERE type_id IN (1, 2, 3) GROUP BY type_id, reason
)
"""

CARD_LIMIT_CONFLICTS = """
FROM (
    SELECT c.id AS card_id, unnest([
               if(c.withdrawal_limit > a.withdrawal_limit, 'above_account_limit', NULL),
               if(c.withdrawal_limit > b.withdrawal_limit, 'above_bank_limit', NULL),
               if(lower(trim(status, ' ')) != 'active', 'account_not_active', NULL)
           ]) AS warning, account_id, status,
           c.withdrawal_limit AS card_limit, a.withdrawal_limit AS account_limit, b.withdrawal_limit AS bank_limit
    FROM bank_cards c JOIN bank_accounts a ON a.id = account_id LEFT JOIN banks b ON b.id = bank_id
)
WHERE warning IS NOT NULL
"""

PENDING_TRANSFER_WARNINGS = f"""
FROM (
    SELECT request_id, unnest([
               if(amount > s.transfer_limit, 'above_transfer_limit', NULL),
               if(lower(trim(s.status, ' ')) != 'active', 'source_not_active', NULL),
               if(lower(trim(d.status, ' ')) != 'active', 'destination_not_active', NULL),
               if(initiator_user_id != s.owner, 'not_started_by_owner', NULL)
           ]) AS warning, source_account_id, dest_account_id, amount
    FROM {REQUESTS} JOIN bank_accounts s ON s.id = source_account_id JOIN bank_accounts d ON d.id = dest_account_id
    WHERE valid
)
WHERE warning IS NOT NULL
"""

DAILY_LIMIT_BREACHES = f"""
SELECT account_id, transaction_date::DATE AS txn_day, rule, {VOLUME_AGGREGATES}, limit_amount, sum(amount) - limit_amount AS excess
FROM (
    SELECT *, 'account_withdrawal' AS rule, withdrawal_limit AS limit_amount FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id = 1
    UNION ALL
    SELECT t.*, 'bank_withdrawal', b.withdrawal_limit FROM {TRANSACTIONS_WITH_ACCOUNT} t JOIN banks b ON b.id = bank_id WHERE type_id = 1
    UNION ALL
    SELECT *, 'account_transfer', transfer_limit FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id = 3
)
GROUP BY account_id, txn_day, rule, limit_amount HAVING sum(amount) > limit_amount
"""


def _build_withdrawal_scores_sql(transactions_sql: str, window_frame: str) -> str:
    """Build a subquery of withdrawals with integer ``lead`` and ``spread``, where z-score = lead / sqrt(spread)."""
    return f"""(
    SELECT *, id AS transaction_id, owner AS user_id, count(*) OVER peers AS n, sum(x) OVER peers AS s,
           n * x - s AS lead, n * sum(x * x) OVER peers - s * s AS spread
    FROM (SELECT *, {cents("amount")} AS x FROM {transactions_sql} WHERE type_id = 1)
    WINDOW peers AS (PARTITION BY owner {window_frame})
)"""


_IS_ABNORMAL = "lead > 0 AND lead * lead > 4 * spread"
_SEVERITY = "if(lead * lead > 9 * spread, 'critical', 'abnormal')"

WITHDRAWAL_OUTLIERS = f"""
SELECT transaction_id, user_id, name, amount, transaction_date, {ratio("s", "100 * n")} AS user_mean,
       round(sqrt(spread) / n / 100, 2) AS user_stddev, round(lead / sqrt(nullif(spread, 0)), 2) AS z_score,
       if(spread = 0, 'undetermined', {_SEVERITY}) AS alert
FROM {_build_withdrawal_scores_sql(TRANSACTIONS_WITH_CUSTOMER, "")} WHERE spread = 0 OR ({_IS_ABNORMAL})
ORDER BY z_score DESC NULLS LAST, transaction_id
"""

WITHDRAWAL_OUTLIERS_TO_DATE = f"""
SELECT transaction_id, user_id, amount, transaction_date, n AS prior_count, s / n / 100 AS prior_mean,
       sqrt(spread) / n / 100 AS prior_stddev, lead / sqrt(spread) AS z_score, {_SEVERITY} AS alert
FROM {_build_withdrawal_scores_sql(TRANSACTIONS_WITH_ACCOUNT, "ORDER BY transaction_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")}
WHERE n >= 5 AND spread > 0 AND {_IS_ABNORMAL}
"""

MONTHLY_BEHAVIOUR_SHIFTS = f"""
WITH months AS (
    SELECT owner AS user_id, name, date_trunc('month', transaction_date) AS start, {TYPE_NAME} AS txn_type, {VOLUME_AGGREGATES}
    FROM {TRANSACTIONS_WITH_CUSTOMER} WHERE type_id IN (1, 2, 3) GROUP BY ALL
),
changes AS (
    SELECT m.user_id, m.name, year(m.start)::INT AS year, month(m.start)::INT AS month, m.txn_type,
           m.txn_count, m.total_amount, {ratio("100 * (m.txn_count - p.txn_count)", "p.txn_count")} AS count_change_pct,
           {ratio("100 * (m.total_amount - p.total_amount)", "greatest(p.total_amount, 0)")} AS volume_change_pct
    FROM months m ASOF JOIN months p ON p.user_id = m.user_id AND p.txn_type = m.txn_type AND p.start < m.start
)
SELECT *, coalesce(
    if(abs(count_change_pct) > 200, 'critical_count', NULL), if(abs(volume_change_pct) > 300, 'critical_volume', NULL),
    if(abs(count_change_pct) > 100, 'warning_count', NULL), if(abs(volume_change_pct) > 150, 'warning_volume', NULL)
) AS alert
FROM changes WHERE alert IS NOT NULL ORDER BY abs(volume_change_pct) DESC NULLS LAST, user_id, year, month, txn_type
"""

FRAUD_CASE_LIST = f"""
SELECT user_id, name, count(*) FILTER (detector = 'rule') AS rule_hits,
       count(*) FILTER (detector = 'outlier') AS outlier_hits, count(*) FILTER (detector = 'shift') AS shift_hits,
       count(DISTINCT detector)::INT AS detectors
FROM (
    SELECT owner AS user_id, name, 'rule' AS detector FROM {RULE_ALERTS}
    UNION ALL SELECT user_id, name, 'outlier' FROM ({WITHDRAWAL_OUTLIERS}) WHERE alert != 'undetermined'
    UNION ALL SELECT user_id, name, 'shift' FROM ({MONTHLY_BEHAVIOUR_SHIFTS})
)
GROUP BY ALL
"""

DUPLICATE_POSTINGS = """
SELECT id AS transaction_id, lag(id) OVER alike AS previous_id, account_id, type_id, amount, transaction_date
FROM bank_transactions
WINDOW alike AS (PARTITION BY account_id, type_id, amount ORDER BY transaction_date, id)
QUALIFY transaction_date <= lag(transaction_date) OVER alike + INTERVAL 60 SECOND
"""

PASS_THROUGH_ALERTS = """
SELECT o.id AS transaction_id, o.account_id, o.type_id, o.amount, o.transaction_date,
       d.id AS deposit_id, d.amount AS deposit_amount, d.transaction_date AS deposit_date
FROM (SELECT * FROM bank_transactions WHERE type_id IN (1, 3) AND amount > 0) o
ASOF JOIN (
    SELECT DISTINCT ON (account_id, transaction_date) * FROM bank_transactions
    WHERE type_id = 2 AND amount > 0 ORDER BY id DESC
) d ON d.account_id = o.account_id AND d.transaction_date <= o.transaction_date
WHERE o.transaction_date <= d.transaction_date + INTERVAL 24 HOUR
  AND 5 * o.amount > 4 * d.amount AND o.amount <= d.amount
"""

SPLIT_DEPOSIT_ALERTS = f"""
SELECT id AS transaction_id, owner AS user_id, amount, transaction_date,
       count(*) OVER past_day AS window_count, sum(amount) OVER past_day AS window_total
FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id = 2 AND amount > 0 AND amount <= 5000
WINDOW past_day AS (PARTITION BY owner ORDER BY transaction_date RANGE INTERVAL 24 HOUR PRECEDING)
QUALIFY window_count >= 3 AND window_total > 5000
"""
