"""DuckDB SQL equivalent of the deposit forecast, over views named after the tables."""

from ledgerlake.sources.equivalent_sql import TRANSACTIONS_WITH_ACCOUNT

DEPOSIT_FORECAST = f"""
WITH totals AS (
    SELECT bank_id, date_diff('month', DATE '2000-01-01', transaction_date) AS x, sum(amount) AS y
    FROM {TRANSACTIONS_WITH_ACCOUNT} WHERE type_id = 2 GROUP BY ALL
),
calendar AS (
    SELECT bank_id, unnest(generate_series(min(x), (SELECT max(x) FROM totals))) AS x FROM totals GROUP BY bank_id
),
trends AS (
    SELECT bank_id, count(*)::INT AS history_months, avg(x) AS mean_x, avg(coalesce(y, 0)) AS mean_y,
           if(count(*) > 1, regr_slope(coalesce(y, 0), x), 0) AS slope, unnest(range(max(x) + 1, max(x) + 4)) AS future
    FROM calendar LEFT JOIN totals USING (bank_id, x) GROUP BY bank_id
)
SELECT bank_id, strftime(DATE '2000-01-01' + to_months(future), '%Y-%m') AS month, history_months,
       mean_y + slope * (future - mean_x) AS forecast_amount
FROM trends
"""
