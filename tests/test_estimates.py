"""Test that sketch-based reports match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerlake import Ledger
from ledgerlake.functions.equivalent_sql import MONTH
from ledgerlake.reports.estimates import (
    QUANTILES,
    approx_active_customers,
    approx_amount_percentiles,
    approx_frequent_payees,
)
from ledgerlake.sources.equivalent_sql import TRANSACTIONS_WITH_ACCOUNT
from tests.support import run_sql, collect_tuples

parametrize_ledgers = pytest.mark.parametrize(
    "folder", ["large_sample", "awkward", "empty"], indirect=True
)


def index_by_first_two_columns(result):
    return {row[:2]: row[2:] for row in collect_tuples(result)}


@parametrize_ledgers
def test_active_customers(spark, folder):
    exact_sql = f"""
        WITH activity AS (SELECT bank_id, date_trunc('month', transaction_date) AS start, owner, count(*) AS n
                          FROM {TRANSACTIONS_WITH_ACCOUNT} GROUP BY ALL)
        SELECT m.bank_id, strftime(m.start, '%Y-%m') AS month, sum(n) FILTER (a.start = m.start) AS txn_count,
               count(*) FILTER (a.start = m.start) AS monthly, count(DISTINCT owner) AS yearly
        FROM (SELECT DISTINCT bank_id, start FROM activity) m
        JOIN activity a ON a.bank_id = m.bank_id AND a.start BETWEEN m.start - INTERVAL 11 MONTH AND m.start
        GROUP BY ALL"""
    expected = index_by_first_two_columns(run_sql(folder, exact_sql))
    actual = index_by_first_two_columns(approx_active_customers(spark, folder))
    assert actual.keys() == expected.keys()
    for key, (txn_count, *customer_counts) in actual.items():
        assert txn_count == expected[key][0]
        assert customer_counts == pytest.approx(expected[key][1:], rel=0.05, abs=2)


@parametrize_ledgers
def test_amount_percentiles(spark, folder):
    exact_sql = f"""SELECT type_id, {MONTH}, list(amount ORDER BY amount) FROM bank_transactions
                WHERE type_id IN (1, 2, 3) GROUP BY ALL"""
    expected = index_by_first_two_columns(run_sql(folder, exact_sql))
    actual = index_by_first_two_columns(approx_amount_percentiles(spark, folder))
    assert actual.keys() == expected.keys()
    for key, (n, large_count, *estimates) in actual.items():
        (amounts,) = expected[key]
        assert (n, large_count) == (
            len(amounts),
            len(amounts) - bisect_right(amounts, 5000),
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.0005) * n + 1
                and upper_rank >= (quantile - 0.0005) * n - 1
            )


@parametrize_ledgers
def test_frequent_payees(spark, folder):
    exact_sql = f"""SELECT {MONTH} AS month, user_destination_id, sum(count(*)) OVER (PARTITION BY month)::BIGINT, count(*)
                FROM transaction_details WHERE kind = 'transfer' AND user_destination_id IS NOT NULL GROUP BY 1, 2"""
    expected = index_by_first_two_columns(run_sql(folder, exact_sql))
    actual = index_by_first_two_columns(approx_frequent_payees(spark, folder))
    assert actual.keys() >= {
        key for key, (n, exact_count) in expected.items() if exact_count >= 0.002 * n
    }
    for key, (month_count, estimate) in actual.items():
        n, exact_count = expected[key]
        assert (
            month_count == n
            and exact_count >= 0.001 * n
            and abs(estimate - exact_count) <= 0.001 * n
        )


def test_frequent_payees_when_cardinality_exceeds_sketch_capacity(spark):
    recipient_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS user_destination_id"
    details_df = spark.range(400_000).selectExpr(
        "'transfer' AS kind",
        recipient_expr,
        "TIMESTAMP_NTZ '2024-01-01' AS transaction_date",
    )
    (payee,) = approx_frequent_payees(
        spark, Ledger(spark, tables={"transaction_details": details_df})
    ).collect()
    assert payee.recipient_id == -1 and payee.transfer_count == pytest.approx(
        800, abs=400
    )
