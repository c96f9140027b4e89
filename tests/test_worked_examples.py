"""Tests for thresholds, ties and gaps in the standard reports, using hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal

from ledgerlake.integrity.reconciliation import reconcile_audit
from ledgerlake.monitoring.outliers import withdrawal_outliers
from ledgerlake.monitoring.rules import suspicious_transactions
from ledgerlake.monitoring.shifts import monthly_behaviour_shifts
from ledgerlake.reports.accounts import (
    account_balances,
    account_ranking,
    overdraft_breaches,
)
from ledgerlake.reports.customers import top_customers_by_volume
from ledgerlake.reports.trends import kpi_dashboard, monthly_deposit_trend
from tests.support import (
    NOON,
    make_account,
    make_transaction,
    collect_tuples,
    make_user,
    write_ledger,
)


def write_example_ledger(ledger_dir, transactions, accounts=None, **tables):
    """Write a ledger from (account_id, type_id, amount[, timestamp]) tuples, creating a user per account owner."""
    accounts = accounts or [make_account(id) for id in {row[0] for row in transactions}]
    return write_ledger(
        ledger_dir,
        bank_users=[make_user(id) for id in {row["owner"] for row in accounts}],
        bank_accounts=accounts,
        bank_transactions=[
            make_transaction(id, *row) for id, row in enumerate(transactions, start=1)
        ],
        **tables,
    )


def test_tied_customers_share_rank_and_top_n_prefers_lower_id(spark, tmp_path):
    ledger_dir = write_example_ledger(
        tmp_path, [(4, 1, 300), (3, 2, 200), (2, 3, 200), (1, 1, 100)]
    )
    assert collect_tuples(
        top_customers_by_volume(spark, ledger_dir), "user_id", "volume_rank"
    ) == [(4, 1), (2, 2), (3, 2), (1, 4)]
    assert collect_tuples(
        top_customers_by_volume(spark, ledger_dir, n=2), "user_id"
    ) == [(4,), (2,)]


def test_customer_volume_aggregates_across_accounts(spark, tmp_path):
    ledger_dir = write_example_ledger(
        tmp_path,
        [(1, 1, "0.01"), (2, 2, "0.02")],
        [make_account(1), make_account(2, owner=1)],
    )
    top_customers = collect_tuples(
        top_customers_by_volume(spark, ledger_dir), "total_amount", "avg_amount"
    )
    assert top_customers == [(Decimal("0.03"), Decimal("0.02"))]


def test_deposit_trend_skips_empty_months_and_change_pct_is_null_after_zero_total(
    spark, tmp_path
):
    ledger_dir = write_example_ledger(
        tmp_path,
        [
            (1, 2, amount, datetime(2024, month, 1))
            for month, amount in [(1, 0), (2, 100), (4, 150)]
        ],
    )
    trend = collect_tuples(
        monthly_deposit_trend(spark, ledger_dir), "month", "prev_total", "change_pct"
    )
    assert trend == [
        ("2024-04", 100, 50),
        ("2024-02", 0, None),
        ("2024-01", None, None),
    ]


def test_activity_rank_is_computed_over_all_accounts_before_limit(spark, tmp_path):
    ledger_dir = write_example_ledger(
        tmp_path,
        [(2, 1, 5), (3, 1, 5)],
        [make_account(1, stock_value=9), make_account(2), make_account(3)],
    )
    assert collect_tuples(
        account_ranking(spark, ledger_dir, n=1),
        "txn_count",
        "wealth_rank",
        "activity_rank",
    ) == [(0, 1, 3)]


def test_rule_thresholds_are_exclusive_and_first_match_takes_precedence(
    spark, tmp_path
):
    transactions = [
        (1, 2, 5000),
        (1, 2, "5000.01"),
        (1, 1, 800),
        (1, 1, "800.01"),
        (1, 1, 6000),
        (1, 3, "0.01"),
        (1, 3, 0),
    ]
    ledger_dir = write_example_ledger(
        tmp_path, transactions, [make_account(1, transfer_limit=0)]
    )
    alerts = collect_tuples(
        suspicious_transactions(spark, ledger_dir), "transaction_id", "reason"
    )
    assert alerts == [
        (5, "large_amount"),
        (2, "large_amount"),
        (4, "near_withdrawal_limit"),
        (6, "near_transfer_limit"),
    ]


def test_outlier_thresholds(spark, tmp_path):
    withdrawals_by_account = {
        1: [10],
        2: [10] * 4 + [110],
        3: [10] * 5 + [110],
        4: [10] * 9 + [110],
        5: [10] * 10 + [110],
        6: [110] * 10 + [10],
    }
    ledger_dir = write_example_ledger(
        tmp_path,
        [
            (id, 1, amount)
            for id, amounts in withdrawals_by_account.items()
            for amount in amounts
        ],
    )
    alerts = collect_tuples(
        withdrawal_outliers(spark, ledger_dir), "user_id", "z_score", "alert"
    )
    assert alerts == [
        (5, 3.16, "critical"),
        (4, 3.0, "abnormal"),
        (3, 2.24, "abnormal"),
        (1, None, "undetermined"),
    ]


def test_behaviour_shift_thresholds_across_year_boundary(spark, tmp_path):
    cases = [
        ([120], [60] * 2, None),
        ([120], [40] * 3, "warning_count"),
        ([120], [30] * 4, "critical_count"),
        ([100], [250], None),
        ([100], [400], "warning_volume"),
        ([100], ["400.01"], "critical_volume"),
        ([100], [100, 200, 200], "critical_volume"),
        ([1000], ["2500.04"], None),
        ([100] * 10, [1], None),
        ([100], [-60], "warning_volume"),
        ([-100], [900], None),
    ]
    months = (datetime(2024, 12, 31), datetime(2025, 1, 1))
    transactions = [
        (id, 2, amount, timestamp)
        for id, case in enumerate(cases)
        for timestamp, amounts in zip(months, case)
        for amount in amounts
    ]
    alerts = dict(
        collect_tuples(
            monthly_behaviour_shifts(
                spark, write_example_ledger(tmp_path, transactions)
            ),
            "user_id",
            "alert",
        )
    )
    assert [alerts.get(id) for id in range(len(cases))] == [
        alert for *_, alert in cases
    ]


def test_dashboard_values_are_formatted_as_strings(spark, tmp_path):
    assert collect_tuples(
        kpi_dashboard(
            spark, write_example_ledger(tmp_path, [(1, 2, "-0.03"), (1, 9, 0)])
        )
    ) == [
        ("user_count", "1"),
        ("account_count", "1"),
        ("txn_count", "2"),
        ("total_amount", "-0.03"),
        ("avg_amount", "-0.02"),
        ("deposit_total", "-0.03"),
        ("withdrawal_total", "0.00"),
        ("transfer_total", "0.00"),
        ("large_txn_count", "0"),
    ]


def test_balance_at_overdraft_limit_is_not_a_breach(spark, tmp_path):
    accounts = [
        make_account(1, overdrawn_limit=500, balance=-500),
        make_account(2, overdrawn_limit=500, balance="-500.01"),
    ]
    ledger_dir = write_example_ledger(tmp_path, [], accounts)
    assert collect_tuples(
        overdraft_breaches(spark, ledger_dir), "account_id", "excess"
    ) == [(2, Decimal("0.01"))]
    assert collect_tuples(account_balances(spark, ledger_dir, ids=[1, 3])) == [
        (1, "ZZ1", -500)
    ]


def test_reconciliation_matches_identical_transactions_one_to_one_and_prefers_owner(
    spark, tmp_path
):
    audit_rows = [
        {
            "id": id,
            "user_id": user_id,
            "type": "DEPOSIT",
            "amount": 5,
            "transaction_date": NOON,
        }
        for id, user_id in [(1, 9), (2, 2)]
    ]
    ledger_dir = write_example_ledger(
        tmp_path, [(2, 2, 5), (1, 2, 5), (2, 2, 5)], audit_logs=audit_rows
    )
    matches = collect_tuples(
        reconcile_audit(spark, ledger_dir), "transaction_id", "audit_id", "status"
    )
    assert sorted(matches) == [
        (1, 2, "by_owner"),
        (2, 1, "by_other"),
        (3, None, "unaudited"),
    ]
