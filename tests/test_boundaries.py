"""Boundary tests for checks, detectors and streams, with hand-computed expectations. Corrupted payloads are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerlake.integrity.constraints import (
    check_domain,
    check_not_null,
    check_type_bounds,
    check_unique,
)
from ledgerlake.integrity.reconciliation import third_party_initiators
from ledgerlake.loading.inserts import load_transactions
from ledgerlake.models.forecast import deposit_forecast
from ledgerlake.monitoring.outliers import withdrawal_outliers_to_date
from ledgerlake.monitoring.patterns import (
    duplicate_postings,
    pass_through_alerts,
    split_deposit_alerts,
)
from ledgerlake.monitoring.rules import (
    card_limit_conflicts,
    fraud_rule_backtest,
    pending_transfer_warnings,
)
from ledgerlake.posting.movements import apply_balance_deltas
from ledgerlake.reports.accounts import dormant_accounts
from ledgerlake.reports.histories import customer_balance_history, recurring_payments
from ledgerlake.reports.profiles import profile_column_selectivity
from ledgerlake.streaming.alerts import stream_withdrawal_velocity
from ledgerlake.streaming.figures import (
    stream_monthly_deposits,
    stream_portfolio_values,
    stream_withdrawal_profiles,
)
from ledgerlake.streaming.postings import stream_load_transactions
from tests.support import (
    NOON,
    make_account,
    append_table_file,
    line,
    make_transaction,
    make_transfer_request,
    collect_tuples,
    make_user,
    write_ledger,
)

DAY = 86_400


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_transactions(*rows, start=1):
    """Build transactions with sequential IDs from (account, type, amount[, time]) tuples."""
    return [make_transaction(id, *row) for id, row in enumerate(rows, start)]


def test_json_with_trailing_content_is_malformed_and_leaves_balances_unchanged(
    spark, tmp_path
):
    deposit = '{"account_id":"1","type_id":"2","amount":"5"}'
    lines = [
        line(1, "bank_transactions", f"{deposit},{deposit}]"),
        line(2, "bank_transactions", f"{deposit},null] x"),
    ]
    folder = write_ledger(tmp_path, bank_accounts=[make_account(1)], load_rows=lines)
    assert (
        collect_tuples(load_transactions(spark, folder), "outcome")
        == [("malformed",)] * 2
    )
    assert collect_tuples(
        apply_balance_deltas(spark, folder), "posting_count", "balance_after"
    ) == [(0, 0)]
    assert sorted(collect_tuples(check_not_null(spark, folder), "row_id", "rule")) == [
        (1, "payload"),
        (2, "payload"),
    ]


def test_default_applies_to_missing_key_but_not_explicit_null(spark, tmp_path):
    payloads = [
        {"name": "", "email": "a"},
        {"name": "A", "email": "a", "start_date": None, "age": None},
        {"Name": "A"},
    ]
    lines = [
        line(id, "bank_users", json.dumps(payload))
        for id, payload in enumerate(payloads, 1)
    ]
    folder = write_ledger(
        tmp_path, load_rows=[*lines, lines[1], line(4, "holdings", None)]
    )
    violations = collect_tuples(check_not_null(spark, folder), "row_id", "rule")
    assert sorted(violations) == [(2, "start_date"), (3, "email"), (3, "name")]


def test_type_bounds_apply_after_rounding_and_report_duplicate_keys_once(
    spark, tmp_path
):
    payloads = [
        json.dumps(
            {"amount": "9999999999999.994", "iban": "😀" * 34, "memo": "x" * 999}
        ),
        json.dumps(
            {"amount": "9999999999999.995", "iban": "x" * 35, "unit_value": "1e3"}
        ),
        '{"amount":"x","amount":"99999999999999999"}',
    ]
    folder = write_ledger(
        tmp_path,
        load_rows=[line(id, "any", payload) for id, payload in enumerate(payloads, 1)],
    )
    assert sorted(
        collect_tuples(check_type_bounds(spark, folder), "row_id", "rule", "problem")
    ) == [
        (2, "amount", "out_of_range"),
        (2, "iban", "too_long"),
        (2, "unit_value", "not_a_number"),
        (3, "amount", "not_a_number"),
    ]


def test_text_comparison_ignores_case_and_accents_but_not_whitespace(spark, tmp_path):
    users = [
        make_user(1, email="rene@example.com", sex="ô", name="😀" * 150),
        make_user(2, email="RENÉ@example.com", sex="M "),
        make_user(3, email="rene@example.com ", sex="", name="x" * 151),
    ]
    folder = write_ledger(tmp_path, bank_users=users)
    assert sorted(collect_tuples(check_unique(spark, folder))) == [
        ("bank_users", "email", id, 1, 2) for id in (1, 2)
    ]
    assert sorted(collect_tuples(check_domain(spark, folder), "row_id", "rule")) == [
        (2, "sex"),
        (3, "name"),
        (3, "sex"),
    ]


def test_duplicate_postings_are_at_most_sixty_seconds_apart(spark, tmp_path):
    transactions = make_transactions(
        (1, 1, 5, seconds_after_noon(60)),
        (1, 1, 5, seconds_after_noon(0)),
        (1, 1, 5, seconds_after_noon(121)),
        (1, 2, 5, seconds_after_noon(0)),
        (1, 1, 5, seconds_after_noon(121)),
    )
    result = duplicate_postings(
        spark, write_ledger(tmp_path, bank_transactions=transactions)
    )
    assert sorted(collect_tuples(result, "transaction_id", "previous_id")) == [
        (1, 2),
        (5, 3),
    ]


def test_pass_through_requires_over_80_percent_of_latest_deposit_within_24_hours(
    spark, tmp_path
):
    outflows = [
        (80, 0),
        ("80.01", 0),
        (100, DAY),
        ("100.01", 5),
        (90, DAY + 1),
        (900, 5),
    ]
    transactions = make_transactions(
        *((1, 1, amount, seconds_after_noon(offset)) for amount, offset in outflows),
        (1, 2, 1000),
        (1, 2, 100),
    )
    result = pass_through_alerts(
        spark, write_ledger(tmp_path, bank_transactions=transactions)
    )
    assert sorted(collect_tuples(result, "transaction_id", "deposit_id")) == [
        (2, 8),
        (3, 8),
    ]


def test_split_deposits_are_aggregated_per_owner_over_24_hour_window(spark, tmp_path):
    deposits = [(1, 4998, 0), (2, 1, 5), (1, 1, 9), (2, "0.01", DAY), (1, 9, DAY + 1)]
    transactions = make_transactions(
        *(
            (account_id, 2, amount, seconds_after_noon(offset))
            for account_id, amount, offset in deposits
        )
    )
    folder = write_ledger(
        tmp_path,
        bank_accounts=[make_account(1), make_account(2, owner=1)],
        bank_transactions=transactions,
    )
    alerts = collect_tuples(
        split_deposit_alerts(spark, folder),
        "transaction_id",
        "window_count",
        "window_total",
    )
    assert alerts == [(4, 4, Decimal("5000.01"))]


def test_account_is_dormant_from_181st_idle_day(spark, tmp_path):
    closed_account = make_account(4, status="closed", start_date=date(2020, 1, 1))
    accounts = [
        make_account(1),
        make_account(2),
        make_account(3, status=" Active"),
        closed_account,
    ]
    transactions = make_transactions(
        (1, 1, 5),
        (2, 1, 5, seconds_after_noon(-180 * DAY - 3600)),
        (3, 1, 5, seconds_after_noon(-181 * DAY + 3600)),
    )
    folder = write_ledger(
        tmp_path, bank_accounts=accounts, bank_transactions=transactions
    )
    assert collect_tuples(
        dormant_accounts(spark, folder), "account_id", "idle_days"
    ) == [(3, 181)]


def test_outliers_to_date_use_only_prior_withdrawals(spark, tmp_path):
    latest_amounts = {1: 40, 2: 50, 3: "50.01"}
    histories = {id: [10, 30] * 3 + [amount] for id, amount in latest_amounts.items()}
    transactions = make_transactions(
        *(
            (id, 1, amount, seconds_after_noon(n))
            for id in latest_amounts
            for n, amount in enumerate(histories[id])
        )
    )
    folder = write_ledger(
        tmp_path,
        bank_accounts=[make_account(id) for id in latest_amounts],
        bank_transactions=transactions,
    )
    result = collect_tuples(
        withdrawal_outliers_to_date(spark, folder),
        "user_id",
        "prior_mean",
        "prior_stddev",
        "alert",
    )
    assert sorted(result) == [(2, 20, 10, "abnormal"), (3, 20, 10, "critical")]


def test_forecast_fills_missing_months_with_zero(spark, tmp_path):
    transactions = make_transactions(
        (1, 2, 100, datetime(2024, 10, 1)), (1, 2, 500, datetime(2024, 12, 31))
    )
    result = deposit_forecast(
        spark,
        write_ledger(
            tmp_path, bank_accounts=[make_account(1)], bank_transactions=transactions
        ),
    )
    assert sorted(collect_tuples(result)) == [
        (1, f"2025-0{n}", 3, pytest.approx(400 + 200 * n)) for n in (1, 2, 3)
    ]


def test_backtest_reports_per_rule_metrics_and_undetected_fraud(spark, tmp_path):
    cases = [(6000, 1), (6000, 0), (6000, None), (5, 1), (5, 1), (5, 1)]
    transactions = [
        make_transaction(id, 1, 2, amount, fraud_label=label)
        for id, (amount, label) in enumerate(cases)
    ]
    folder = write_ledger(
        tmp_path,
        bank_users=[make_user(1)],
        bank_accounts=[make_account(1)],
        bank_transactions=transactions,
    )
    expected = [
        ("Deposit", "large_amount", 3, 2, 1, 50, 25),
        ("Deposit", "none", 3, 3, 3, 100, 75),
    ]
    assert sorted(collect_tuples(fraud_rule_backtest(spark, folder))) == expected


def test_warnings_on_cards_and_pending_transfers(spark, tmp_path):
    cards = [(1, 1, 500), (2, 1, 1000), (3, 2, "1000.01"), (4, 9, 9999)]
    folder = write_ledger(
        tmp_path,
        banks=[{"id": 1, "withdrawal_limit": 500}],
        bank_users=[make_user(1)],
        bank_accounts=[make_account(1), make_account(2, status="frozen", bank_id=9)],
        bank_cards=[
            dict(zip(("id", "account_id", "withdrawal_limit"), card)) for card in cards
        ],
        transfer_requests=[
            make_transfer_request(*row)
            for row in [
                (1, 1, 1, 1000),
                (2, 1, 2, "1000.01"),
                (3, 2, 1, 5),
                (4, 2, 9, 5),
            ]
        ],
    )
    conflicts = sorted(
        collect_tuples(card_limit_conflicts(spark, folder), "card_id", "warning")
    )
    assert conflicts == [
        (2, "above_bank_limit"),
        (3, "above_account_limit"),
        (3, "account_not_active"),
    ]
    assert sorted(
        collect_tuples(
            pending_transfer_warnings(spark, folder), "request_id", "warning"
        )
    ) == [
        (2, "above_transfer_limit"),
        (2, "destination_not_active"),
        (3, "not_started_by_owner"),
        (3, "source_not_active"),
    ]


def test_third_party_initiator_is_reported_with_distinct_owner_count(spark, tmp_path):
    audit_entries = [(7, 10), (7, 20), (7, 30), (2, 40)]
    folder = write_ledger(
        tmp_path,
        bank_accounts=[make_account(1), make_account(2)],
        bank_transactions=make_transactions(
            (1, 2, 10), (1, 2, 20), (2, 2, 30), (2, 2, 40)
        ),
        audit_logs=[
            {
                **make_transaction(amount, 0, 2, amount),
                "user_id": user_id,
                "type": "DEPOSIT",
            }
            for user_id, amount in audit_entries
        ],
    )
    assert collect_tuples(third_party_initiators(spark, folder)) == [
        (7, 2, 3, 60, NOON, NOON)
    ]


def test_balance_history_is_reconstructed_across_inactive_month(spark, tmp_path):
    transactions = make_transactions(
        (1, 3, 310, datetime(2024, 1, 22)), (1, 2, 400, datetime(2024, 3, 1))
    )
    folder = write_ledger(
        tmp_path,
        bank_accounts=[
            make_account(1, balance=90, overdrawn_limit=300),
            make_account(2, balance=10, overdrawn_limit=300),
        ],
        bank_transactions=transactions,
        transaction_details=[
            {
                **transactions[0],
                "transaction_id": 1,
                "kind": "transfer",
                "user_destination_id": 2,
            }
        ],
    )
    assert sorted(collect_tuples(customer_balance_history(spark, folder))) == [
        (1, "2024-01", 0, 0, -310, -310, -100, 10),
        (1, "2024-02", 0, -310, -310, -310, -310, 29),
        (1, "2024-03", 0, -310, 90, 90, 90, 0),
        (2, "2024-01", 310, -300, 10, -300, -200, 0),
    ]


def test_missed_month_splits_recurring_month_end_payment_streak(spark, tmp_path):
    days = [(1, 31), (2, 29), (3, 28), (3, 30), (5, 31), (6, 30), (7, 31), (8, 27)]
    folder = write_ledger(
        tmp_path,
        bank_transactions=make_transactions(
            *((1, 3, 9, datetime(2024, *day)) for day in days)
        ),
    )
    expected = [
        (1, 3, 9, 28, "2024-01", "2024-03", 3, 4, True),
        (1, 3, 9, 28, "2024-05", "2024-07", 3, 3, False),
    ]
    assert sorted(collect_tuples(recurring_payments(spark, folder))) == expected


def test_column_selectivity_profile(spark, tmp_path):
    folder = write_ledger(
        tmp_path,
        bank_users=[
            make_user(id, sex=sex) for id, sex in enumerate(["F", "F", "F", "f", None])
        ],
    )
    profiles = {
        row[:2]: row[2:]
        for row in collect_tuples(profile_column_selectivity(spark, folder))
    }
    assert profiles["bank_users", "sex"] == (5, 1, 2, 3, 0.5, 2.5)
    assert profiles["bank_accounts", "id"] == (0, 0, 0, 0, None, None)


def test_late_withdrawal_triggers_alert_for_window_spanning_month_boundary(
    spark, tmp_path
):
    def make_withdrawals(*minutes):
        return [
            make_transaction(
                minute, 1, 1, 400, datetime(2024, 2, 1) + timedelta(minutes=minute)
            )
            for minute in minutes
        ]

    source = write_ledger(
        tmp_path / "source",
        bank_accounts=[make_account(1)],
        bank_transactions=make_withdrawals(-15, -1, 45),
    )
    assert stream_withdrawal_velocity(spark, source, tmp_path / "output").isEmpty()
    append_table_file(source, "bank_transactions", make_withdrawals(44))
    window = datetime(2024, 1, 31, 23, 45), datetime(2024, 2, 1, 0, 45)
    assert collect_tuples(
        stream_withdrawal_velocity(spark, source, tmp_path / "output")
    ) == [(1, *window, 3, 1200, 1000)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (stream_monthly_deposits, [(1, "2024-01", 3, 12, 1, 6, 2)]),
        (stream_withdrawal_profiles, [(1, 2, 20, 10, 30, seconds_after_noon(9), 10)]),
        (stream_portfolio_values, [(1, 2, Decimal("0.01"), Decimal("3.01"))]),
    ],
)
def test_second_batch_updates_running_aggregates(spark, tmp_path, job, expected):
    def make_quote_line(line_id, stock_id, price):
        return line(
            line_id, "stock_market", json.dumps({"id": stock_id, "unit_value": price})
        )

    source = write_ledger(
        tmp_path / "source",
        bank_accounts=[make_account(1), make_account(2, owner=1), make_account(3)],
        stock_market=[{"id": id, "unit_value": "0.004"} for id in (1, 2)],
        holdings=[
            {"id": id, "account_id": 1, "stock_market_id": id, "nb_shares": 1}
            for id in (1, 2)
        ],
        bank_transactions=make_transactions(
            (1, 2, 5), (1, 1, 10, seconds_after_noon(9))
        ),
        load_rows=[make_quote_line(5, 1, "1.004")],
    )
    job(spark, source, tmp_path / "output")
    append_table_file(
        source,
        "bank_transactions",
        make_transactions((2, 2, 6), (3, 2, 1), (2, 1, 30), start=3),
    )
    append_table_file(
        source,
        "load_rows",
        [make_quote_line(4, 1, "99"), make_quote_line(6, 2, "2.004")],
    )
    assert collect_tuples(job(spark, source, tmp_path / "output")) == expected


def test_streaming_load_deduplicates_by_line_not_payload(spark, tmp_path):
    valid_payload = {"account_id": 1, "type_id": "2", "amount": "-0.005"}
    overrides = [
        {},
        {},
        {"transaction_date": "2020-02-29 00:00:00"},
        {"transaction_date": "2023-02-29 00:00:00"},
    ]
    overrides += [
        {"transaction_date": None},
        {"account_id": "2"},
        {"type_id": "4"},
        {"amount": " 1"},
    ]
    lines = [
        line(id, "bank_transactions", json.dumps(valid_payload | override))
        for id, override in enumerate(overrides, 1)
    ]
    folder = write_ledger(
        tmp_path, bank_accounts=[make_account(1)], load_rows=[*lines, lines[0]]
    )
    assert sorted(collect_tuples(stream_load_transactions(spark, folder))) == [
        (1, 1, 2, Decimal("-0.01"), NOON),
        (2, 1, 2, Decimal("-0.01"), NOON),
        (3, 1, 2, Decimal("-0.01"), datetime(2020, 2, 29)),
    ]
