"""Test reports on a small ledger against hand-calculated expected rows.

Customer 1 has accounts 1 and 2 at different banks, customer 2 has account 3, and customer 3 has none.
Account 4 has an unknown owner and an unknown bank, and account 9 does not exist.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerlake.jobs import all_jobs
from tests.support import (
    make_account,
    in_order,
    make_transaction,
    make_transfer_request,
    collect_tuples,
    make_user,
    write_ledger,
)

JAN = datetime(2024, 1, 10)
LATE_JAN = datetime(2024, 1, 31, 23, 59, 59)
MAR = datetime(2024, 3, 1)


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "countries": make_rows(
        "id name currency withdrawal_rate", (1, "Northland", "EUR", "0.0125")
    ),
    "banks": make_rows(
        "id name country_id currency withdrawal_limit",
        (1, "A", 1, "EUR", 100),
        (2, "B", 7, "EUR", 0),
    ),
    "stock_market": make_rows(
        "id stock_name unit_value evolution_daily",
        (1, "Held", "0.0025", 1),
        (2, "Idle", 9, 0),
    ),
    "bank_users": [
        make_user(1),
        make_user(2, start_date=date(2024, 2, 29)),
        make_user(3),
    ],
    "bank_accounts": [
        make_account(1, 1, balance=100, stock_value=5, withdrawal_limit=99),
        make_account(2, 1, bank_id=2, balance=-10, overdrawn_limit=10),
        make_account(3, 2, balance=95, transfer_limit=0),
        make_account(4, 8, bank_id=5, balance="-0.01"),
    ],
    "bank_cards": make_rows(
        "id number account_id transaction_country_rate country_id",
        (1, "1", 1, 1, 1),
        (2, "1", 2, 2, None),
        (3, "3", 9, 3, 7),
    ),
    "holdings": make_rows(
        "id account_id stock_market_id nb_shares total_stock_value",
        (1, 1, 1, 1, 2),
        (2, 1, 1, 1, 3),
        (3, 3, 1, 2, 1),
        (4, 3, 6, 50, 4),
        (5, 4, 1, -2, 0),
        (6, 9, 1, 70, 1),
    ),
    "bank_transactions": [
        make_transaction(1, 1, 1, "99.60", JAN),
        make_transaction(2, 1, 1, "0.40", JAN),
        make_transaction(3, 1, 3, 30, MAR),
        make_transaction(4, 1, 2, 6000, LATE_JAN),
        make_transaction(5, 2, 1, 20, JAN),
        make_transaction(6, 3, 3, 7, MAR),
        make_transaction(7, 3, 4, 1, JAN),
        make_transaction(8, 4, 1, -5, JAN),
        make_transaction(9, 9, 1, 2, JAN),
    ],
    "transaction_details": make_rows(
        "id transaction_id kind amount rate user_destination_id transaction_date",
        (1, 2, "withdrawal", "0.40", "0.0375", None, JAN),
        (2, 2, "withdrawal", "0.40", 9, None, JAN),
        (3, 3, "deposit", 30, None, None, MAR),
        (4, 3, "transfer", 999, None, 2, JAN),
        (5, 6, "transfer", 7, None, 1, MAR),
        (6, 5, "withdrawal", 20, None, None, JAN),
    ),
    "audit_logs": make_rows(
        "id user_id type amount transaction_date",
        (1, 3, "withdrawal", "99.60", JAN),
        (2, 1, "DEPOSIT ", 6000, LATE_JAN),
        (3, 2, "TRANSFER", 7, MAR),
    ),
    "transfer_requests": [
        make_transfer_request(1, 1, 2, 10, JAN),
        make_transfer_request(1, 1, 2, 10, JAN),
        make_transfer_request(2, 2, 3, 10, JAN),
        make_transfer_request(3, 4, 1, 3, MAR),
        make_transfer_request(4, 1, 3, 50, JAN),
        make_transfer_request(5, 1, 2, 0, JAN),
    ],
}

EXPECTED = {
    "transactions_with_owner": [
        (1, 1, 1, Decimal("99.60"), JAN, "Customer 1"),
        (2, 1, 1, Decimal("0.40"), JAN, "Customer 1"),
        (5, 2, 1, 20, JAN, "Customer 1"),
    ],
    # Transaction 4 is late-arriving and is ordered by date rather than id.
    "account_running_totals": [
        (1, 1, JAN, Decimal("-99.60"), 1, Decimal("-99.60")),
        (2, 1, JAN, Decimal("-0.40"), 2, -100),
        (4, 1, LATE_JAN, 6000, 3, 5900),
        (3, 1, MAR, -30, 4, 5870),
        (5, 2, JAN, -20, 1, -20),
        (6, 3, MAR, -7, 1, -7),
        (8, 4, JAN, 5, 1, 5),
        (9, 9, JAN, -2, 1, -2),
    ],
    "monthly_account_statements": [
        (1, "ZZ1", "2024-01", 3, 100, 6000, 0, 5900, 5900),
        (1, "ZZ1", "2024-02", 0, 0, 0, 0, 0, 5900),
        (1, "ZZ1", "2024-03", 1, 0, 0, 30, -30, 5870),
        (2, "ZZ2", "2024-01", 1, 20, 0, 0, -20, -20),
        (3, "ZZ3", "2024-03", 1, 0, 0, 7, -7, -7),
        (4, "ZZ4", "2024-01", 1, -5, 0, 0, 5, 5),
    ],
    # Customer 1 is active in both countries but is counted once at the currency level.
    "volume_by_currency_country_bank": [
        ("bank", "2024-01", "EUR", 1, 1, 3, 100, 6000, 0, 1),
        ("bank", "2024-01", "EUR", 7, 2, 1, 20, 0, 0, 1),
        ("bank", "2024-03", "EUR", 1, 1, 2, 0, 0, 37, 2),
        ("country", "2024-01", "EUR", 1, None, 3, 100, 6000, 0, 1),
        ("country", "2024-01", "EUR", 7, None, 1, 20, 0, 0, 1),
        ("country", "2024-03", "EUR", 1, None, 2, 0, 0, 37, 2),
        ("currency", "2024-01", "EUR", None, None, 4, 120, 6000, 0, 1),
        ("currency", "2024-03", "EUR", None, None, 2, 0, 0, 37, 2),
    ],
    # Only the 0.40 withdrawal has a rate. Its own rate gives 0.015 and the country rate 0.005; both round up.
    "withdrawal_rate_totals": [
        (1, "2024-01", "EUR", 2, 100, 1, Decimal("0.02"), Decimal("0.01")),
        (2, "2024-01", "EUR", 1, 20, 1, 0, None),
    ],
    "top_customers_per_bank": [
        (1, "A", "2024-01", 1, "Customer 1", 3, 6100, 1),
        (1, "A", "2024-01", 2, "Customer 2", 1, 1, 2),
        (1, "A", "2024-03", 1, "Customer 1", 1, 30, 1),
        (1, "A", "2024-03", 2, "Customer 2", 1, 7, 2),
        (2, "B", "2024-01", 1, "Customer 1", 1, 20, 1),
    ],
    "customer_overview": [
        (1, "Customer 1", 2, 2, 2, 95, 5, 120, 6000, 30, MAR),
        (2, "Customer 2", 1, 0, 2, 95, 2, 0, 0, 7, MAR),
        (3, "Customer 3", 0, 0, 0, 0, 0, 0, 0, 0, None),
    ],
    "rank_all_customers": [
        (1, 6150, 5, 95, 1, 1, 1),
        (2, 8, 2, 95, 2, 2, 1),
        (3, 0, 0, 0, 3, 3, 3),
    ],
    # Customer 2's January transaction is excluded because it predates their cohort month.
    "cohort_activity": [
        ("2024-01", "2024-01", 0, 2, 1, 6120, 50),
        ("2024-01", "2024-03", 2, 2, 1, 30, 50),
        ("2024-02", "2024-03", 1, 1, 1, 7, 100),
    ],
    # Two shares are worth half a cent, which is rounded away from zero only after the holdings are summed.
    "portfolio_valuation": [
        (1, 2, 5, 5, Decimal("0.01"), 0, Decimal("-4.99")),
        (2, 0, 0, 0, 0, 0, 0),
        (3, 2, 0, 5, Decimal("0.01"), 1, Decimal("0.01")),
        (4, 1, 0, 0, Decimal("-0.01"), 0, Decimal("-0.01")),
    ],
    "stock_exposure": [
        (1, "Held", 1, 2, 2, Decimal("0.01"), 1, 2),
        (2, "Idle", 0, 0, 0, 0, None, None),
    ],
    # 6000 exceeds the large-amount threshold, 99.60 exceeds 80% of a limit of 99, and 7 exceeds a limit of 0.
    "fraud_case_list": [(1, "Customer 1", 2, 0, 0, 1), (2, "Customer 2", 1, 0, 0, 1)],
    # Account 1 withdraws exactly its bank's limit, which does not count as a breach.
    "daily_limit_breaches": [
        (1, JAN.date(), "account_withdrawal", 2, 100, 99, 1),
        (2, JAN.date(), "bank_withdrawal", 1, 20, 0, 20),
        (3, MAR.date(), "account_transfer", 1, 7, 0, 7),
    ],
    "card_current_rates": [
        (1, 1, 1, None, 1, "Northland", Decimal("0.0125"), Decimal("-0.9875")),
        (2, 2, None, None, 2, None, None, None),
        (3, 9, 7, None, 3, None, None, None),
    ],
    # Only transactions 1 and 6 match an audit record: types are compared case-insensitively but are not trimmed.
    "bank_integrity_scorecard": [
        (1, 2, 0, 0, 1, 6, 3, 4),
        (2, 1, 0, 0, 0, 1, 0, 1),
        (5, 1, 1, 1, 0, 1, 1, 1),
    ],
    "interbank_settlement": [
        (JAN.date(), 1, 2, 2, 10, 10, 0),
        (MAR.date(), 1, 5, 1, 0, 3, -3),
    ],
    "transfer_counterparties": [(1, 2, 1, 30, MAR, MAR, 7), (2, 1, 1, 7, MAR, MAR, 30)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_ledger(tmp_path_factory.mktemp("small_bank"), **TABLES)
    jobs = all_jobs()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), jobs[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert in_order(collect_tuples(results[name].result())) == in_order(EXPECTED[name])
