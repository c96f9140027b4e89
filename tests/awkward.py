"""Generate a small ledger covering the edge cases that the table schemas allow.

All data is synthetic, including the names, contact details and deliberately malformed payloads.
Values are sampled from short lists so that ties, boundary values and collisions are common. Every
table is skewed, with one hot key holding about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import permutations

from tests.support import (
    make_account,
    line,
    make_transaction,
    make_transfer_request,
    make_user,
)

MAX_AMOUNT = "9999999999999.99"
AMOUNTS = [
    0,
    "-0.01",
    -50,
    "0.01",
    "0.02",
    10,
    10,
    10,
    110,
    250,
    800,
    "800.01",
    1000,
    2500,
    4000,
    5000,
    "5000.01",
]
TRANSACTION_TYPE_NAMES = {1: "withdrawal", 2: "deposit", 3: "transfer"}

# Month and year boundaries, a leap day, and New York's daylight saving transitions.
BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 2, 29, 23, 59),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 6, 15, 12),
    datetime(2024, 11, 3, 1),
    datetime(2025, 5, 1),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0.000001,
    1,
    60,
    60.000001,
    600,
    601,
    900,
    1200,
    3600,
    86_400,
    86_401,
    259_200,
    259_201,
]

MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "7",
    '"text"',
    "{}",
    '{"amount": "1"',
    '{"amount": "1"} x',
    "{'a': 'b'}",
    '[{"a": 1}]',
]
EDGE_CASE_NUMBERS = [
    "1.005",
    "-1.005",
    "0.00495",
    "007",
    "1e3",
    " 5",
    "5\n",
    "5.",
    ".5",
    "+5",
    "",
    "NaN",
    "٣",
    "9999999999999.995",
    MAX_AMOUNT,
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "2024-2-3",
    "2024-02-29 ",
    "2024-02-29T00:00:00",
    "today",
    "0001-01-01",
    "9999-12-31",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-01-01 24:00:00",
    "2024-01-01",
    "2024-01-01 10:00:00.5",
    "2023-02-29 10:00:00",
]


class _RandomDataGenerator(random.Random):
    def key(self, max_id):
        """Return a skewed foreign key: a third are 1, most others are up to ``max_id``, and a few are orphans."""
        return 1 if self.random() < 1 / 3 else self.randint(2, max_id + 1)

    def time(self):
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def respelled(self, text):
        variants = [
            text.upper(),
            text + " ",
            text.replace("e", "é"),
            text.replace("e", "É"),
            text.replace("e", "é"),
        ]
        return self.mostly(text, variants, 0.4)


def _generate_payload(rng, fields):
    """Generate JSON from fields given as (default, edge cases). Some are null, omitted or unquoted numbers."""
    if rng.random() < 0.06:
        return rng.choice(MALFORMED_PAYLOADS)
    members = [("memo", '"a \\"b\\": 1, c"')] if rng.random() < 0.2 else []
    for name, (default, edge_cases) in fields.items():
        value = rng.mostly(default, [None, *edge_cases], 0.08)
        is_unquoted = isinstance(value, int | Decimal) and rng.random() < 0.3
        text = (
            str(value)
            if is_unquoted
            else json.dumps(
                value if value is None else str(value), ensure_ascii=rng.random() < 0.5
            )
        )
        if rng.random() > 0.04:
            members.append((name, text))
    rng.shuffle(members)
    return "{" + ", ".join(f'"{name}": {text}' for name, text in members) + "}"


def _generate_line_fields(rng, target_table):
    def make_number_field():
        return Decimal(rng.choice([*AMOUNTS, "12345678.91"])), EDGE_CASE_NUMBERS

    def make_key_field(max_id):
        return rng.key(max_id), ["-1", "1.0", "01", "9223372036854775808", "one"]

    def make_text_field(value, max_length):
        return value, ["", "😀" * max_length, "x" * (max_length + 1)]

    date_field = "2024-02-29", EDGE_CASE_DATES
    return {
        "bank_transactions": {
            "account_id": make_key_field(50),
            "type_id": make_key_field(3),
            "amount": make_number_field(),
            "transaction_date": (
                f"{rng.time():%Y-%m-%d %H:%M:%S}",
                EDGE_CASE_TIMESTAMPS,
            ),
        },
        "bank_users": {
            "name": make_text_field(f"New {rng.randint(1, 999)}", 150),
            "sex": (rng.choice("MFOmô"), ["", "M ", "female"]),
            "age": (30, ["-3", "2147483648", "30.0"]),
            "email": make_text_field(rng.respelled(f"c{rng.key(90)}@example.com"), 255),
            "phone_number": make_text_field("+999 1", 20),
            "address": make_text_field("1 Made-up Way", 255),
            "start_date": date_field,
        },
        "bank_accounts": {
            "owner": make_key_field(40),
            "bank_id": make_key_field(6),
            "status": make_text_field("frozen", 20),
            "start_date": date_field,
            "iban": make_text_field(rng.respelled(f"ee{rng.key(150)}"), 34),
            **{
                name: make_number_field()
                for name in (
                    "transfer_limit",
                    "withdrawal_limit",
                    "overdrawn_limit",
                    "balance",
                    "stock_value",
                )
            },
        },
        "bank_cards": {
            "number": make_text_field(rng.respelled(f"e{rng.key(150)}"), 20),
            "account_id": make_key_field(50),
            "type": make_text_field("BASIC", 30),
            "transaction_date": date_field,
            "country_id": make_key_field(3),
            **{
                name: make_number_field()
                for name in (
                    "deposit_limit",
                    "withdrawal_limit",
                    "payment_limit",
                    "transaction_country_rate",
                )
            },
        },
        "stock_market": {
            "id": make_key_field(12),
            "stock_name": make_text_field(f"Stock {rng.randint(1, 9)}", 100),
            "unit_value": make_number_field(),
            "evolution_daily": make_number_field(),
        },
    }.get(target_table, {"amount": make_number_field()})


def _with_duplicates(rng, rows):
    """Simulate at-least-once delivery: shuffle the rows, duplicating some once and one many times."""
    delivered = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)
    rng.shuffle(delivered)
    return delivered


def _generate_party_tables(rng):
    return {
        "countries": [
            {
                "id": id,
                "name": "x" * (98 + id),
                "currency": "QQ",
                "withdrawal_rate": f"0.00{id}5",
            }
            for id in (1, 2, 3)
        ],
        "banks": [
            {
                "id": id,
                "name": "Bank",
                "country_id": country,
                "currency": currency,
                "withdrawal_limit": 1000,
            }
            for id, (country, currency) in enumerate(
                [(1, "QQ"), (1, "QQ"), (2, "QQ"), (2, "qq"), (9, "ZZ"), (3, "Z" * 11)],
                1,
            )
        ],
        "bank_users": [
            make_user(
                id,
                name=rng.mostly(f"Customer {id % 30}", ["😀" * 150, "x" * 151]),
                email=rng.respelled(f"c{rng.mostly(id, range(1, 9), 0.3)}@example.com"),
                sex=rng.choice([None, "M", "f", "Ô", "", "M ", "X"]),
                phone_number=rng.mostly(
                    "n/a", [None, "", " ", "+999 1", " +999 1", "+999 2"], 0.35
                ),
                address=rng.mostly(
                    rng.respelled(f"{rng.randint(1, 60)} Made-up Street"),
                    [None, "", "\n"],
                    0.3,
                ),
                start_date=rng.choice(
                    [date(2023, 12, 31), date(2024, 3, 31), date(2024, 6, 1)]
                ),
            )
            for id in range(1, 41)
        ],
        "bank_accounts": [
            make_account(
                id,
                owner=id if 1 <= id <= 5 else rng.mostly(rng.key(39), [77]),
                bank_id=rng.key(6),
                status=rng.choice(["active", " Active ", "active\t", "closed"]),
                iban=rng.respelled(f"ee{rng.mostly(id, [2, 3], 0.2)}"),
                transfer_limit=rng.choice([0, 1000, 5000]),
                withdrawal_limit=rng.choice([0, 1000, 5000]),
                overdrawn_limit=rng.choice([0, 50, 500]),
                balance=rng.mostly(
                    rng.choice([-500, "-500.01", -50, 0, 1000, 9000]), [MAX_AMOUNT]
                ),
                stock_value=rng.mostly(rng.choice([0, 0, 1000]), [MAX_AMOUNT]),
            )
            for id in (*range(1, 51), -7, 2**62)
        ],
    }


def _generate_asset_tables(rng):
    limits = dict.fromkeys(("deposit_limit", "withdrawal_limit", "payment_limit"), 0)
    prices = ["0.0050", "12.3456", "99999999999.9999", 10]
    return {
        "stock_market": [
            {
                "id": id,
                "stock_name": f"Stock {id}",
                "unit_value": prices[id % 4],
                "evolution_daily": "-1.5",
            }
            for id in (*range(1, 9), 20)
        ],
        "bank_cards": [
            {
                "id": id,
                "number": rng.respelled(f"e{rng.key(60)}"),
                "account_id": rng.key(50),
                "type": "BASIC",
                "transaction_date": rng.choice([None, date(2024, 5, 5)]),
                "transaction_country_rate": rng.choice([1, "0.0015", "-999999.9999"]),
                "country_id": rng.mostly(rng.key(3), [None]),
                **limits,
            }
            for id in range(1, 61)
        ],
        "holdings": [
            {
                "id": id,
                "account_id": rng.key(50),
                "stock_market_id": (stock_id := rng.key(8)),
                "stock_name": rng.mostly(f"Stock {stock_id}", [f"stock {stock_id}"]),
                "unit_value": 10,
                "nb_shares": rng.choice([100, 100, 0, 1, -1, -100, 2**31 - 1]),
                "total_stock_value": rng.choice([0, 1000]),
            }
            for id in range(1, 151)
        ],
    }


def _generate_transaction_tables(rng):
    transactions = [
        make_transaction(
            2**33 + 3 * index,
            rng.key(50),
            rng.mostly(rng.randint(1, 3), [0, 9], 0.03),
            rng.mostly(rng.choice(AMOUNTS), [MAX_AMOUNT, f"-{MAX_AMOUNT}"], 0.005),
            rng.time(),
            fraud_label=rng.mostly(None, [0, 0, 1]),
        )
        for index in range(1500)
    ]
    details, audit_logs = [], []
    for txn in transactions:
        type_name = TRANSACTION_TYPE_NAMES.get(txn["type_id"], "fee")
        for _ in range(400 if txn is transactions[0] else rng.mostly(1, [0, 2])):
            details.append(
                {
                    "transaction_id": rng.mostly(txn["id"], [5], 0.02),
                    "kind": rng.mostly(
                        type_name, ["transfer", "withdrawal", "Transfer"]
                    ),
                    "amount": rng.mostly(txn["amount"], [7]),
                    "rate": rng.choice([None, 1, "0.0015", "999999.9999"]),
                    "reference": rng.mostly(
                        rng.respelled(f"ref{rng.key(5000)}"), [None, "x" * 101]
                    ),
                    "user_destination_id": rng.mostly(41 - rng.key(40), [None], 0.03),
                    "transaction_date": rng.mostly(
                        txn["transaction_date"], BASE_TIMESTAMPS
                    ),
                }
            )
        for _ in range(rng.mostly(1, [0, 2])):
            audit_logs.append(
                {
                    "user_id": rng.key(40),
                    "type": rng.mostly(
                        type_name.upper(),
                        [type_name, type_name.upper() + " ", "SIGN_IN", "x" * 51],
                    ),
                    "amount": rng.mostly(txn["amount"], [None], 0.05),
                    "transaction_date": txn["transaction_date"],
                }
            )
    for id, (sender, recipient) in enumerate(permutations(range(1, 6), 2), start=100):
        transactions.append(
            make_transaction(
                id, sender, 3, rng.choice([5000, "5000.01", 9000]), rng.time()
            )
        )
        details.append(
            {
                **transactions[-1],
                "transaction_id": id,
                "kind": "transfer",
                "user_destination_id": recipient,
            }
        )
    for id, month in enumerate([1, 2, 3, 3, 5, 6, 7, 8], start=200):
        transactions.append(
            make_transaction(
                id, 6, 2, 250, datetime(2024, month, 1) - timedelta(hours=1)
            )
        )
    for rows in (details, audit_logs):
        for row, id in zip(rows, rng.sample(range(1, 10_000), len(rows))):
            row["id"] = id
    return {
        "bank_transactions": transactions,
        "transaction_details": details,
        "audit_logs": audit_logs,
    }


def _generate_feed_tables(rng):
    requests = [
        make_transfer_request(
            7 * id,
            rng.mostly(rng.key(50), [None], 0.01),
            rng.mostly(51 - rng.key(50), [None, 1], 0.04),
            rng.mostly(rng.choice(AMOUNTS[3:]), [None, 0, -5, MAX_AMOUNT], 0.05),
            rng.mostly(rng.time(), [None], 0.01),
            batch_id=rng.key(200),
            initiator_user_id=rng.mostly(rng.key(40), [None], 0.01),
        )
        for id in range(1, 601)
    ]
    target_tables = ["bank_transactions"] * 3 + [
        "bank_users",
        "bank_accounts",
        "bank_cards",
        "stock_market",
    ]
    lines = []
    for id in range(1, 1201):
        target_table = rng.mostly(
            rng.choice(target_tables), ["BANK_USERS", "holdings"], 0.03
        )
        lines.append(
            line(
                5 * id,
                target_table,
                _generate_payload(rng, _generate_line_fields(rng, target_table)),
                statement_id=rng.key(400),
            )
        )
    return {
        "transfer_requests": _with_duplicates(rng, requests),
        "load_rows": _with_duplicates(rng, lines),
    }


def generate_edge_case_tables(seed=0):
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_party_tables(rng),
        **_generate_asset_tables(rng),
        **_generate_transaction_tables(rng),
        **_generate_feed_tables(rng),
    }
