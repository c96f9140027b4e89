"""Test column expressions against exact arithmetic and hand-picked edge cases."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.functions.dates import (
    format_month,
    time_bucket_index,
    time_bucket_start,
)
from ledgerlake.functions.moments import with_mean_and_stddev, z_score_exceeds
from ledgerlake.functions.money import (
    percent_change,
    percent_change_exceeds,
    rounded_ratio,
)
from ledgerlake.functions.parsing import parse_json_object, cast_to_field_type
from ledgerlake.functions.text import fold
from ledgerlake.model import TRANSACTIONS, USERS
from tests.support import collect_tuples

TOTAL_TYPE = pa.decimal128(25, 2)
amounts = st.decimals(-(10**18), 10**18, places=2)


def evaluate(spark, expression, **columns):
    return [
        value
        for (value,) in collect_tuples(
            spark.createDataFrame(pa.table(columns)).select(expression.alias("value"))
        )
    ]


def round_half_away_from_zero(fraction):
    hundredths = math.floor(abs(fraction) * 100 + Fraction(1, 2))
    return Fraction(hundredths if fraction >= 0 else -hundredths, 100)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(amounts, amounts), min_size=30))
def test_ratios_are_rounded_once(spark, pairs):
    pairs = [
        *pairs,
        *(
            (Decimal(a), Decimal(b))
            for a, b in [("499.99", 100_000), ("-0.03", 2), ("0.03", -2), (1, 0)]
        ),
    ]
    numerators, denominators = (pa.array(column, TOTAL_TYPE) for column in zip(*pairs))
    actual = evaluate(
        spark, rounded_ratio(col("a"), col("b")), a=numerators, b=denominators
    )
    assert actual == [
        round_half_away_from_zero(Fraction(a) / Fraction(b)) if b else None
        for a, b in pairs
    ]


def test_threshold_applies_to_rounded_percent_change(spark):
    current = pa.array(
        [
            Decimal(text)
            for text in ("2500.00", "2500.04", "2500.05", "-500.04", "-500.05")
        ],
        TOTAL_TYPE,
    )
    columns = {
        "current": current,
        "previous": pa.array([Decimal(1000)] * 5, TOTAL_TYPE),
    }
    expected = evaluate(
        spark, F.abs(percent_change(col("current"), col("previous"))) > 150, **columns
    )
    assert expected == [False, False, True, False, True]
    assert (
        evaluate(spark, percent_change_exceeds("current", "previous", 150), **columns)
        == expected
    )


@pytest.mark.parametrize("threshold", [2, 2.5, 3])
def test_z_score_comparison_is_exact_at_threshold(spark, threshold):
    # With k high and k * threshold**2 low amounts, the high amount's z-score equals the threshold exactly.
    # Changing one amount by a cent moves the z-score above or below it.
    rng = random.Random(0)
    threshold_squared = Fraction(str(threshold)) ** 2
    rows = []
    for _ in range(300):
        copies = rng.choice([1, 7, 10**5])
        low = rng.randint(-(10**14), 10**14)
        high = low + rng.choice([2, 10**4, 10**14])
        perturbed_low = low + rng.choice([-1, 0, 1])
        counts = [
            (high, copies * threshold_squared.denominator),
            (low, copies * threshold_squared.numerator - 1),
            (perturbed_low, 1),
        ]
        rows.append(
            (
                high,
                *(sum(cents**power * n for cents, n in counts) for power in (0, 1, 2)),
            )
        )
    high_amounts, group_sizes, sums, sums_of_squares = zip(*rows)
    moments = {
        "amount": pa.array(
            [Decimal(cents) / 100 for cents in high_amounts], pa.decimal128(15, 2)
        ),
        "n": pa.array(group_sizes),
        "cents": pa.array(map(Decimal, sums), pa.decimal128(25, 0)),
        "squares": pa.array(map(Decimal, sums_of_squares), pa.decimal128(38, 0)),
    }
    actual = collect_tuples(
        with_mean_and_stddev(spark.createDataFrame(pa.table(moments))).select(
            z_score_exceeds(threshold).alias("above")
        )
    )
    assert actual == [
        ((n * x - s) ** 2 > threshold_squared * (n * q - s * s),) for x, n, s, q in rows
    ]


def test_fold_normalizes_case_and_accents_but_preserves_whitespace(spark):
    expected_by_input = {
        "ÉLODIE": "elodie",
        "élodie": "elodie",
        "Việt ": "viet ",
        "ЁЖ": "еж",
        "İ": "i",
        "ΟΔΌΣ οδός": "οδοσ οδοσ",
        "𐐀한≠": "𐐨한≠",
        "銀行😀": "銀行😀",
        "": "",
        None: None,
    }
    assert evaluate(spark, fold(col("text")), text=list(expected_by_input)) == list(
        expected_by_input.values()
    )


def test_payload_must_be_single_json_object(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid_payloads += ['{"a": 01}', '{"a": 1, 2: 3}', '{"a": 1.}', '{"a": 1,}']
    invalid_payloads += [
        '{"a": 1},{"a": 2}]',
        '{"a": 1},null] junk',
        '{"a": 1},{"end": ""}]',
        '{"a": 1},{"b":',
    ]
    assert evaluate(spark, parse_json_object(col("text")), text=invalid_payloads) == [
        None
    ] * len(invalid_payloads)


def test_json_parsing_preserves_numeric_literal_text(spark):
    note = '"b": 1, \\' * 20_000
    payload = f' {{"note": {json.dumps(note)}, "a" : 12345678.905, "b": 1e3, "c": null, "d": true, "\\u0065": -0.50}}\n'
    (parsed,) = evaluate(spark, parse_json_object(col("text")), text=[payload])
    assert dict(parsed) == {
        "note": note,
        "a": "12345678.905",
        "b": "1e3",
        "c": None,
        "d": "true",
        "e": "-0.50",
    }


@pytest.mark.parametrize(
    ("field", "accepted", "refused"),
    [
        (
            TRANSACTIONS["amount"],
            {
                "-0.005": Decimal("-0.01"),
                "0." + "4" * 60: Decimal("0.44"),
                "0" * 60 + "7": 7,
            },
            ["9999999999999.995", "9" * 60, "1e3", "5\n", " 5", "+5", "5.", "٣", ""],
        ),
        (
            TRANSACTIONS["account_id"],
            {"007": 7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "-1", "1.0"],
        ),
        (
            TRANSACTIONS["transaction_date"],
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-01-01",
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
            ],
        ),
        (
            USERS["start_date"],
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "0000-01-01"],
        ),
        (USERS["sex"], {"Ô": "Ô"}, ["", "M "]),
        (USERS["phone_number"], {"😀" * 20: "😀" * 20, "": ""}, ["1" * 21]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_cast_to_field_type_is_strict(spark, field, accepted, refused):
    actual = evaluate(
        spark, cast_to_field_type(col("text"), field), text=[*accepted, *refused]
    )
    assert actual == [*accepted.values(), *[None] * len(refused)]


def test_months_and_time_buckets_ignore_session_time_zone(spark):
    bucket_size = timedelta(minutes=15)
    timestamps = [
        datetime(2024, 3, 10, 2, 44, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(999, 1, 1),
    ]
    df = spark.createDataFrame(pa.table({"time": timestamps}), "time timestamp_ntz")
    assert collect_tuples(df.select(format_month("time").alias("month"))) == [
        ("2024-03",),
        ("1969-12",),
        ("0999-01",),
    ]
    bucket_starts = collect_tuples(
        df.select(
            time_bucket_start(
                time_bucket_index("time", bucket_size), bucket_size
            ).alias("start")
        )
    )
    assert bucket_starts == [
        (datetime(2024, 3, 10, 2, 30),),
        (datetime(1969, 12, 31, 23, 45),),
        (datetime(999, 1, 1),),
    ]
