"""Tests for secret scanning and guess-cost estimation. All keys, tokens and passwords are synthetic test data."""

import re
from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.guess_cost import JOIN_BITS, GuessModel, bits_per_character
from ledgerlake.llm.queries import secret_findings
from ledgerlake.llm.secret_scan import SecretScanner
from tests.llm.support import EDGE_CASE_TEXTS, create_dataframe, read_rows, write_corpus
from tests.support import collect_tuples

WORDS = ["summer", "horse", "stored", "correct"]
MODEL = GuessModel(WORDS)
SCANNER = SecretScanner(WORDS)
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX_SECRET = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def expected_pattern_findings(text):
    patterns = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("Summer2019", [("word", "Summer"), ("date", "2019")]),
        ("P@ssw0rd31-12-1999", [("word", "P@ssw0rd"), ("date", "31-12-1999")]),
        ("zxcvbnmhorse", [("walk", "zxcvbnm"), ("word", "horse")]),
        ("k7k7k7k7k7horse", [("repeat", "k7k7k7k7k7"), ("word", "horse")]),
        (
            "correctXq8Lhorse",
            [("word", "correct"), ("brute_force", "Xq8L"), ("word", "horse")],
        ),
        ("", []),
    ],
)
def test_each_pattern_is_recognised(value, expected):
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in MODEL.segments(value)
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("horse pass word 1999 12 qwe rty ab X ! é".split()), max_size=6
    )
)
def test_segmentation_has_minimum_guess_cost(parts):
    value = "".join(parts)
    matches = list(MODEL.patterns(value))

    @cache
    def min_cost(start):
        candidates = [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        candidates += [
            (end, (end - start) * bits_per_character(value))
            for end in range(start + 1, len(value) + 1)
        ]
        return min(
            (
                JOIN_BITS * bool(start) + bits + min_cost(end)
                for end, bits in candidates
            ),
            default=0,
        )

    assert MODEL.bits(value) == pytest.approx(min_cost(0))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pwd: x9!Kq#72vL and more", ["x9!Kq#72vL"]),
        ("My password is Tr4v#lZq81.", ["Tr4v#lZq81"]),
        ("db://admin:s3Xq9zLp@host/name", ["s3Xq9zLp"]),
        ("run --passphrase 'Zk29!mmQ'", ["Zk29!mmQ"]),
        ('password = "abcdef!Q 9z#"', ["abcdef!Q 9z#"]),
        ("Authorization: Bearer hQ7.zL09x-Wm", ["hQ7.zL09x-Wm"]),
        (
            "The password is stored elsewhere. pwd=changeme pwd=xxxxxxxxxxxx pwd=qwertyuiop",
            [],
        ),
        (
            'pwd=$DB_PASSWORD pwd="${db.pwd}" pwd=read_secret_from(vault) pwd="[REDACTED]"',
            [],
        ),
        ("token = hQ7zL09xWm", []),
    ],
)
def test_detects_hard_to_guess_values_in_credential_contexts(text, expected):
    assert [
        text[span.start : span.end]
        for span in SCANNER.spans(text)
        if span.kind == "password"
    ] == expected


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    texts = [
        f"😀 é Api_Key\" : '{HEX_SECRET}' {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {HEX_SECRET[:-1]} {HEX_SECRET.upper()}",
        "token=token=abcdef secret=short secret=token:abcdefgh ſecret=abcdefgh to\u212aen=abcdefgh token\t=abcdefgh",
        f"passwd={FAKE_ACCESS_KEY}{HEX_SECRET}",
        EDGE_CASE_TEXTS[-1] + " apikey=" + "Qx7/" * 5000,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("secrets"), documents=enumerate(texts + EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("folder", ["sample", "planted"], indirect=True)
def test_fixed_pattern_findings_match_reference_regexes(spark, folder):
    expected = [
        (id, *expected_pattern_findings(text))
        for id, text in read_rows(folder, "documents", "doc_id", "text")
    ]
    assert sorted(
        row[:5] for row in collect_tuples(secret_findings(spark, folder))
    ) == sorted(expected)
    assert any(row[1] for row in expected)


def test_all_spans_are_listed_in_order(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=[(1, f"pwd=x9!Kq#72 token={HEX_SECRET}"), (2, None)]
    )
    expected = [(1, "password:4:12,assign:13:43,hex:19:43"), (2, "")]
    assert (
        sorted(collect_tuples(secret_findings(spark, folder), "doc_id", "spans"))
        == expected
    )


def test_assignment_span_includes_key_but_only_value_is_redacted(spark):
    texts = ["😀 Token = 'abcdef'", f"{HEX_SECRET}api_key=abcdef"]
    rows = (
        create_dataframe(spark, "documents", enumerate(texts))
        .select(SCANNER.find("text"), SCANNER.redact("text"))
        .collect()
    )
    assert [([span[:3] for span in spans], text) for spans, text in rows] == [
        ([("assign", 2, 17)], "😀 Token = '[REDACTED]'"),
        ([("hex", 0, 25), ("assign", 24, 38)], "[REDACTED]pi_key=[REDACTED]"),
    ]


def test_redaction_removes_all_secrets_and_preserves_clean_text(spark):
    texts = [
        f'é token = "{HEX_SECRET}", pwd=x9!Kq#72 {FAKE_ACCESS_KEY}.'
    ] * 2 + EDGE_CASE_TEXTS
    redacted_df = create_dataframe(spark, "documents", enumerate(texts)).select(
        SCANNER.redact("text").alias("text")
    )
    expected = ['é token = "[REDACTED]", pwd=[REDACTED] [REDACTED].'] * 2 + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert collect_tuples(redacted_df.withColumn("left", SCANNER.find("text"))) == [
        (text, []) for text in expected
    ]


def test_handles_empty_documents_table(spark, tmp_path):
    assert secret_findings(spark, write_corpus(tmp_path)).collect() == []
