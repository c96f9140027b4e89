"""Tests for URL parsing, allowlist/blocklist matching and rule mining. All URLs are synthetic test data."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from ledgerlake.llm.queries import url_verdicts
from ledgerlake.llm.url_filter import Rule, mine_url_rules, match_strongest_rule
from tests.llm.support import read_rows, write_corpus
from tests.support import collect_tuples


def test_parses_urls_and_matches_listed_sites(spark, tmp_path):
    cases = [
        (
            "https://WWW.Example.com/en/A?x=1#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/1",
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("ftp://net/es/x://y\nz", "net", "/es/x://y\nz", "net/es/", "block"),
        ("http://É.net/fr", "É.net", "/fr", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = url_verdicts(
        spark,
        write_corpus(tmp_path, pages=[(id, case[0]) for id, case in enumerate(cases)]),
    )
    assert [row[1:5] for row in sorted(collect_tuples(result_df))] == [
        case[1:] for case in cases
    ]


def test_rule_mining_and_lookup_match_brute_force(spark):
    rng, rows = random.Random(1), []
    for _ in range(600):
        site, topic, tld = map(
            rng.choice,
            (["free", "news", "shop"], ["bets", "cars", "maps"], ["org", "biz"]),
        )
        is_blocked = (site, topic) == ("free", "bets") or rng.random() < 0.04
        rows.append(
            (
                f"http://{site}.{tld}/{topic}/{rng.randrange(99)}",
                "block" if is_blocked else "allow",
            )
        )

    def tokenize(url):
        site, tld, topic = re.findall("[a-z]+", url)[1:]
        return sorted([f"host:{site}", f"host:{tld}", f"path:{topic}"])

    counts = Counter(
        (itemset, verdict)
        for url, verdict in rows
        for size in (1, 2, 3)
        for itemset in combinations(tokenize(url), size)
    )
    rules = [
        Rule(*key, n, n / (counts[key[0], "allow"] + counts[key[0], "block"]))
        for key, n in counts.items()
    ]
    strong_rules = [
        rule for rule in rules if rule.support >= 30 and rule.confidence >= 0.9
    ]
    redundant_rules = {
        rule
        for rule, other in product(strong_rules, strong_rules)
        if set(other.tokens) < set(rule.tokens) and other.verdict == rule.verdict
        if other.confidence >= rule.confidence
    }
    invalid_rows = [(None, "block"), (rows[0][0], None), (rows[0][0], "maybe")]
    labelled_df = spark.createDataFrame(
        rows + invalid_rows, "url string, verdict string"
    ).selectExpr("*", "1 AS tokens")
    mined_rules = mine_url_rules(labelled_df, min_examples=30)
    assert set(mined_rules) == set(strong_rules) - redundant_rules
    assert [rule.tokens for rule in mined_rules if rule.verdict == "block"] == [
        ("host:free", "path:bets")
    ]

    for url, actual_rule in collect_tuples(
        labelled_df.select("url", match_strongest_rule("url", mined_rules))
    ):
        expected_rule = next(
            (
                rule
                for rule in mined_rules
                if url and set(rule.tokens) <= set(tokenize(url))
            ),
            None,
        )
        assert (actual_rule and tuple(actual_rule["tokens"])) == (
            expected_rule and expected_rule.tokens
        )


def test_long_repeated_urls_are_mined_and_matched_without_truncation(spark):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=2)]
    long_url = "http://long.biz/" + "/".join(words)
    rows = [(long_url, "block"), ("http://long.biz/", "allow")] * 9
    labelled_df = spark.createDataFrame(rows, ["url", "verdict"])
    rules = mine_url_rules(labelled_df)
    assert sorted(rule.tokens for rule in rules) == [
        (f"path:{word}",) for word in words
    ]
    unseen_df = spark.createDataFrame(
        [("http://other.biz/" + "filler/" * 50_000 + "jj",)], ["url"]
    )
    assert (
        unseen_df.select(match_strongest_rule("url", rules)["verdict"]).first()[0]
        == "block"
    )


def brute_force_rules(rows, min_support, max_tokens=3):
    counts = Counter()
    for url, verdict in rows:
        parts = zip(
            ("host", "path", "query"), re.search(r"://([^/]*)([^?]*)(.*)", url).groups()
        )
        tokens = sorted(
            {
                f"{name}:{word}"
                for name, part in parts
                for word in re.findall("[a-z]+", part)
            }
        )
        counts.update(
            (itemset, verdict)
            for size in range(max_tokens)
            for itemset in combinations(tokens, size + 1)
        )
    confidences = {
        key: n / (counts[key[0], "allow"] + counts[key[0], "block"])
        for key, n in counts.items()
        if n >= min_support
    }
    return {
        Rule(tokens, verdict, counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9
        if all(
            confidences[subset, verdict] < confidence
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
    }


@pytest.mark.parametrize("long_urls", [6, 1])
def test_rule_combines_host_and_query_tokens_across_long_path(spark, long_urls):
    paths = ["-".join("abcdefghijklmnop")] * long_urls + [""] * (6 - long_urls)
    rows = [
        (
            f"http://{site}.biz/{path}?{query}",
            "block" if (site, query) == ("bets", "aff") else "allow",
        )
        for site, path, query in product(["bets", "news"], paths, ["aff", "home"])
    ]
    rules = mine_url_rules(
        spark.createDataFrame(rows, ["url", "verdict"]), min_examples=6
    )
    assert Rule(("host:bets", "query:aff"), "block", 6, 1.0) in rules
    assert set(rules) == brute_force_rules(rows, 6)


def test_rules_from_mixed_length_urls_match_brute_force(spark):
    rng, rows = random.Random(2), []
    for _ in range(200):
        site = rng.choice(["bets", "news"])
        query = rng.choice(["aff", "home"])
        words = rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(0, 18))
        is_blocked = (
            (site, query) == ("bets", "aff") and "a" in words
        ) or rng.random() < 0.1
        rows.append(
            (
                f"http://{site}.biz/{'-'.join(words)}?{query}",
                "block" if is_blocked else "allow",
            )
        )
    rules = mine_url_rules(
        spark.createDataFrame(rows, ["url", "verdict"]), min_examples=8, max_tokens=4
    )
    assert set(rules) == brute_force_rules(rows, 8, max_tokens=4)


def test_prunes_itemsets_of_tokens_that_always_co_occur(spark):
    path = "/".join(map("".join, product("abcdefg", repeat=3)))
    rows = [
        (f"http://bets.biz/{path}", "block"),
        (f"http://news.biz/{path}", "allow"),
    ] * 5
    rules = mine_url_rules(spark.createDataFrame(rows, ["url", "verdict"]))
    assert [rule.tokens for rule in rules] == [("host:bets",), ("host:news",)]


def test_mined_rules_apply_only_to_unlisted_pages(spark, sample):
    rows = url_verdicts(spark, sample).collect()
    assert sorted((row.page_id,) for row in rows) == sorted(
        read_rows(sample, "pages", "page_id")
    )
    assert not any(row.rule and row.mined_rule for row in rows)
    assert {row.verdict for row in rows if row.mined_rule} == {"allow", "block"}


def test_handles_empty_pages_table(spark, tmp_path):
    assert url_verdicts(spark, write_corpus(tmp_path)).isEmpty()
