"""URL filtering using a site allowlist/blocklist and association rules mined from labelled URLs.

FP-growth finds URL token itemsets that frequently co-occur with a verdict. Those with enough support
and confidence become rules, and a URL is classified by its strongest matching rule (Liu et al., 1998).
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence, Sized
from itertools import chain, combinations, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from ledgerlake.llm.batches import text_or_empty
from ledgerlake.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_MAX_BASKET_TOKENS = 12
_OUTPUT_ROWS = 10_000

Tokens = tuple[str, ...]


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if missing."""
    host = regexp_extract(text_or_empty(url), _URL_PARTS, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return regexp_extract(text_or_empty(url), _URL_PARTS, 2)


def url_tokens(url: Column | str) -> Column:
    """Tokenize a URL into distinct letter runs, with A-Z lowercased and a component prefix, such as ``host:casino``."""
    lowercase_url = translate(
        text_or_empty(url), string.ascii_uppercase, string.ascii_lowercase
    )

    def extract_tokens(group: int, component: str) -> Column:
        words = regexp_extract_all(
            regexp_extract(lowercase_url, _URL_PARTS, group), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


def match_listed_site(host: Column, path: Column, sites: Mapping[str, str]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest match in a small site list, or null. Ties resolve to block.

    An entry such as ``example.com/en/`` matches URLs on that host or any subdomain that have its path prefix.
    """
    matches = []
    for site in sorted(
        sites, key=lambda site: (-len(site), sites[site] != BLOCK, site)
    ):
        domain, slash, path_prefix = site.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        matches.append(
            when(
                is_match,
                struct(lit(site).alias("rule"), lit(sites[site]).alias("verdict")),
            )
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


class Rule(NamedTuple):
    """An association rule that assigns ``verdict`` to URLs containing all of ``tokens``.

    ``support`` is the number of matching labelled URLs with that verdict, and ``confidence`` is their
    fraction of all matching labelled URLs.
    """

    tokens: tuple[str, ...]
    verdict: str
    support: int
    confidence: float


class _InvertedIndex:
    """Finds the token sets contained in a URL. Each set is indexed by its rarest token to reduce subset checks."""

    def __init__(self, token_sets: Sequence[Sequence[str]]):
        token_counts = Counter(chain.from_iterable(token_sets))
        self._postings = defaultdict(list)
        for set_id, tokens in enumerate(token_sets):
            self._postings[min(tokens, key=token_counts.get)].append(
                (set_id, frozenset(tokens))
            )

    def matches(self, token_lists: pa.Array) -> Iterator[list[int]]:
        for row_tokens in map(set, token_lists.to_pylist()):
            candidates = chain.from_iterable(
                self._postings.get(token, ()) for token in row_tokens
            )
            yield [set_id for set_id, tokens in candidates if tokens <= row_tokens]


def _check_rule_limit(itemsets: Sized, max_rules: int) -> None:
    if len(itemsets) > max_rules:
        raise ValueError(
            f"over {max_rules} token combinations are frequent; raise min_support or max_rules"
        )


def _find_frequent_itemsets(
    candidates: DataFrame, min_count: int, max_rules: int
) -> tuple[set[Tokens], dict[Tokens, int]]:
    """Return the itemsets with at least ``min_count`` URLs of one verdict, and the URL counts of the extendable ones.

    An itemset with a single verdict already has maximum confidence, so it is not extended. One whose URL count
    equals that of its rarest subset, ``part_urls``, is pruned: it has a redundant token, as do all its supersets.
    """
    counts = candidates.groupBy("tokens", "part_urls").agg(
        F.sum("urls").alias("urls"),
        F.sum(when(col("verdict") == BLOCK, col("urls")).otherwise(0)).alias("bad"),
    )
    frequent = counts.filter(
        f"greatest(bad, urls - bad) >= {min_count} AND NOT urls <=> part_urls"
    )
    _check_rule_limit(rows := frequent.limit(max_rules + 1).collect(), max_rules)
    return {tuple(row.tokens) for row in rows}, {
        tuple(row.tokens): row.urls for row in rows if 0 < row.bad < row.urls
    }


def _generate_candidate_itemsets(
    baskets: DataFrame, subset_counts: Mapping[Tokens, int]
) -> DataFrame:
    """Generate each basket's (k+1)-itemsets whose k-subsets are all in ``subset_counts`` (Apriori join and prune)."""
    itemsets = list(subset_counts)
    index = _InvertedIndex(itemsets)

    def generate_candidates(batch: pa.RecordBatch) -> Iterator[dict]:
        for basket, set_ids in zip(
            batch.select(["verdict", "urls"]).to_pylist(),
            index.matches(batch["tokens"]),
        ):
            for _, prefix_group in groupby(
                sorted(itemsets[set_id] for set_id in set_ids),
                lambda itemset: itemset[:-1],
            ):
                for first, second in combinations(prefix_group, 2):
                    tokens = first + second[-1:]
                    if min_subset_count := min(
                        subset_counts.get(subset, 0)
                        for subset in combinations(tokens, len(first))
                    ):
                        yield {
                            **basket,
                            "tokens": tokens,
                            "part_urls": min_subset_count,
                        }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(generate_candidates, batches))
        while chunk := list(islice(rows, _OUTPUT_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk)

    return baskets.mapInArrow(
        process_partition,
        "verdict string, urls bigint, tokens array<string>, part_urls bigint",
    )


def _fp_growth(
    baskets: DataFrame, min_count: int, max_tokens: int, max_rules: int
) -> set[Tokens]:
    """Run FP-growth to find the itemsets that co-occur with one verdict in at least ``min_count`` baskets."""
    if (num_baskets := baskets.count()) < min_count:
        return set()
    items = baskets.select(array_append("tokens", col("verdict")).alias("items"))
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(items).freqItemsets
    )
    tokens = sort_array(array_except("items", lit([ALLOW, BLOCK])))
    candidates = itemsets.filter(
        F.size(tokens).between(1, max_tokens) & (F.size(tokens) < F.size("items"))
    )
    _check_rule_limit(
        rows := candidates.select(tokens).distinct().limit(max_rules + 1).collect(),
        max_rules,
    )
    return {tuple(row[0]) for row in rows}


def _mine_frequent_combinations(
    examples: DataFrame, min_count: int, max_tokens: int, max_rules: int
) -> list[Tokens]:
    """Mine itemsets that co-occur with one verdict at least ``min_count`` times.

    The result includes every such itemset with higher confidence than its subsets. A URL's basket holds its
    extendable tokens. FP-growth enumerates every subset of a frequent basket, so it only runs on short baskets.
    Tokens from long baskets are combined level by level and counted across all baskets, since an itemset may
    only be frequent in the short and long baskets combined.
    """
    singletons = examples.select(
        explode("tokens").alias("token"), "verdict"
    ).selectExpr(
        "array(token) AS tokens", "verdict", "1L AS urls", "bigint(NULL) AS part_urls"
    )
    candidates, extendable = _find_frequent_itemsets(singletons, min_count, max_rules)

    @arrow_udf("array<string>")
    def build_baskets(token_lists: pa.Array) -> pa.Array:
        filtered_tokens = (
            [token for token in tokens if (token,) in extendable]
            for tokens in token_lists.to_pylist()
        )
        return pa.array(map(sorted, filtered_tokens), pa.list_(pa.string()))

    baskets = materialize(examples.withColumn("tokens", build_baskets("tokens")))
    is_long = F.size("tokens") > _MAX_BASKET_TOKENS
    candidates |= _fp_growth(baskets.filter(~is_long), min_count, max_tokens, max_rules)

    long_basket_tokens = (
        baskets.filter(is_long).select(explode("tokens")).distinct().collect()
    )
    subset_counts = {
        subset: extendable[subset] for subset in map(tuple, long_basket_tokens)
    }
    basket_counts = baskets.groupBy("tokens", "verdict").agg(count("*").alias("urls"))
    partitioned = basket_counts.repartition(
        examples.sparkSession.sparkContext.defaultParallelism, "tokens"
    )
    for _ in range(1, max_tokens):
        if not subset_counts:
            break
        frequent, subset_counts = _find_frequent_itemsets(
            _generate_candidate_itemsets(partitioned, subset_counts),
            min_count,
            max_rules,
        )
        candidates |= frequent
    _check_rule_limit(candidates, max_rules)
    return sorted(tokens for tokens in candidates if len(tokens) <= max_tokens)


def mine_url_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.005,
    min_examples: int = 5,
    min_confidence: float = 0.9,
    max_tokens: int = 3,
    max_rules: int = 200_000,
) -> list[Rule]:
    """Mine rules of up to ``max_tokens`` tokens from the ``url`` and ``verdict`` columns, sorted strongest first.

    A rule must meet ``min_support`` (a fraction of rows), ``min_examples`` (a row count) and ``min_confidence``,
    and have higher confidence than every rule built from a subset of its tokens. These metrics use full URLs
    and all rows, including duplicates. Other columns, and rows whose verdict is not allow or block, are ignored.
    Returns an empty list if there are too few rows. Block rules sort first on ties.
    """
    with scratch_scope(labelled_urls.sparkSession):
        valid_rows = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
        examples = materialize(
            valid_rows.select(url_tokens("url").alias("tokens"), "verdict")
        )
        num_examples = examples.count()
        min_count = max(1, min_examples, math.ceil(min_support * num_examples))
        if num_examples < min_count:
            return []
        candidates = _mine_frequent_combinations(
            examples, min_count, max_tokens, max_rules
        )
        index = _InvertedIndex(candidates)

        @arrow_udf("array<int>")
        def match_itemsets(token_lists: pa.Array) -> pa.Array:
            return pa.array(index.matches(token_lists), pa.list_(pa.int32()))

        matches = examples.select(
            explode_outer(match_itemsets("tokens")).alias("number"), "verdict"
        )
        counts = Counter(
            {
                (set_id, verdict): n
                for set_id, verdict, n in matches.groupBy(matches.columns)
                .count()
                .collect()
            }
        )

    rules = {
        (tokens, verdict): Rule(
            tokens,
            verdict,
            support,
            support / (counts[set_id, ALLOW] + counts[set_id, BLOCK]),
        )
        for set_id, tokens in enumerate(candidates)
        for verdict in (ALLOW, BLOCK)
        if (support := counts[set_id, verdict]) >= min_count
    }

    def improves_confidence(rule: Rule) -> bool:
        subsets = chain.from_iterable(
            combinations(rule.tokens, size) for size in range(1, len(rule.tokens))
        )
        subrules = filter(
            None, (rules.get((subset, rule.verdict)) for subset in subsets)
        )
        return all(subrule.confidence < rule.confidence for subrule in subrules)

    selected_rules = [
        rule
        for rule in rules.values()
        if rule.confidence >= min_confidence and improves_confidence(rule)
    ]
    return sorted(
        selected_rules,
        key=lambda rule: (
            -rule.confidence,
            -rule.support,
            rule.verdict != BLOCK,
            rule.tokens,
        ),
    )


def match_strongest_rule(url: Column | str, rules: Sequence[Rule]) -> Column:
    """Return the first rule matching the full URL as a struct, or null if no rule matches or the URL is null."""
    index = _InvertedIndex([rule.tokens for rule in rules])
    rule_type = pa.struct(
        zip(
            Rule._fields, (pa.list_(pa.string()), pa.string(), pa.int64(), pa.float64())
        )
    )
    rule_array = pa.array(rules, rule_type)

    @arrow_udf(
        "struct<tokens: array<string>, verdict: string, support: bigint, confidence: double>"
    )
    def first_match(token_lists: pa.Array) -> pa.Array:
        return rule_array.take(
            pa.array(
                [
                    min(rule_ids, default=None)
                    for rule_ids in index.matches(token_lists)
                ],
                pa.int32(),
            )
        )

    return first_match(url_tokens(url))
