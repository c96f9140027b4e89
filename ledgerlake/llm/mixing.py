"""Mixing sources to target weights, into shuffled output shards, with built-in functions only.

Each source's documents are laid end to end in a random order, once per epoch, up to the source's
target, and that stream is cut into blocks. A binary tree then splits the sources' block quotas among
the shards. Each split is a multivariate hypergeometric draw, so the shards are composed just as after
one global shuffle of all blocks, without that shuffle. Every shard takes its own range of each
source's permuted blocks and shuffles their documents locally.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerlake.llm.tables import deduplicate_by_doc_id
from ledgerlake.operators.aggregates import total
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import accumulate, with_row_numbers
from ledgerlake.sources.scratch import materialize

# A node of the tree has a row for each range of this many sources.
_SOURCES_PER_RANGE = 256
_MIN_SHARDS = 64
_WORDS_PER_SHARD = 50_000_000
_LEVELS_PER_STAGE = 6
# A prime above any quota, so that multiplying by it permutes the blocks of a source.
_STRIDE = 2**61 - 1


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """The given weight for each named source, and 0 for the others."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cyclic_weights(*weights: float) -> Column:
    """These weights over and over, for the sources in order of their names, with the null source last."""
    return get(
        lit([float(weight) for weight in weights]),
        (col("source_number") % len(weights)).cast("int"),
    )


def _allocate_budget(
    sources: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Share the budget by weight, giving what a full source can't take to the others.

    Sources fill up in order of capacity per weight. Supposing that the first few are full gives a lower
    bound on the words per unit of weight that the rest must take, and the highest bound is the answer.
    """
    capacity = col("source_size") * float(max_epochs)
    weighted = materialize(
        with_row_numbers(
            sources.withColumn("is_null", isnull("source")),
            ["is_null", "source"],
            "source_number",
            after=-1,
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "full_at", coalesce(try_divide(capacity, "weight"), lit(sys.float_info.max))
        )
    )
    filled = accumulate(
        weighted,
        [],
        ["full_at", "source_number"],
        {"before": total("source_size")},
        inclusive=False,
    )
    # Summed from the far end, since subtracting from the total would lose weights that are small beside the others.
    backwards = materialize(filled).withColumns(
        {"back": -col("full_at"), "back_number": -col("source_number")}
    )
    levels = materialize(
        accumulate(
            backwards, [], ["back", "back_number"], {"weight_left": total("weight")}
        )
    )
    bound = try_divide(budget - col("before") * float(max_epochs), "weight_left")
    target = least(
        capacity, col("weight") * levels.agg(zeroifnull(F.max(bound))).first()[0]
    )
    return levels.select(
        *sources.columns, "source_number", "weight", target.alias("target")
    )


def _hash_to_uniform(*keys: Column) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def sample_hypergeometric(
    population: Column,
    marked: Column,
    draws: Column,
    seed: Column,
    then: Callable[[Column], Column] = lambda x: x,
) -> Column:
    """How many of ``draws`` items, taken without replacement, are marked. ``then`` is applied to that number.

    The outcomes are visited in order, and each replaces the choice with its share of the probability
    seen so far. Those further than 10 deviations and 30 from the mean, rarer than 1e-19, are skipped.
    """
    marked_share, drawn_share = (
        part / greatest(population, lit(1)) for part in (marked, draws)
    )
    mean = draws * marked_share
    reach = 10 * sqrt(mean * (1 - greatest(marked_share, drawn_share))) + 30
    lowest = greatest(lit(0), draws + marked - population, floor(mean - reach))
    highest = least(marked, draws, ceil(mean + reach))

    def visit(state: Column, x: Column) -> Column:
        odds = (
            state.share
            * (marked - x)
            * (draws - x)
            / (x + 1)
            / (population - marked - draws + x + 1)
        )
        choice = when(_hash_to_uniform(seed, x) < state.share, x).otherwise(
            state.choice
        )
        return struct((odds / (1 + odds)).alias("share"), choice.alias("choice"))

    start = struct(lit(1.0).alias("share"), lowest.alias("choice"))
    return aggregate(
        sequence(lowest, highest), start, visit, lambda state: then(state.choice)
    )


def _make_shard_splitter(seed: int) -> Callable[[DataFrame], DataFrame]:
    """The step that halves each node's range of shards, and draws the left half's blocks source by source."""

    def draw(urn: Column, quota: Column) -> Column:
        def without(drawn: Column) -> Column:
            taken = when(quota.is_rest, urn.wanted - drawn).otherwise(drawn)
            left = (urn.left - quota.blocks).alias("left")
            wanted = (urn.wanted - taken).alias("wanted")
            return struct(left, wanted, concat(urn.taken, array(taken)).alias("taken"))

        key = xxhash64(lit(seed), "shard", "shards", quota.source_number)
        marked = when(quota.is_rest, urn.left - quota.blocks).otherwise(quota.blocks)
        return sample_hypergeometric(urn.left, marked, urn.wanted, key, without)

    def child(
        shard: Column, shards: Column, part: Callable[[Column, Column], Column]
    ) -> Column:
        quotas = F.filter(
            zip_with("quotas", "taken", part), lambda quota: quota.blocks > 0
        )
        return struct(
            shard.alias("shard"), shards.alias("shards"), quotas.alias("quotas")
        )

    def remainder(quota: Column, taken: Column) -> Column:
        return quota.withField("first", quota.first + taken).withField(
            "blocks", quota.blocks - taken
        )

    full_urn = expr(
        "struct(blocks AS left, blocks * half div shards AS wanted, array()::array<bigint> AS taken)"
    )
    left = child(
        col("shard"), col("half"), lambda quota, taken: quota.withField("blocks", taken)
    )
    right = child(col("shard") + col("half"), col("shards") - col("half"), remainder)
    blocks = aggregate(
        "quotas", lit(0).cast("bigint"), lambda so_far, quota: so_far + quota.blocks
    )
    drawn = aggregate("quotas", full_urn, draw, lambda urn: urn.taken)
    return lambda nodes: (
        nodes.withColumns({"blocks": blocks, "half": expr("shards div 2")})
        .withColumn("taken", drawn)
        .select("leaf", inline(array(left, right)))
        .filter("exists(quotas, quota -> quota.source_number >= 0)")
    )


def _build_source_ranges(quotas: DataFrame) -> DataFrame:
    """The ``quotas`` of each range of sources, led by a few with negative numbers that stand for all other ranges.

    Each range is a ``leaf`` of a binary tree, and gets the total of every branch off its path, from the root
    down. Both sides of a fork make the same draw for the lower branch, and the higher one takes the rest
    (``is_rest``). So all ranges agree on every split without meeting.
    """

    def quota(number: str, is_rest: str) -> str:
        fields = f"bigint({number}) AS source_number, blocks AS of_source, 0L AS first, blocks, {is_rest} AS is_rest"
        return f"struct({fields}) AS quota"

    quotas = quotas.filter("blocks > 0")
    depth = (
        (quotas.agg(F.max("source_number")).first()[0] or 0) // _SOURCES_PER_RANGE
    ).bit_length()
    placed = quotas.withColumn(
        "leaf", expr(f"source_number div {_SOURCES_PER_RANGE} + {2**depth}")
    )
    entries = placed.selectExpr("leaf", quota("source_number", "false"))
    if depth:
        branch = explode(
            array(*(shiftright("leaf", height) for height in range(depth)))
        )
        paths = materialize(
            placed.groupBy("leaf")
            .agg(F.sum("blocks").alias("blocks"))
            .withColumn("branch", branch)
        )
        totals = paths.groupBy("branch").agg(F.sum("blocks").alias("blocks"))
        others = lookup_join(
            paths.selectExpr("leaf", "branch ^ 1 AS branch"), totals, "branch"
        )
        entries = entries.union(
            others.selectExpr(
                "leaf", quota(f"branch div 2 - {2**depth}", "branch % 2 = 1")
            )
        )
    return entries.groupBy("leaf").agg(
        sort_array(collect_list("quota")).alias("quotas")
    )


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """The ``shard`` of every ``block`` of every ``source_number``, given how many ``blocks`` each source has."""
    nodes = _build_source_ranges(quotas).selectExpr(
        "leaf", "0L AS shard", f"{shards}L AS shards", "quotas"
    )
    split = _make_shard_splitter(seed)
    for level in range((shards - 1).bit_length() + 1):
        nodes = split(nodes) if level else nodes
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "leaf", "shard"
            )
    dealt = nodes.select("shard", inline("quotas")).filter("source_number >= 0")
    places = dealt.withColumn(
        "place", explode(sequence("first", col("first") + col("blocks") - 1))
    )
    block = pmod(
        col("place").cast("decimal(18)") * _STRIDE + F.hash(lit(seed), "source_number"),
        "of_source",
    )
    return places.select("source_number", block.cast("bigint").alias("block"), "shard")


@dataclass(frozen=True)
class MixPlan:
    """The plan of a mix.

    ``documents`` has each ``doc_id`` with its ``size`` and its ``source``, ``source_size``, ``weight`` and
    ``target``. ``draws`` has a row per copy taken: ``doc_id``, ``size``, ``epoch``, ``shard`` and ``position``.
    """

    documents: DataFrame
    draws: DataFrame

    def _placed(self, documents: DataFrame) -> DataFrame:
        places = self.draws.groupBy("doc_id").agg(
            collect_list(struct("shard", "position")).alias("places")
        )
        rows = (
            deduplicate_by_doc_id(documents)
            .join(places, "doc_id")
            .select("row", inline("places"))
        )
        return rows.repartition("shard").sortWithinPartitions("shard", "position")

    def rows(self, documents: DataFrame) -> DataFrame:
        """The documents with all their columns, once per copy taken. Each shard lies in one partition, in order."""
        return self._placed(documents).select("row.*")

    def write(self, documents: DataFrame, path: str) -> None:
        """Write each shard to its own new Parquet folder, as the ``position`` and the ``row`` of every copy."""
        self._placed(documents).write.partitionBy("shard").parquet(path)


def plan_mix(
    documents: DataFrame,
    weight: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    shards: int | None = None,
    block_words: int = 4_096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the words of the corpus, taking no document over ``max_epochs`` times.

    ``weight`` is an expression on ``source``, ``source_size`` and ``source_number``; null or less than 0
    counts as 0. Documents are taken whole, so a source misses its target by at most half a document.
    Shards hold about 50 million words unless their number is given. The same seed gives the same mix.

    The null source is a source like any other. A text that is null or has no words is never taken. Rows
    that share a ``doc_id`` are one document, rows without one are left out, and other columns are ignored.
    """
    measures = struct(xxhash64("text"), word_count("text").alias("size"), "source")
    measured = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", measures.alias("measures")
    )
    sizes = (
        measured.groupBy("doc_id")
        .agg(F.min("measures").alias("of"))
        .select("doc_id", "of.size", "of.source")
    )
    sizes = materialize(sizes)
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    words = sources.selectExpr("zeroifnull(sum(source_size))").first()[0]
    sources = _allocate_budget(sources, weight, float(budget_share * words), max_epochs)
    # Within a struct, the null source equals itself.
    sizes, known = (
        rows.withColumn("name", struct("source")) for rows in (sizes, sources)
    )
    sized = lookup_join(sizes, known.drop("source"), "name", reread=True).drop("name")

    ordered = (
        sized.filter("size > 0")
        .drop("source")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
    )
    copies = (
        accumulate(
            ordered,
            ["source_number"],
            ["draw", "doc_id"],
            {"before": total("size")},
            inclusive=False,
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("start", expr("epoch * source_size + before"))
        .filter("start + size / 2 <= target")
        .withColumn("block", expr(f"start div {block_words}"))
    )
    quotas = sources.select(
        "source_number", ceil(col("target") / block_words).alias("blocks")
    )
    blocks = assign_blocks_to_shards(
        quotas,
        shards or max(_MIN_SHARDS, int(budget_share * words / _WORDS_PER_SHARD)),
        seed,
    )
    shuffled = Window.partitionBy("shard").orderBy(
        xxhash64("draw", "epoch"), "doc_id", "epoch"
    )
    draws = copies.join(materialize(blocks), ["source_number", "block"]).select(
        "doc_id",
        "size",
        "epoch",
        "shard",
        (row_number().over(shuffled) - 1).alias("position"),
    )
    return MixPlan(sized.drop("source_number"), materialize(draws))
