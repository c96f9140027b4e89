"""Test that the skew-safe operators match Spark's built-ins and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    rank,
    spark_partition_id,
    struct,
)

from ledgerlake.operators.aggregates import (
    count,
    maximum,
    minimum,
    summarise,
    summarise_with_dimension,
    total,
)
from ledgerlake.operators.joins import fits_broadcast, lookup_join
from ledgerlake.operators.ordered import accumulate, with_row_numbers, with_ranks
from ledgerlake.operators.skew import bounded_sample
from tests.support import assert_same_rows, settings, collect_tuples

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def facts(spark):
    """A skewed fact table: half the rows have key 0 and the same timestamp, and a tenth have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 997 END AS key",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' + make_dt_interval(0, 0, 0, id % 2 * (id % 7)) AS time",
        "CAST(nullif(id % 13, 3) - 6 AS DECIMAL(15,2)) AS amount",
    )


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.range(0, 997, 2).selectExpr("id AS key", "id % 5 AS label")


@pytest.fixture
def fixed_partitions(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        yield


def max_partition_rows(df):
    return max(
        Counter(
            collect_tuples(df.withColumn("task", spark_partition_id()), "task")
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_builtin_join(facts, dimension, no_broadcast, how):
    assert_same_rows(
        lookup_join(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


def test_salted_lookup_joins_int_and_bigint_keys(facts, dimension, no_broadcast):
    int_dimension = dimension.withColumn("key", col("key").cast("int"))
    assert_same_rows(
        lookup_join(facts, int_dimension, "key"), facts.join(int_dimension, "key")
    )


def test_salted_lookup_distributes_hot_key(
    facts, dimension, no_broadcast, fixed_partitions
):
    assert max_partition_rows(facts.join(dimension, "key", "left")) >= ROW_COUNT / 2
    assert (
        max_partition_rows(lookup_join(facts, dimension, "key", "left"))
        < ROW_COUNT / 10
    )


def test_fits_broadcast_respects_size_threshold(spark, dimension):
    assert fits_broadcast(
        dimension.join(dimension.withColumnRenamed("label", "other"), "key")
    )
    assert not fits_broadcast(spark.range(10**9))


def test_preaggregation_matches_aggregation_after_join(facts, dimension, no_broadcast):
    measures = {"rows": count(), "sum": total("amount"), "first": minimum("id")}
    expected = summarise(facts.join(dimension, "key"), ["label", "time"], measures)
    assert_same_rows(
        summarise_with_dimension(facts, dimension, "key", ["label", "time"], measures),
        expected,
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [[], ["key"], ["id"]])
def test_accumulate_matches_window_aggregation(facts, keys, inclusive):
    window = (
        Window.partitionBy(*keys)
        .orderBy("time", "turn")
        .rowsBetween(Window.unboundedPreceding, inclusive - 1)
    )
    df = facts.withColumn("turn", -col("id"))
    expected = df.withColumns(
        {
            "sum": coalesce(F.sum("amount").over(window), lit(0)),
            "latest": F.max(struct("time", "turn")).over(window),
            "lowest": F.min("id").over(window),
        }
    )
    measures = {
        "sum": total("amount"),
        "latest": maximum(struct("time", "turn")),
        "lowest": minimum("id"),
    }
    actual = accumulate(df, keys, ["time", "turn"], measures, inclusive=inclusive)
    assert_same_rows(
        *(
            result.select("id", "sum", "latest.*", "lowest")
            for result in (actual, expected)
        )
    )


def test_accumulate_distributes_hot_key_with_identical_timestamps(
    facts, fixed_partitions
):
    assert (
        max_partition_rows(
            accumulate(facts, ["key"], ["time", "id"], {"sum": total("amount")})
        )
        < ROW_COUNT / 10
    )


def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, facts, fixed_partitions
):
    numbered_df = with_row_numbers(
        facts.selectExpr("id * id AS line_id").repartition(13),
        ["line_id"],
        "id",
        after=41,
    )
    assert sorted(collect_tuples(numbered_df)) == [
        (number**2, number + 42) for number in range(ROW_COUNT)
    ]
    assert max_partition_rows(numbered_df) < ROW_COUNT / 8


def test_ranks_match_global_window(facts, no_broadcast):
    df = facts.dropna()
    expected = df.withColumns(
        {
            f"{name}_rank": rank().over(Window.orderBy(desc(name)))
            for name in ("key", "id")
        }
    )
    assert_same_rows(
        with_ranks(df, key_rank="key", id_rank="id").select(expected.columns), expected
    )


def test_sample_size_does_not_grow_with_input(spark):
    assert (
        bounded_sample(spark.range(10**6)).count()
        == bounded_sample(spark.range(10**7)).count()
    )
