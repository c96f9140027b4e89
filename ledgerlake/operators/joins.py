"""Many-to-one joins with size-checked broadcasts and salting for hot keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from ledgerlake.operators.skew import (
    find_hot_keys_from_counts,
    hash_is_in,
    find_hot_keys,
)
from ledgerlake.sources.scratch import materialize

# Takes a dimension and a join type, and joins the dimension to a pre-bound fact DataFrame.
Lookup = Callable[[DataFrame, str], DataFrame]


def estimated_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of a DataFrame that has at most one row per row of its input tables.

    Spark estimates a join's size as the product of its inputs. A many-to-one join doesn't multiply rows,
    so the estimate is capped at the total size of the input tables.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)


def fits_broadcast(dimension: DataFrame) -> bool:
    """Whether the dimension is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = dimension.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimated_bytes(dimension) <= int(number) * 1024 ** ["", *"kmgtp"].index(
        unit
    )


def _prepare_salted_lookup(
    facts: DataFrame,
    keys: list[str],
    skew_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> Lookup:
    """Detect hot keys in the facts and return a join function that salts them across tasks."""
    if key_counts is None:
        hot_keys = find_hot_keys(facts if skew_from is None else skew_from, keys)
    else:
        hot_keys = find_hot_keys_from_counts(key_counts, keys)
    if not hot_keys:
        return lambda dimension, how: facts.join(dimension, keys, how)

    # Hashes depend on the data type, so cast to the facts' key types to make both sides agree on which keys are hot.
    typed_keys = [col(key).try_cast(facts.schema[key].dataType) for key in keys]
    salt_count = when(
        hash_is_in(typed_keys, hot_keys), max(hot_keys.values())
    ).otherwise(1)
    # Derive the salt from a hash of the row or its id, so that partitioning is deterministic across task retries.
    salt_cols = ["id"] if "id" in facts.columns and "id" not in keys else facts.columns
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*salt_cols), salt_count))

    def salted_join(dimension: DataFrame, how: str) -> DataFrame:
        salted_dimension = dimension.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")

    return salted_join


def prepare_lookup(facts: DataFrame, keys: Sequence[str]) -> Lookup:
    """Detect hot keys once and return a function that joins the same facts to a new dimension in each iteration.

    These joins always shuffle, because broadcasting would collect the whole dimension on the driver
    in every iteration.
    """
    salted_join = _prepare_salted_lookup(facts, list(keys))
    return lambda dimension, how: salted_join(dimension.hint("merge"), how)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skew_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    reread: bool = False,
) -> DataFrame:
    """Join facts to a dimension with one row per key: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    A dimension within the broadcast threshold is broadcast. Otherwise both sides are shuffled and hot
    keys are salted: their fact rows are spread across tasks and their dimension row is replicated to each.
    ``skew_from`` is a DataFrame with the same hot keys as the facts that is cheaper to sample.
    ``key_counts`` provides precomputed fact counts per key in a ``rows`` column, which avoids sampling.
    ``reread`` materializes the result of a shuffle join, for callers that read it more than once.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    joined = _prepare_salted_lookup(facts, keys, skew_from, key_counts)(dimension, how)
    return materialize(joined) if reread else joined


def orphan_flag_name(column: str) -> str:
    """Return the name of the flag column that ``with_orphan_flags`` adds for a foreign key."""
    return f"{column}_is_orphan"


def with_orphan_flags(
    df: DataFrame, parents: Mapping[str, DataFrame], *, costly: bool = False
) -> DataFrame:
    """Add a flag per foreign key column, marking non-null values with no matching ``id`` in the parent table.

    For a large parent, only distinct key values are shuffled, once for all columns that reference it.
    The missing keys are usually few enough to broadcast, which avoids shuffling the input rows.
    This takes extra scans, so set ``costly`` to materialize an expensive input first.
    """
    parent_ids = {
        column: parent.select(col("id").alias(column))
        for column, parent in parents.items()
    }
    can_broadcast = {column: fits_broadcast(ids) for column, ids in parent_ids.items()}
    flagged = df = materialize(df) if costly and not all(can_broadcast.values()) else df

    @cache
    def find_missing_keys(parent: DataFrame) -> DataFrame:
        foreign_keys = array(
            *(column for column in parents if parents[column] is parent)
        )
        values = df.select(explode(foreign_keys).alias("id")).distinct()
        return materialize(
            values.join(parent.select("id"), "id", "left_anti").withColumn(
                "is_missing", lit(True)
            )
        )

    for column, ids in parent_ids.items():
        flag = orphan_flag_name(column)
        if can_broadcast[column]:
            flagged = flagged.join(
                broadcast(ids.withColumn(flag, lit(False))), column, "left"
            )
            flagged = flagged.withColumn(flag, coalesce(flag, col(column).isNotNull()))
        else:
            flagged = lookup_join(
                flagged,
                find_missing_keys(parents[column]).toDF(column, flag),
                column,
                "left",
                skew_from=df,
            )
            flagged = flagged.withColumn(flag, col(flag).isNotNull())
    return flagged
