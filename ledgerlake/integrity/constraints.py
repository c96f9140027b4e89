"""Jobs that report violations of the declared constraints, which file storage does not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    inline,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    map_keys,
    struct,
    transform_values,
    when,
    xxhash64,
)

from ledgerlake.functions.parsing import (
    matches_type_format,
    in_domain,
    parse_json_object,
)
from ledgerlake.functions.text import fold
from ledgerlake.model import DETAILS, EXTRACTS, LINE_TARGETS, Table
from ledgerlake.operators.aggregates import count, minimum, summarise
from ledgerlake.operators.frames import union_by_name
from ledgerlake.operators.joins import lookup_join, orphan_flag_name, with_orphan_flags
from ledgerlake.operators.threads import side_by_side
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize


def _find_violations(
    df: DataFrame, table: Table, rules: Mapping[str, Column], value_col: str
) -> DataFrame:
    """Return one row per input row and rule whose expression is non-null, with that value in ``value_col``."""
    results = array(
        *(
            struct(lit(rule).alias("rule"), value.alias(value_col))
            for rule, value in rules.items()
        )
    )
    return (
        df.filter(coalesce(*rules.values()).isNotNull())
        .select("id", inline(results))
        .filter(isnotnull(value_col))
        .selectExpr(f"'{table.name}' AS table_name", "rule", "id AS row_id", value_col)
    )


def _parse_load_rows(ledger: Ledger) -> DataFrame:
    lines = ledger.load_rows.withColumnsRenamed(
        {"target": "table_name", "line_id": "row_id"}
    )
    return lines.select(
        "table_name", "row_id", parse_json_object(col("payload")).alias("sent")
    )


def _required_columns(*, with_default: bool) -> Column:
    """Return the required columns of the line's target table, filtered by whether they have a default."""
    columns_by_table = {
        table.name: [
            field.name
            for field in table.fields
            if field.required and (field.default is not None) == with_default
        ]
        for table in LINE_TARGETS
    }
    return coalesce(
        *(
            when(col("table_name") == target, lit(cols))
            for target, cols in columns_by_table.items()
        )
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find required columns that are null or missing in incoming lines.

    A column with a default may be omitted, but not explicitly null. A payload that is not a JSON object
    is reported once, under the rule 'payload'.
    """
    payload = col("sent")
    overridden_defaults = array_intersect(
        _required_columns(with_default=True), map_keys(payload)
    )
    required = coalesce(
        concat(_required_columns(with_default=False), overridden_defaults),
        lit(["payload"]),
    )
    # Deduplicate redelivered lines after filtering, since the violations are far smaller than the full feed.
    return (
        _parse_load_rows(Ledger.of(spark, source))
        .filter(col("table_name").isin([table.name for table in LINE_TARGETS]))
        .withColumn("rule", explode(required))
        .filter("sent[rule] IS NULL")
        .select("table_name", "rule", "row_id")
        .distinct()
    )


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming values that can't be stored: malformed or out-of-range decimals and text that is too long.

    Returns one row per line and key, regardless of target table, so producers can fix a feed before it is
    loaded. Decimals are rounded to the column's scale before the range check. For duplicate keys,
    the value that the loaders use is checked.
    """
    fields = [field for table in LINE_TARGETS for field in table.fields]
    rule, text = col("rule"), col("text")
    max_lengths = {field.name: field.max_length for field in fields if field.max_length}
    violation = when(
        length(text)
        > map_from_arrays(lit([*max_lengths]), lit([*max_lengths.values()]))[rule],
        "too_long",
    )
    for decimal_field in {
        field.type: field for field in fields if field.type.startswith("decimal")
    }.values():
        violation = violation.when(
            rule.isin(
                [field.name for field in fields if field.type == decimal_field.type]
            ),
            when(~matches_type_format(text, decimal_field), "not_a_number").when(
                text.try_cast(decimal_field.type).isNull(), "out_of_range"
            ),
        )
    resolved_payload = transform_values("sent", lambda key, _: col("sent")[key])
    # Use explode_outer so Spark doesn't parse each payload a second time to filter out empty maps.
    return (
        _parse_load_rows(Ledger.of(spark, source))
        .select(
            "table_name",
            "row_id",
            explode_outer(resolved_payload).alias("rule", "text"),
        )
        .filter(text.isNotNull() & violation.isNotNull())
        .select("table_name", "rule", "row_id", violation.alias("problem"))
        .distinct()
    )


def check_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored values outside their declared domain: unknown codes and text exceeding the maximum length.

    Returns one row per stored row and violated rule. Rules are named after their column. Lengths are
    measured in characters, including whitespace, and nulls always pass.
    """
    ledger = Ledger.of(spark, source)

    def build_rules(table: Table) -> dict[str, Column]:
        constrained = (
            field for field in table.fields if field.allowed or field.max_length
        )
        return {
            field.name: when(~in_domain(col(field.name), field), col(field.name))
            for field in constrained
        }

    return union_by_name(
        _find_violations(ledger.table(table.name), table, rules, "value")
        for table in EXTRACTS
        if (rules := build_rules(table))
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored rows with a duplicate email, IBAN, card number, transfer reference or parent transaction.

    Text comparison is case- and accent-insensitive. Each duplicate is reported with the lowest id in
    its group, so the output has one row per member regardless of group size.
    """
    ledger = Ledger.of(spark, source)
    unique_keys = [
        (table, field.name, fold(col(field.name)))
        for table in EXTRACTS
        for field in table.fields
        if field.unique
    ]
    unique_keys.append(
        (DETAILS, "transaction_id", concat_ws(" ", "transaction_id", "kind"))
    )
    group_cols = ["table_name", "rule", "value"]
    key_values = union_by_name(
        ledger.table(table.name)
        .filter(isnotnull(column))
        .select(lit(table.name), lit(column), value, "id")
        .toDF(*group_cols, "row_id")
        for table, column, value in unique_keys
    ).withColumn("hash", xxhash64(*group_cols))

    # Shuffle only hashes for the full dataset, then compare the few rows with duplicate hashes by value.
    duplicate_hashes = materialize(
        key_values.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialize(lookup_join(key_values, duplicate_hashes, "hash"))
    groups = summarise(
        candidates, group_cols, {"first_id": minimum("row_id"), "group_size": count()}
    )
    duplicates = lookup_join(candidates, groups.filter("group_size > 1"), group_cols)
    return duplicates.select("table_name", "rule", "row_id", "first_id", "group_size")


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored rows whose foreign key references a missing parent. Null keys pass.

    Returns one row per child row and foreign key column, with the missing id. Violations do not cascade:
    a parent that is itself an orphan still counts as existing.
    """
    ledger = Ledger.of(spark, source)

    def find_orphans(table: Table) -> DataFrame:
        df = ledger.table(table.name).select("id", *table.foreign_keys)
        rules = {
            column: when(col(orphan_flag_name(column)), col(column))
            for column in table.foreign_keys
        }
        return _find_violations(
            with_orphan_flags(df, ledger.parents(table)), table, rules, "missing_id"
        )

    with side_by_side() as submit:
        futures = [
            submit(find_orphans, table) for table in EXTRACTS if table.foreign_keys
        ]
    return union_by_name(future.result() for future in futures)
