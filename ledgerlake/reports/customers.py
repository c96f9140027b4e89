"""Reports with one row per customer or per group of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, row_number

from ledgerlake.functions.dates import format_month_index, month_index
from ledgerlake.functions.money import mean_amount, rounded_ratio, wealth
from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import DEPOSIT, MONEY, TIME, TOTAL
from ledgerlake.operators.aggregates import (
    Measures,
    count,
    maximum,
    merge_summaries,
    summarise,
    summarise_with_dimension,
    total,
)
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.ordered import with_ranks
from ledgerlake.sources.activity import account_activity
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import (
    select_account_owners,
    customers,
    join_accounts_to_owners,
    totals_by_type,
    volume,
    with_month,
)


def _get_top_customers(
    ledger: Ledger, activity: DataFrame, measures: Measures, n: int
) -> DataFrame:
    """Return the ledger's top ``n`` customers by ``total_amount``, breaking ties by lowest user id."""
    partial_measures = {
        name: measure._replace(value=name) for name, measure in measures.items()
    }
    per_user = summarise_with_dimension(
        activity,
        select_account_owners(ledger),
        "account_id",
        ["user_id"],
        partial_measures,
    )
    customer_totals = per_user.join(customers(ledger, "name", "email"), "user_id")
    return customer_totals.orderBy(desc("total_amount"), "user_id").limit(n)


def top_customers_by_volume(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Rank the top ``n`` customers by transaction volume.

    Volume is gross turnover: amounts are summed as stored, across all transaction types and all of a customer's accounts.
    """
    ledger = Ledger.of(spark, source)
    # Every customer with a larger total is also in the top n, so ranking after the limit gives the global rank.
    top_customers = _get_top_customers(
        ledger, account_activity(ledger), volume(), n
    ).withColumns(
        {
            "avg_amount": mean_amount("total_amount", "txn_count"),
            "volume_rank": rank().over(Window.orderBy(desc("total_amount"))),
        }
    )
    return select_and_cast(
        top_customers.orderBy("volume_rank", "user_id"),
        f"user_id bigint, name string, email string, txn_count bigint, total_amount {TOTAL}, avg_amount {MONEY}, "
        "volume_rank bigint",
    )


def top_depositors(
    spark: SparkSession, source: Source, *, n: int = 10, type_id: int = DEPOSIT
) -> DataFrame:
    """Return the top ``n`` customers by total deposits, with their largest single deposit.

    Amounts are summed as stored, across all of a customer's accounts. Ties are broken by lowest user id.
    """
    ledger = Ledger.of(spark, source)
    deposits = account_activity(ledger).filter(has_type(type_id))
    return select_and_cast(
        _get_top_customers(
            ledger, deposits, {**volume(), "max_amount": maximum("amount")}, n
        ),
        f"user_id bigint, name string, email string, txn_count bigint, total_amount {TOTAL}, max_amount {MONEY}",
    )


def top_customers_per_bank(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers by transaction volume for each bank and month.

    Customers are ranked separately at each of their banks. Ties share a rank; ties at the top-``n`` cutoff
    are broken by lowest user id.
    """
    ledger = Ledger.of(spark, source)
    monthly_totals = summarise_with_dimension(
        with_month(ledger.transactions),
        join_accounts_to_owners(ledger, ["bank_id"]),
        "account_id",
        ["bank_id", "month", "user_id"],
        volume(),
    )
    # Spark pushes the row_number limit below the shuffle, so each task shuffles only n rows per bank and month.
    bank_month_window = Window.partitionBy("bank_id", "month")
    top_customers = (
        monthly_totals.withColumn(
            "place",
            row_number().over(
                bank_month_window.orderBy(desc("total_amount"), "user_id")
            ),
        )
        .filter(col("place") <= n)
        .withColumn(
            "volume_rank", rank().over(bank_month_window.orderBy(desc("total_amount")))
        )
        .join(ledger.banks.selectExpr("id AS bank_id", "name AS bank_name"), "bank_id")
        .join(customers(ledger, "name"), "user_id")
    )
    return select_and_cast(
        top_customers.withColumn("month", format_month_index("month")),
        "bank_id bigint, bank_name string, month string, user_id bigint, name string, txn_count bigint, "
        f"total_amount {TOTAL}, volume_rank bigint",
    )


def _aggregate_per_customer(
    ledger: Ledger, *child_tables: tuple[DataFrame, Measures]
) -> DataFrame:
    """Return every customer with their account count, wealth and measures from child tables of accounts.

    Each child table is pre-aggregated to one row per account to avoid join fan-out and key skew.
    """
    accounts = select_account_owners(
        ledger, lit(1).alias("account_count"), wealth().alias("wealth")
    )
    all_measures = {"account_count": count(), "wealth": total("wealth")}
    for child_df, measures in child_tables:
        accounts = accounts.join(
            summarise(child_df, ["account_id"], measures), "account_id", "left"
        )
        all_measures.update(measures)
    per_user = customers(ledger, "name").join(
        merge_summaries(accounts, ["user_id"], all_measures), "user_id", "left"
    )
    return per_user.withColumns(
        {name: measure.of_pieces(col(name)) for name, measure in all_measures.items()}
    )


def customer_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer with account, card and holding counts, wealth and activity by type.

    Every stored customer is included; counts and totals default to zero when there are no matching rows.
    """
    ledger = Ledger.of(spark, source)
    overview = _aggregate_per_customer(
        ledger,
        (ledger.cards, {"card_count": count()}),
        (ledger.holdings, {"holding_count": count()}),
        (
            ledger.transactions,
            {
                "txn_count": count(),
                **totals_by_type(),
                "last_txn_at": maximum("transaction_date"),
            },
        ),
    )
    return select_and_cast(
        overview,
        f"user_id bigint, name string, account_count bigint, card_count bigint, holding_count bigint, wealth {TOTAL}, "
        f"txn_count bigint, withdrawal_total {TOTAL}, deposit_total {TOTAL}, transfer_total {TOTAL}, "
        f"last_txn_at {TIME}",
    )


def rank_all_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every customer by volume, activity and wealth. Ties share a rank and leave a gap in the sequence.

    Customers without accounts or transactions are also ranked, with missing metrics treated as zero.
    """
    ledger = Ledger.of(spark, source)
    metrics_schema = (
        f"user_id bigint, total_amount {TOTAL}, txn_count bigint, wealth {TOTAL}"
    )
    per_user = materialize(
        select_and_cast(
            _aggregate_per_customer(ledger, (ledger.transactions, volume())),
            metrics_schema,
        )
    )
    ranked = with_ranks(
        per_user,
        volume_rank="total_amount",
        activity_rank="txn_count",
        wealth_rank="wealth",
    )
    return select_and_cast(
        ranked,
        f"{metrics_schema}, volume_rank bigint, activity_rank bigint, wealth_rank bigint",
    )


def cohort_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly active customers for each signup cohort, from the signup month onwards.

    A customer is active in a month if any of their accounts has a transaction in that month. Cohort size
    includes customers without accounts.
    """
    ledger = Ledger.of(spark, source)
    cohort = month_index("start_date").alias("cohort")
    per_user = summarise_with_dimension(
        with_month(ledger.transactions),
        join_accounts_to_owners(ledger, owner=[cohort]),
        "account_id",
        ["cohort", "month", "user_id"],
        {"total_amount": total("amount")},
    )
    activity = summarise(
        per_user.filter("month >= cohort"),
        ["cohort", "month"],
        {"active_customers": count(), "total_amount": total("total_amount")},
    )
    report = activity.join(
        summarise(ledger.users, [cohort], {"cohort_size": count()}), "cohort"
    ).withColumns(
        {
            "months_since_start": col("month") - col("cohort"),
            "active_pct": rounded_ratio(
                col("active_customers") * 100, col("cohort_size")
            ),
            "cohort": format_month_index("cohort"),
            "month": format_month_index("month"),
        }
    )
    return select_and_cast(
        report,
        "cohort string, month string, months_since_start int, cohort_size bigint, active_customers bigint, "
        f"total_amount {TOTAL}, active_pct decimal(5,2)",
    )
