"""Streaming jobs that incrementally maintain aggregate metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from ledgerlake.functions.dates import format_month_index
from ledgerlake.functions.moments import with_mean_and_stddev
from ledgerlake.functions.money import mean_amount, rounded_ratio
from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import (
    DEPOSIT,
    LARGE_AMOUNT_THRESHOLD,
    LOAD_ROWS,
    MONEY,
    STOCKS,
    TIME,
    TOTAL,
    TRANSACTIONS,
    VALUATION,
    WITHDRAWAL,
)
from ledgerlake.loading.summaries import StoredSummary, collect_partition_values
from ledgerlake.operators.aggregates import (
    count,
    maximum,
    merge_summaries,
    summarise,
    summarise_with_dimension,
    total,
)
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.operators.joins import lookup_join
from ledgerlake.reports.trends import kpi_measures
from ledgerlake.sources.feeds import IS_LOADED, validate_lines, filter_lines_for_table
from ledgerlake.sources.ledger import Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import Change, Merge, TableStore
from ledgerlake.sources.views import (
    select_account_owners,
    amount_moments,
    volume_and_range,
    with_month,
)
from ledgerlake.streaming.runner import CATCH_UP, Pace, run_stream
from ledgerlake.streaming.state import read_state_for_keys

DAILY_KPIS = "daily_kpis"
MONTHLY_DEPOSITS = "monthly_deposits"
DEPOSITORS = "monthly_depositors"
WITHDRAWAL_PROFILES = "withdrawal_profiles"
WITHDRAWAL_SUMS = "withdrawal_sums"
PORTFOLIO_VALUES = "portfolio_values"
QUOTES = "latest_quotes"


def stream_daily_kpis(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    large: Decimal = LARGE_AMOUNT_THRESHOLD,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the dashboard's daily transaction KPIs, updating past days when late data arrives.

    All transactions are included, regardless of account or type. The state is one row per day.
    """
    store = TableStore(spark, output)
    daily_summary = StoredSummary("daily_sums", ["txn_day"], kpi_measures(large))

    def compute_kpis(daily_sums_df: DataFrame) -> DataFrame:
        return select_and_cast(
            daily_sums_df.withColumn(
                "avg_amount", mean_amount("total_amount", "txn_count")
            ),
            f"txn_day date, txn_count bigint, total_amount {TOTAL}, avg_amount {MONEY}, withdrawal_total {TOTAL}, "
            f"deposit_total {TOTAL}, transfer_total {TOTAL}, large_txn_count bigint",
        )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        daily_summary.merge(
            change,
            summarise(batch_df, daily_summary.keys, daily_summary.measures),
            {DAILY_KPIS: compute_kpis},
        )

    transactions_df = store.ledger(source).stream(
        TRANSACTIONS.name, pace.files_per_batch
    )
    stream_df = transactions_df.selectExpr(
        "CAST(transaction_date AS DATE) AS txn_day", "type_id", "amount"
    )
    run_stream(store, DAILY_KPIS, stream_df, process_batch, pace, large=large)
    return store.read(DAILY_KPIS)


def stream_monthly_deposits(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain monthly deposit statistics and exact active-customer counts per bank.

    The state stores each customer once per bank and month, so a batch only counts previously unseen customers.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    depositor_keys = ["bank_id", "month", "user_id"]
    sum_exprs = {
        name: f"sum({name})"
        for name in ("txn_count", "total_amount", "active_customers")
    }
    merge_spec = Merge(
        ["bank_id", "month"],
        {**sum_exprs, "min_amount": "min(min_amount)", "max_amount": "max(max_amount)"},
    )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        owners_df = select_account_owners(ledger, "bank_id")
        per_user_df = summarise_with_dimension(
            batch_df, owners_df, "account_id", depositor_keys, volume_and_range()
        )
        per_user_df = materialize(
            per_user_df.withColumn("month", format_month_index("month"))
        )
        new_depositors_df = per_user_df.select(depositor_keys)
        if DEPOSITORS in store:
            existing_df = read_state_for_keys(
                store,
                DEPOSITORS,
                new_depositors_df,
                collect_partition_values(per_user_df, col("month")),
            )
            new_depositors_df = new_depositors_df.join(
                existing_df, depositor_keys, "left_anti"
            )
        new_depositors_df = change.append(
            DEPOSITORS, new_depositors_df, col("month")
        ).result()
        increments_df = union_by_name(
            [per_user_df, new_depositors_df.withColumn("active_customers", lit(1))]
        )
        per_bank_df = select_and_cast(
            merge_summaries(
                increments_df,
                merge_spec.keys,
                {**volume_and_range(), "active_customers": count()},
            ),
            f"bank_id bigint, month string, txn_count bigint, total_amount {TOTAL}, min_amount {MONEY}, "
            f"max_amount {MONEY}, active_customers bigint",
        )
        change.increment(MONTHLY_DEPOSITS, per_bank_df, merge_spec)

    deposits_df = with_month(
        ledger.stream(TRANSACTIONS.name, pace.files_per_batch).filter(has_type(DEPOSIT))
    )
    run_stream(
        store,
        MONTHLY_DEPOSITS,
        deposits_df.select("account_id", "month", "amount"),
        process_batch,
        pace,
    )
    return store.read(MONTHLY_DEPOSITS)


def stream_withdrawal_profiles(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain each customer's withdrawal mean and standard deviation as the baseline for live z-score checks.

    The state holds exact sums, so the results don't depend on batch boundaries.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    latest_withdrawal = maximum(struct("transaction_date", "id", "amount"))
    measures = {
        **amount_moments(),
        "max_amount": maximum("amount"),
        "latest": latest_withdrawal,
    }
    moments_spec = Merge(
        ["user_id"],
        {
            name: f"{measure.combine.__name__}({name})"
            for name, measure in measures.items()
        },
    )

    def build_profiles(moments_df: DataFrame) -> DataFrame:
        stats_df = with_mean_and_stddev(moments_df).withColumns(
            {
                "txn_count": col("n"),
                "user_mean": rounded_ratio(col("cents"), col("n") * 100),
                "user_stddev": col("stddev"),
                "last_at": col("latest.transaction_date"),
                "last_amount": col("latest.amount"),
            }
        )
        return select_and_cast(
            stats_df,
            f"user_id bigint, txn_count bigint, user_mean {MONEY}, user_stddev double, max_amount {MONEY}, "
            f"last_at {TIME}, last_amount {MONEY}",
        )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        increment_df = summarise_with_dimension(
            batch_df,
            select_account_owners(ledger),
            "account_id",
            moments_spec.keys,
            measures,
        )
        moments_df = change.increment(
            WITHDRAWAL_SUMS, increment_df, moments_spec
        ).result()
        if WITHDRAWAL_SUMS in store:
            moments_df = moments_spec.combine(
                union_by_name(
                    [
                        moments_df,
                        read_state_for_keys(
                            store, WITHDRAWAL_SUMS, moments_df.select("user_id")
                        ),
                    ]
                )
            )
        profiles_df = build_profiles(moments_df)
        profiles_spec = Merge(
            ["user_id"],
            {name: f"max_by({name}, txn_count)" for name in profiles_df.columns[1:]},
        )
        change.increment(WITHDRAWAL_PROFILES, profiles_df, profiles_spec)

    withdrawals_df = ledger.stream(TRANSACTIONS.name, pace.files_per_batch).filter(
        has_type(WITHDRAWAL)
    )
    run_stream(
        store,
        WITHDRAWAL_PROFILES,
        withdrawals_df.drop("type_id", "fraud_label"),
        process_batch,
        pace,
    )
    return store.read(WITHDRAWAL_PROFILES)


def stream_portfolio_values(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Update each account's portfolio value as stock quotes arrive.

    Each stock is priced from the quote with the highest line id, so a late quote never overwrites a newer price.
    A batch revalues only the accounts that hold a stock whose price changed.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    quote_schema = STOCKS.without("stock_name", "evolution_daily")
    quote_measures = {"quote": maximum(struct("line_id", "unit_value"))}
    latest_quote_spec = Merge(["id"], {"quote": "max(quote)"})
    metric_columns = ("holding_count", "opening_value", "current_value")
    portfolio_spec = Merge(
        ["account_id"], {name: f"sum({name})" for name in metric_columns}
    )
    holdings_df = ledger.holdings.select(
        "id", "account_id", "stock_market_id", "nb_shares"
    )

    def get_latest_prices(quotes_df: DataFrame, price_column: str) -> DataFrame:
        stock_quotes_df = ledger.stocks.join(
            latest_quote_spec.combine(quotes_df), "id", "left"
        )
        return stock_quotes_df.selectExpr(
            "id AS stock_market_id",
            f"coalesce(quote.unit_value, unit_value) AS {price_column}",
        )

    def compute_portfolio_values(
        positions_df: DataFrame, prices_df: DataFrame
    ) -> DataFrame:
        measures = {
            "holding_count": count(),
            "opening_value": total(expr("nb_shares * before")),
            "current_value": total(expr("nb_shares * after")),
        }
        return select_and_cast(
            summarise(
                lookup_join(
                    positions_df, prices_df, "stock_market_id", skew_from=holdings_df
                ),
                ["account_id"],
                measures,
            ),
            f"account_id bigint, holding_count bigint, opening_value {VALUATION}, current_value {VALUATION}",
        )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        valid_df = validate_lines(ledger, batch_df, quote_schema).filter(IS_LOADED)
        new_quotes_df = change.increment(
            QUOTES,
            summarise(valid_df, latest_quote_spec.keys, quote_measures),
            latest_quote_spec,
        ).result()
        old_quotes_df = (
            store.increments(QUOTES) if QUOTES in store else new_quotes_df.limit(0)
        )
        prices_df = materialize(
            get_latest_prices(old_quotes_df, "before").join(
                get_latest_prices(old_quotes_df.union(new_quotes_df), "after"),
                "stock_market_id",
            )
        )
        changed_prices_df = prices_df.filter("before != after")
        if PORTFOLIO_VALUES not in store:
            change.append(
                PORTFOLIO_VALUES, compute_portfolio_values(holdings_df, prices_df)
            )
        elif not changed_prices_df.isEmpty():
            affected_accounts_df = (
                lookup_join(
                    holdings_df, changed_prices_df, "stock_market_id", "left_semi"
                )
                .select("account_id")
                .distinct()
            )
            revalued_df = compute_portfolio_values(
                lookup_join(
                    holdings_df,
                    materialize(affected_accounts_df),
                    "account_id",
                    "left_semi",
                ),
                prices_df,
            )
            value_deltas_df = revalued_df.selectExpr(
                "account_id", "current_value - opening_value AS current_value"
            )
            change.increment(PORTFOLIO_VALUES, value_deltas_df, portfolio_spec)

    lines_df = filter_lines_for_table(
        ledger.stream(LOAD_ROWS.name, pace.files_per_batch), STOCKS
    )
    run_stream(
        store,
        PORTFOLIO_VALUES,
        lines_df.select("line_id", "payload"),
        process_batch,
        pace,
    )
    return store.read(PORTFOLIO_VALUES)
