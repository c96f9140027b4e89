"""Monthly balance history and recurring payment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    expr,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from ledgerlake.functions.dates import format_month_index, month_index
from ledgerlake.functions.money import (
    exceeds_overdraft_limit,
    rounded_ratio,
    signed_amount,
)
from ledgerlake.functions.transaction_types import has_known_type, has_type
from ledgerlake.model import MONEY, TOTAL, TRANSFER
from ledgerlake.operators.aggregates import (
    count,
    maximum,
    minimum,
    summarise,
    summarise_with_dimension,
    total,
)
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.operators.skew import estimate_sort_partitions
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import (
    select_account_owners,
    get_first_details,
    latest_transaction_time,
    with_month,
)


def _aggregate_daily_flows(ledger: Ledger, num_partitions: int) -> DataFrame:
    """Return the ``net`` cash flow per user and active day, and the portion ``received`` from incoming transfers."""
    transactions = ledger.transactions.filter(has_known_type()).withColumn(
        "day", col("transaction_date").cast("date")
    )
    group_keys = ["user_id", "day"]
    owner_flows = summarise_with_dimension(
        transactions,
        select_account_owners(ledger),
        "account_id",
        group_keys,
        {"net": total(signed_amount())},
    )
    recipients = get_first_details(
        ledger.details.filter("kind = 'transfer'"), "user_destination_id"
    ).toDF("id", "user_id")
    transfers = transactions.filter(has_type(TRANSFER)).join(recipients, "id")
    accounts = select_account_owners(ledger).drop("user_id")
    recipient_flows = summarise_with_dimension(
        transfers, accounts, "account_id", group_keys, {"received": total("amount")}
    )
    flows = union_by_name(
        [owner_flows, recipient_flows.withColumn("net", col("received"))]
    ).repartition(num_partitions, "user_id")
    return flows.groupBy(group_keys).agg(
        *(
            zeroifnull(F.sum(name)).cast(TOTAL).alias(name)
            for name in ("net", "received")
        )
    )


def customer_balance_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each customer's end-of-day balances from their current balances and aggregate by month.

    Incoming transfers are included. Each month from a customer's first transaction to their last reports the
    opening, closing, minimum and average balance, and the number of days over the combined overdraft limit.
    Only days with transactions produce intermediate rows, each weighted by the number of days its balance applies.
    """
    ledger = Ledger.of(spark, source)
    num_partitions = estimate_sort_partitions(ledger.transactions)
    current_balances = ledger.accounts.groupBy(col("owner").alias("user_id")).agg(
        *(
            F.sum(name).cast(TOTAL).alias(name)
            for name in ("balance", "overdrawn_limit")
        )
    )
    day_desc_window = Window.partitionBy("user_id").orderBy(desc("day"))
    valid_until = least(lag("day").over(day_desc_window), date_add(last_day("day"), 1))
    daily_balances = (
        _aggregate_daily_flows(ledger, num_partitions)
        .join(current_balances.repartition(num_partitions, "user_id"), "user_id")
        .withColumn(
            "before", (col("balance") - F.sum("net").over(day_desc_window)).cast(TOTAL)
        )
        .withColumns(
            {
                "after": expr("before + net").cast(TOTAL),
                "held": datediff(valid_until, "day"),
            }
        )
    )
    active_months = daily_balances.groupBy(
        "user_id", "overdrawn_limit", trunc("day", "month").alias("active_month")
    ).agg(
        F.sum("received").alias("received_total"),
        min_by("before", "day").alias("opening_balance"),
        max_by("after", "day").alias("closing_balance"),
        F.min(dayofmonth("day") - 1).alias("opening_days"),
        F.min("after").alias("lowest"),
        F.sum(expr("after * held").cast(TOTAL)).alias("day_sum"),
        F.sum(when(exceeds_overdraft_limit(col("after")), col("held"))).alias(
            "breaches"
        ),
    )

    # Forward-fill inactive months with the closing balance of the preceding active month.
    next_active_month = lead("active_month").over(
        Window.partitionBy("user_id").orderBy("active_month")
    )
    fill_end_month = coalesce(add_months(next_active_month, -1), "active_month")
    is_active = expr("start = active_month")
    days_in_month = dayofmonth(last_day("start"))
    opening_balance = col("opening_balance")
    fill_values = {
        "opening_balance": col("closing_balance"),
        "opening_days": days_in_month,
        "lowest": lit(None),
    }
    fill_values |= dict.fromkeys(("received_total", "day_sum", "breaches"), lit(0))
    monthly_balances = (
        active_months.withColumn("last_quiet", fill_end_month)
        .withColumn(
            "start",
            explode(expr("sequence(active_month, last_quiet, INTERVAL 1 MONTH)")),
        )
        .withColumns(
            {
                name: coalesce(when(is_active, col(name)), value)
                for name, value in fill_values.items()
            }
        )
        .withColumns(
            {
                "month": format_month_index(month_index("start")),
                "min_balance": least(
                    "lowest", when(col("opening_days") > 0, opening_balance)
                ),
                "avg_balance": rounded_ratio(
                    col("day_sum")
                    + (opening_balance * col("opening_days")).cast(TOTAL),
                    days_in_month,
                ),
                "breach_days": col("breaches")
                + exceeds_overdraft_limit(opening_balance).cast("int")
                * col("opening_days"),
            }
        )
    )
    return select_and_cast(
        monthly_balances,
        f"user_id bigint, month string, received_total {TOTAL}, opening_balance {TOTAL}, closing_balance {TOTAL}, "
        f"min_balance {TOTAL}, avg_balance {TOTAL}, breach_days int",
    )


def recurring_payments(
    spark: SparkSession, source: Source, *, min_months: int = 3
) -> DataFrame:
    """Detect standing orders and regular income: the same amount on the same day in consecutive months.

    The day of month is capped at 28 so that month-end payments are grouped together. Returns one row per run of
    consecutive months. A run is ``lapsed`` if it ended two or more months before the ledger's latest transaction.
    """
    ledger = Ledger.of(spark, source)
    series_keys = ["account_id", "type_id", "amount", "due_day"]
    payments = with_month(
        ledger.transactions.filter(has_known_type() & (col("amount") > 0))
    ).withColumn("due_day", least(dayofmonth("transaction_date"), lit(28)))
    # Gaps and islands: with one row per month in the window, month index minus row number is constant within a run.
    run_id = col("month") - row_number().over(
        Window.partitionBy(series_keys).orderBy("month")
    )
    runs = summarise(
        summarise(payments, [*series_keys, "month"], {"txn_count": count()}).withColumn(
            "run", run_id
        ),
        [*series_keys, "run"],
        {
            "first": minimum("month"),
            "last": maximum("month"),
            "month_count": count(),
            "txn_count": total("txn_count"),
        },
    )
    runs_with_status = runs.withColumn(
        "latest", latest_transaction_time(ledger)
    ).withColumns(
        {
            "first_month": format_month_index("first"),
            "last_month": format_month_index("last"),
            "lapsed": month_index("latest") - col("last") >= 2,
        }
    )
    return select_and_cast(
        runs_with_status.filter(col("month_count") >= min_months),
        f"account_id bigint, type_id bigint, amount {MONEY}, due_day int, first_month string, last_month string, "
        "month_count int, txn_count bigint, lapsed boolean",
    )
