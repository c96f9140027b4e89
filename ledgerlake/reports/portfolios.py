"""Portfolio valuation and stock exposure reports at current market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from ledgerlake.functions.money import coalesce_zero
from ledgerlake.model import MONEY, RATE, TOTAL, VALUATION
from ledgerlake.operators.aggregates import (
    count,
    minimum,
    summarise,
    summarise_with_dimension,
    total,
)
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import select_accounts, select_account_owners


def portfolio_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Value each account's holdings at current prices and compare the result with its stored stock value.

    Holdings with no matching stock are excluded from the market value and counted as unpriced.
    """
    ledger = Ledger.of(spark, source)
    holdings_with_prices = lookup_join(
        ledger.holdings.select(
            "id", "account_id", "stock_market_id", "nb_shares", "total_stock_value"
        ),
        ledger.stocks.selectExpr("id AS stock_market_id", "unit_value AS price"),
        "stock_market_id",
        "left",
    )
    measures = {
        "holding_count": count(),
        "book_value": total("total_stock_value"),
        "market_value": total(expr("nb_shares * price")),
        "unpriced_count": count(isnull("price")),
    }
    valuations = (
        select_accounts(ledger, col("stock_value").alias("stored_value"))
        .join(
            summarise(holdings_with_prices, ["account_id"], measures),
            "account_id",
            "left",
        )
        .withColumns({name: coalesce_zero(name) for name in measures})
        .withColumn("market_value", F.round("market_value", 2))
        .withColumn("difference", expr("market_value - stored_value"))
    )
    return select_and_cast(
        valuations,
        f"account_id bigint, holding_count bigint, stored_value {MONEY}, book_value {TOTAL}, "
        f"market_value {VALUATION}, unpriced_count bigint, difference {VALUATION}",
    )


def stock_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total shares held, market value and largest holder for each stock.

    A customer's position is the net of all their holdings in a stock. Only customers with a positive position
    count as holders.
    """
    ledger = Ledger.of(spark, source)
    positions = summarise_with_dimension(
        ledger.holdings.withColumnRenamed("stock_market_id", "stock_id"),
        select_account_owners(ledger),
        "account_id",
        ["stock_id", "user_id"],
        {"shares": total("nb_shares")},
    )
    is_holder = col("shares") > 0
    stock_totals = summarise(
        positions,
        ["stock_id"],
        {
            "holder_count": count(is_holder),
            "total_shares": total("shares"),
            "top": minimum(
                when(
                    is_holder, expr("struct(-shares AS largest_first, user_id, shares)")
                )
            ),
        },
    )
    exposure = (
        ledger.stocks.withColumnRenamed("id", "stock_id")
        .join(stock_totals, "stock_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("holder_count", "total_shares")}
        )
        .selectExpr(
            "*",
            "round(total_shares * unit_value, 2) AS market_value",
            "top.user_id AS top_holder_id",
            "top.shares AS top_holder_shares",
        )
    )
    return select_and_cast(
        exposure,
        f"stock_id bigint, stock_name string, evolution_daily {RATE}, holder_count bigint, total_shares bigint, "
        f"market_value {VALUATION}, top_holder_id bigint, top_holder_shares bigint",
    )
