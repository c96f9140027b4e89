"""Refresh the denormalised stock values in holdings and accounts from current market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct

from ledgerlake.functions.money import coalesce_zero
from ledgerlake.model import ACCOUNTS, HOLDINGS, VALUATION
from ledgerlake.operators.aggregates import summarise, total
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Source
from ledgerlake.sources.scratch import Output
from ledgerlake.sources.store import TableStore

_DENORMALISED_COLUMNS = ("stock_name", "unit_value", "total_stock_value")


def revalue_holdings(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Refresh each holding's name, price and total from market data, then recompute account stock values.

    Holdings with no matching stock keep their existing values. Holdings and accounts are committed together,
    and a ``changed`` column flags the holdings modified by the latest refresh.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    quotes = ledger.stocks.selectExpr(
        "id AS stock_market_id", "stock_name AS quoted_name", "unit_value AS price"
    )
    refreshed = struct(
        coalesce("quoted_name", "stock_name").alias("stock_name"),
        coalesce("price", "unit_value").alias("unit_value"),
        coalesce(expr("round(nb_shares * price, 2)"), "total_stock_value").alias(
            "total_stock_value"
        ),
    )
    holdings = (
        lookup_join(ledger.holdings, quotes, "stock_market_id", "left")
        .withColumn("total_stock_value", col("total_stock_value").cast(VALUATION))
        .withColumns(
            {
                "changed": refreshed != struct(*_DENORMALISED_COLUMNS),
                **{name: refreshed[name] for name in _DENORMALISED_COLUMNS},
            }
        )
        .select(*HOLDINGS.columns, "changed")
    )
    with store.change() as change:
        stored_holdings = change.replace(HOLDINGS.name, holdings).result()
        holding_totals = summarise(
            stored_holdings,
            [col("account_id").alias("id")],
            {"value": total("total_stock_value")},
        )
        accounts = ledger.accounts.join(holding_totals, "id", "left").withColumn(
            "stock_value", coalesce_zero("value").cast(VALUATION)
        )
        change.replace(ACCOUNTS.name, accounts.select(ACCOUNTS.columns))

    account_values = store.read(ACCOUNTS.name).selectExpr(
        "id AS account_id", "stock_value AS account_stock_value"
    )
    return lookup_join(
        store.read(HOLDINGS.name), account_values, "account_id", "left"
    ).select(
        "id",
        "account_id",
        "stock_market_id",
        "nb_shares",
        *_DENORMALISED_COLUMNS,
        "changed",
        "account_stock_value",
    )
