"""Stock ageing and dead stock reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least

from stockledger.functions.amounts import quantity, total_quantity, value_at_price
from stockledger.operators.ledger import STOCK_KEY, STORE_PRODUCT, movements
from stockledger.operators.valuation import with_prices


def fifo_stock_ageing(ledger: DataFrame, as_of: date) -> DataFrame:
    """Split each stock key's balance into age buckets, assuming FIFO.

    The quantity aged up to N days is the inflow of the last N days, capped at the current balance.
    This takes a single aggregation and avoids iterating over individual inflows.
    """

    def qty_aged_within(days: int) -> Column:
        inflow = f"if(in_qty > 0 AND txn_date >= DATE '{as_of - timedelta(days)}', in_qty, NULL)"
        return least(total_quantity(inflow), total_quantity("net_qty"))

    return (
        movements(ledger, as_of)
        .groupBy(*STOCK_KEY)
        .agg(
            total_quantity("net_qty").alias("stock_qty"),
            *(qty_aged_within(days).alias(f"within_{days}") for days in (30, 90, 180)),
        )
        .filter("stock_qty > 0")
        .select(
            *STOCK_KEY,
            "stock_qty",
            col("within_30").alias("qty_0_30"),
            quantity("within_90 - within_30").alias("qty_31_90"),
            quantity("within_180 - within_90").alias("qty_91_180"),
            quantity("stock_qty - within_180").alias("qty_over_180"),
        )
    )


def dead_stock(
    ledger: DataFrame, prices: DataFrame, as_of: date, idle_days: int = 90
) -> DataFrame:
    """Return each store's in-stock products with no sales in ``idle_days``, valued at cost.

    Products whose first ledger line at the store falls within that period are excluded as new.
    """
    idle_since = as_of - timedelta(idle_days - 1)
    lots = (
        movements(ledger, as_of)
        .groupBy(*STOCK_KEY)
        .agg(
            total_quantity("net_qty").alias("on_hand_qty"),
            F.min("txn_date").alias("first_date"),
            expr(
                "max(txn_date) FILTER (WHERE sold_qty IS NOT NULL AND out_qty > 0)"
            ).alias("last_sale_date"),
        )
    )
    is_idle = isnull("last_sale_date") | (col("last_sale_date") < idle_since)
    return (
        with_prices(lots, prices)
        .groupBy(*STORE_PRODUCT)
        .agg(
            total_quantity("on_hand_qty").alias("on_hand_qty"),
            F.min("first_date").alias("first_date"),
            F.max("last_sale_date").alias("last_sale_date"),
            F.sum(value_at_price("on_hand_qty", "cpu")).alias("on_hand_cost_value"),
        )
        .filter((col("on_hand_qty") > 0) & (col("first_date") < idle_since) & is_idle)
        .drop("first_date")
    )
