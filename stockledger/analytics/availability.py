"""Detection of stockout and negative stock periods."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    isnotnull,
    lead,
    lit,
    unix_date,
    zeroifnull,
)

from stockledger.functions.amounts import quantity
from stockledger.functions.dates import days_inclusive
from stockledger.functions.windows import cumulative_frame
from stockledger.operators.balances import (
    daily_net,
    stock_key_window,
    with_running_balance,
)
from stockledger.operators.cycles import product_transitions, with_lot_transitions
from stockledger.operators.ledger import STOCK_KEY, STORE_PRODUCT, movements


def find_stockout_periods(
    ledger: DataFrame, as_of: date, sales_days: int = 28
) -> DataFrame:
    """Return the stockout periods of each product that a store previously had in stock.

    ``sold_before_qty`` is the quantity sold in the ``sales_days`` ending on the last day in stock,
    and is a proxy for lost sales. A stockout that is not ``restocked`` ends on ``as_of``.
    """
    sold_qty = F.sum("sold_qty").alias("sold_qty")
    by_lot_day = movements(ledger, as_of).groupBy(*STOCK_KEY, "txn_date")
    net_qty = F.sum("net_qty").alias("net_qty")
    transitions = product_transitions(
        with_lot_transitions(by_lot_day.agg(net_qty, sold_qty)), sold_qty
    )
    day_window = Window.partitionBy(*STORE_PRODUCT).orderBy("day_no")

    def cumulative_sales(lag_days: int) -> Column:
        frame = day_window.rangeBetween(Window.unboundedPreceding, -lag_days)
        return zeroifnull(F.sum("sold_qty").over(frame))

    return (
        transitions.withColumn("day_no", unix_date("txn_date"))
        .withColumn(
            "sold_before_qty",
            quantity(cumulative_sales(0) - cumulative_sales(sales_days)),
        )
        .filter("turn <> 0")
        .withColumn("back_on", lead("txn_date").over(day_window))
        .withColumn("gap_start", date_add("txn_date", 1))
        .withColumn("gap_end", coalesce(date_sub("back_on", 1), lit(as_of)))
        .filter("turn = -1 AND gap_start <= gap_end")
        .select(
            *STORE_PRODUCT,
            "gap_start",
            "gap_end",
            days_inclusive("gap_start", "gap_end").alias("gap_days"),
            isnotnull("back_on").alias("restocked"),
            "sold_before_qty",
        )
    )


def negative_stock_spells(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return periods of negative daily closing balances, which suggest missing or late receipts."""
    valid_to = coalesce(
        date_sub(lead("txn_date").over(stock_key_window()), 1), lit(as_of)
    )
    # Gaps and islands: consecutive negative days share the same running count of non-negative days.
    period_id = count_if(col("running_balance") >= 0).over(
        cumulative_frame(stock_key_window())
    )
    return (
        with_running_balance(daily_net(ledger, as_of))
        .withColumns({"holds_until": valid_to, "spell": period_id})
        .filter("running_balance < 0")
        .groupBy(*STOCK_KEY, "spell")
        .agg(
            F.min("txn_date").alias("spell_start"),
            F.max("holds_until").alias("spell_end"),
            F.min("running_balance").alias("lowest_balance"),
        )
        .withColumn("still_negative", col("spell_end") == as_of)
        .drop("spell")
    )
