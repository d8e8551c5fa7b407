"""Point-in-time and running balances per stock key.

Lines are always pre-aggregated before a shuffle and netted per day before any window. A window
partition therefore has at most one row per calendar day, however many lines its key has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when, xxhash64

from stockledger.functions.amounts import quantity, total_quantity
from stockledger.functions.predicates import Codes
from stockledger.functions.windows import date_ordered_window, cumulative_frame
from stockledger.operators.ledger import STOCK_KEY, STORE_PRODUCT, movements
from stockledger.operators.partitions import spread


def repartition_by_stock_key(daily_totals: DataFrame) -> DataFrame:
    """Repartition daily rows by stock key for use with :func:`stock_key_window`.

    Codes share common prefixes, which makes them slow to sort. The added ``key_hash`` is the
    leading sort key and resolves most comparisons.
    """
    return spread(daily_totals, *STOCK_KEY).withColumn("key_hash", xxhash64(*STOCK_KEY))


def stock_key_window() -> WindowSpec:
    """Return a window partitioned by ``key_hash`` and stock key, ordered by date."""
    return date_ordered_window(["key_hash", *STOCK_KEY])


def opening_balance(as_of: date) -> Column:
    """Return an aggregate expression for the balance at the start of ``as_of``."""
    return total_quantity(when(col("txn_date") < as_of, col("net_qty")))


def stock_qty(ledger: DataFrame, as_of: date, stores: Codes = None) -> DataFrame:
    """Return each key's closing stock on ``as_of``, including zero and negative balances."""
    lines = movements(ledger, as_of, stores)
    return lines.groupBy(*STOCK_KEY).agg(total_quantity("net_qty").alias("stock_qty"))


def opening_onhand(ledger: DataFrame, as_of: date, stores: Codes = None) -> DataFrame:
    """Return each key's opening and closing stock on ``as_of``."""
    lines = movements(ledger, as_of, stores)
    return lines.groupBy(*STOCK_KEY).agg(
        opening_balance(as_of).alias("opening_qty"),
        total_quantity("net_qty").alias("onhand_qty"),
    )


def lifetime_sales(ledger: DataFrame, as_of: date, stores: Codes = None) -> DataFrame:
    """Return units sold net of returns through ``as_of``, for each key that has a sale line."""
    sales = movements(ledger, as_of, stores).filter("source_type = 'SALE'")
    return sales.groupBy(*STOCK_KEY).agg(
        total_quantity("sold_qty").alias("lt_sale_qty")
    )


def store_history(ledger: DataFrame, as_of: date, stores: Codes = None) -> DataFrame:
    """Return the distinct store-product pairs with movements, even if those net to zero."""
    return (
        movements(ledger, as_of, stores)
        .filter("moved")
        .select(*STORE_PRODUCT)
        .distinct()
    )


def daily_net(
    ledger: DataFrame, as_of: date | None = None, stores: Codes = None
) -> DataFrame:
    """Return each key's net movement for every day on which it has a line."""
    return net_by_day(movements(ledger, as_of, stores))


def net_by_day(df: DataFrame) -> DataFrame:
    """Sum ``net_qty`` per stock key and day, from raw or pre-aggregated movements."""
    return df.groupBy(*STOCK_KEY, "txn_date").agg(
        total_quantity("net_qty").alias("net_qty")
    )


def with_running_balance(daily_totals: DataFrame) -> DataFrame:
    """Repartition daily net movements by stock key and add each day's ``running_balance``."""
    balance = F.sum("net_qty").over(cumulative_frame(stock_key_window()))
    return repartition_by_stock_key(daily_totals).withColumn(
        "running_balance", quantity(balance)
    )


def running_balance(ledger: DataFrame, as_of: date, stores: Codes = None) -> DataFrame:
    """Return net movement and closing balance per key and movement day, with lag/lead columns."""
    lag_lead_columns = {
        "prev_balance": lag("running_balance").over(stock_key_window()),
        "next_txn_date": lead("txn_date").over(stock_key_window()),
        "next_balance": lead("running_balance").over(stock_key_window()),
    }
    daily_balances = with_running_balance(daily_net(ledger, as_of, stores))
    return daily_balances.withColumns(lag_lead_columns).drop("key_hash")
