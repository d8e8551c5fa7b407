"""Days of cover and stock rebalancing between stores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, lead, when, zeroifnull

from stockledger.functions.amounts import quantity, ratio
from stockledger.functions.dates import dated_in_last
from stockledger.functions.windows import cumulative_frame
from stockledger.operators.ledger import STORE_PRODUCT, movements, stock_ledger
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.transfers import reconciled_transfers
from stockledger.sources.extract import Tables


def days_of_cover(tables: Tables, as_of: date, sales_days: int = 28) -> DataFrame:
    """Compute days of cover per store and product from on-hand plus in-transit stock.

    ``cover_days`` uses net sales over the last ``sales_days``, and is null if nothing was sold net
    of returns.
    """
    recent_sales = when(dated_in_last(sales_days, as_of), col("sold_qty"))
    available_qty = expr("greatest(on_hand_qty + pending_qty, 0)")
    on_hand = movements(stock_ledger(tables), as_of).groupBy(*STORE_PRODUCT)
    incoming = reconciled_transfers(tables, as_of).groupBy(*STORE_PRODUCT)
    qty_columns = ("on_hand_qty", "pending_qty", "sold_qty")
    return (
        on_hand.agg(
            F.sum("net_qty").alias("on_hand_qty"), F.sum(recent_sales).alias("sold_qty")
        )
        .join(
            incoming.agg(F.sum("pending_qty").alias("pending_qty")),
            list(STORE_PRODUCT),
            "full",
        )
        .select(
            *STORE_PRODUCT,
            *(quantity(zeroifnull(name)).alias(name) for name in qty_columns),
        )
        .withColumn("cover_days", ratio(available_qty * sales_days, "sold_qty"))
    )


def build_rebalancing_plan(cover: DataFrame, stores: DataFrame) -> DataFrame:
    """Propose transfers from stores with a surplus over recent sales to stores with a shortage.

    Each product is allocated greedily, matching the largest shortage to the largest surplus first.
    The running totals of surpluses and shortages form interval boundaries, and each interval is one
    transfer with a single source and destination. This avoids cross-joining sources with
    destinations and limits each window partition to one row per store.
    """
    target_qty = "greatest(sold_qty, 0)"
    imbalances = (
        skew_safe_join(cover, stores, ["store_code"], "left_semi")
        .withColumn("gives", expr(f"on_hand_qty > {target_qty}"))
        .withColumn(
            "amount",
            quantity(
                f"if(gives, on_hand_qty - {target_qty}, {target_qty} - on_hand_qty - pending_qty)"
            ),
        )
        .filter("gives OR (amount > 0 AND sold_qty > 0)")
    )
    product_window = Window.partitionBy("barcode")
    allocation_window = cumulative_frame(
        product_window.orderBy(desc("amount"), "store_code")
    )
    boundary_window = product_window.orderBy(desc("ends_at"), "gives")
    has_surplus = col("gives")

    def running_total(condition: Column) -> Column:
        return F.sum(when(condition, col("amount"))).over(allocation_window)

    def find_store(condition: Column) -> Column:
        store = when(condition, col("store_code"))
        return last(store, ignorenulls=True).over(cumulative_frame(boundary_window))

    transfer_qty = col("ends_at") - lead("ends_at", default=0).over(boundary_window)
    return (
        imbalances.withColumn(
            "ends_at",
            when(has_surplus, running_total(has_surplus)).otherwise(
                running_total(~has_surplus)
            ),
        )
        .select(
            "barcode",
            find_store(has_surplus).alias("from_store"),
            find_store(~has_surplus).alias("to_store"),
            quantity(transfer_qty).alias("move_qty"),
        )
        .filter("from_store IS NOT NULL AND to_store IS NOT NULL AND move_qty > 0")
    )
