"""Sales analytics: daily totals, sell-through, ABC classification and market basket analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    when,
)

from stockledger.functions.amounts import (
    ratio,
    total_quantity,
    total_value,
    value_at_price,
)
from stockledger.functions.windows import date_ordered_window, cumulative_frame
from stockledger.operators.itemsets import association_rules
from stockledger.operators.ledger import LOT, movements, stock_ledger
from stockledger.operators.ranking import with_running_totals
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PURCHASE_RETURNS, PURCHASES, SALES

# A product qualifies for a class if higher-ranked products total under this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def line_revenue() -> Column:
    """Return a sale line's revenue net of returns, or null if it has no price."""
    return value_at_price("sale_qty - rtn_qty", "mrp")


def aggregate_daily_sales(sales: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Aggregate sales per store and day, including a count of late-arriving lines.

    ``sales`` must include ``entered_at`` and may be a streaming DataFrame.
    """
    return sales.groupBy("store_code", "txn_date").agg(
        count("*").alias("line_count"),
        total_quantity("sale_qty").alias("sold_qty"),
        total_quantity("rtn_qty").alias("returned_qty"),
        total_value(line_revenue()).alias("revenue"),
        count_if(datediff("entered_at", "txn_date") > late_after_days).alias(
            "late_lines"
        ),
    )


def sell_through(tables: Tables, as_of: date) -> DataFrame:
    """Compute each purchased lot's chain-wide sell-through and the date it first reached 50%."""
    daily_totals = (
        movements(stock_ledger(tables, [PURCHASES, PURCHASE_RETURNS, SALES]), as_of)
        .groupBy(*LOT, "txn_date")
        .agg(
            expr("bool_or(source_type = 'PURCHASE') AS purchased"),
            expr("sum(if(source_type <> 'SALE', net_qty, NULL)) AS bought_qty"),
            F.sum("sold_qty").alias("sold_qty"),
        )
    )
    is_half_sold = "sold_qty IS NOT NULL AND bought_in_all > 0 AND 2 * sold_so_far >= bought_in_all"
    return (
        daily_totals.withColumn(
            "sold_so_far",
            F.sum("sold_qty").over(cumulative_frame(date_ordered_window(LOT))),
        )
        .withColumn("bought_in_all", F.sum("bought_qty").over(Window.partitionBy(*LOT)))
        .groupBy(*LOT)
        .agg(
            expr("min(txn_date) FILTER (WHERE purchased) AS first_purchase_date"),
            total_quantity("bought_qty").alias("bought_qty"),
            total_quantity("sold_qty").alias("sold_qty"),
            ratio(total_quantity("sold_qty"), F.sum("bought_qty")).alias(
                "sell_through"
            ),
            expr(f"min(txn_date) FILTER (WHERE {is_half_sold}) AS half_sold_date"),
        )
        .filter("first_purchase_date IS NOT NULL")
    )


def abc_classes(sales: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Rank products with positive revenue in the period and classify them as A, B or C."""
    revenues = (
        sales.filter(col("txn_date").between(start_date, end_date))
        .groupBy("barcode")
        .agg(F.sum(line_revenue()).alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = with_running_totals(
        revenues,
        [desc("revenue"), asc("barcode")],
        {"revenue_rank": lit(1), "earned": col("revenue")},
    )
    # Reserve four digits of decimal precision so the thresholds are compared without rounding.
    revenue, cumulative_revenue, total_revenue = (
        col(name).cast("decimal(33,8)")
        for name in ("revenue", "earned", "earned_overall")
    )
    scaled_preceding_revenue = (cumulative_revenue - revenue) * 100
    abc_class = (
        when(scaled_preceding_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "barcode",
        "revenue",
        "revenue_rank",
        ratio("earned", "earned_overall").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def mine_association_rules(sales: DataFrame, min_baskets: int) -> DataFrame:
    """Mine association rules for products that co-occur in at least ``min_baskets`` baskets.

    A basket is identified by store, date and invoice number. Returns and lots are ignored.
    """
    basket_key = ("store_code", "txn_date", "invoice_no")
    return association_rules(
        sales.filter("sale_qty > 0"), basket_key, "barcode", min_baskets
    )
