"""Stock costing: shrinkage, gross margin and moving average cost."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from stockledger.analytics.sales import line_revenue
from stockledger.frames import union_all
from stockledger.functions.amounts import (
    quantity,
    subtract_values,
    total_quantity,
    total_value,
    value_at_price,
)
from stockledger.functions.dates import txn_month
from stockledger.functions.windows import date_ordered_window, preceding_frame
from stockledger.operators.intervals import join_as_of
from stockledger.operators.ledger import (
    lines_as_of,
    movements,
    posted_lines,
    stock_ledger,
)
from stockledger.operators.valuation import with_prices
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import ADJUSTMENTS, DAMAGE, PRICES, PURCHASES, SALES


def compute_shrinkage(tables: Tables, as_of: date) -> DataFrame:
    """Compute damage and stock count losses per store and month, at each lot's current cost."""
    qty_exprs = {
        "damaged_qty": "if(source_type = 'DAMAGE', out_qty, NULL)",
        "counted_short_qty": "if(source_type = 'ADJUSTMENT', out_qty, NULL)",
        "counted_over_qty": "in_qty",
    }
    lots = (
        lines_as_of(stock_ledger(tables, [DAMAGE, ADJUSTMENTS]), as_of)
        .groupBy("store_code", txn_month(), "sal_barcode")
        .agg(
            *(total_quantity(expr).alias(name) for name, expr in qty_exprs.items()),
            count("*").alias("line_count"),
        )
    )
    net_loss_qty = "damaged_qty + counted_short_qty - counted_over_qty"
    return (
        with_prices(lots, tables[PRICES])
        .groupBy("store_code", "month")
        .agg(
            *(total_quantity(name).alias(name) for name in qty_exprs),
            F.sum(value_at_price(net_loss_qty, "cpu")).alias("loss_cost_value"),
            F.expr("sum(if(cpu IS NULL, line_count, 0)) AS unpriced_lines"),
        )
    )


def margin_at_last_cost(tables: Tables, as_of: date) -> DataFrame:
    """Compute gross margin per store and month, using each lot's last cost as of the sale date.

    If a lot has several purchases on one day, the highest unit cost is used. Lines with no cost or
    no selling price are counted as uncosted and excluded from revenue, cost and margin.
    """
    costs = (
        _get_purchases_with_cost(tables, as_of)
        .groupBy("sal_barcode", "txn_date")
        .agg(F.max("cpu").alias("unit_cost"))
    )
    daily_sales = (
        lines_as_of(tables[SALES], as_of)
        .groupBy("sal_barcode", "txn_date", "store_code")
        .agg(
            count("*").alias("line_count"),
            F.expr("count_if(mrp IS NULL) AS unpriced_lines"),
            F.expr("sum(if(mrp IS NULL, NULL, sale_qty - rtn_qty)) AS sold_qty"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    return (
        join_as_of(daily_sales, costs, ["sal_barcode"], "unit_cost")
        .groupBy("store_code", txn_month())
        .agg(
            F.sum("line_count").alias("line_count"),
            F.expr(
                "sum(if(unit_cost IS NULL, line_count, unpriced_lines)) AS uncosted_lines"
            ),
            total_value("if(unit_cost IS NULL, NULL, revenue)").alias("revenue"),
            total_value(value_at_price("sold_qty", "unit_cost")).alias("cost"),
        )
        .withColumn("margin", subtract_values("revenue", "cost"))
    )


def moving_average_cost(tables: Tables, as_of: date) -> DataFrame:
    """Compute each product's chain-wide moving average unit cost after every purchase date.

    Purchases are averaged with the previous day's closing stock, weighted by quantity. Each average
    depends on the previous one, so it is computed by folding over a sorted array of the product's
    purchases, which has at most one element per calendar day.
    """
    purchases = _get_purchases_with_cost(tables, as_of).filter("pur_qty > 0")
    lines = union_all(
        [
            movements(stock_ledger(tables), as_of).select(
                "barcode", "txn_date", "net_qty"
            ),
            purchases.withColumn("spend", value_at_price("pur_qty", "cpu")),
        ]
    )
    prior_days_window = preceding_frame(date_ordered_window(["barcode"]))
    opening_qty = quantity(greatest(F.sum("net_qty").over(prior_days_window), lit(0)))
    purchase_day = struct("txn_date", "bought_qty", "held_qty", "spend")
    initial_averages = array().cast("array<double>")
    return (
        lines.groupBy("barcode", "txn_date")
        .agg(
            F.sum("net_qty").alias("net_qty"),
            quantity("sum(pur_qty)").alias("bought_qty"),
            F.sum("spend").cast("double").alias("spend"),
        )
        .withColumn("held_qty", opening_qty)
        .filter("bought_qty IS NOT NULL")
        .groupBy("barcode")
        .agg(sort_array(collect_list(purchase_day)).alias("day"))
        .withColumn(
            "avg_cost", aggregate("day", initial_averages, _append_average_cost)
        )
        .select("barcode", inline(arrays_zip("day", "avg_cost")))
        .select("barcode", "day.txn_date", "day.bought_qty", "day.held_qty", "avg_cost")
    )


def _append_average_cost(averages: Column, day: Column) -> Column:
    """Append the next average cost. The first ignores opening stock, which has no known cost."""
    opening_qty = day.held_qty.cast("double")
    bought_qty = day.bought_qty.cast("double")
    avg_cost = (opening_qty * try_element_at(averages, lit(-1)) + day.spend) / (
        opening_qty + bought_qty
    )
    return concat(averages, array(coalesce(avg_cost, day.spend / bought_qty)))


def _get_purchases_with_cost(tables: Tables, as_of: date) -> DataFrame:
    return lines_as_of(posted_lines(tables, PURCHASES), as_of).filter("cpu IS NOT NULL")
