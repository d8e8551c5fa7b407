"""Stock valuation and the 13 measures shared by all reports.

Stock is valued at the lot's current price in the price list, regardless of the report date. Prices
on document lines are ignored, and a missing price produces a null value, never 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.amounts import add_values, quantity
from stockledger.operators.matching import skew_safe_join

STOCK_KINDS = ("opening", "on_hand", "pending", "gross")
PRICE_COLUMNS = {"cost": "cpu", "sal": "mrp"}

QUANTITY_MEASURES = (*(f"{kind}_stock_qty" for kind in STOCK_KINDS), "lt_sale_qty")
VALUE_MEASURES = tuple(
    f"{kind}_{basis}_value" for basis in PRICE_COLUMNS for kind in STOCK_KINDS
)
MEASURES = (*QUANTITY_MEASURES, *VALUE_MEASURES)


def with_prices(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join ``cpu`` and ``mrp`` on the lot code only, ignoring the price list's product code."""
    return skew_safe_join(
        lots, prices.select("sal_barcode", "cpu", "mrp"), ["sal_barcode"], "left"
    )


def with_values(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Derive the remaining measures for rows with opening, on-hand, pending and sold quantities."""
    gross_qty = quantity("on_hand_stock_qty + pending_stock_qty")
    value_exprs = (
        f"{kind}_stock_qty * {price_col} AS {kind}_{basis}_value"
        for basis, price_col in PRICE_COLUMNS.items()
        for kind in STOCK_KINDS
    )
    return (
        with_prices(lots, prices)
        .withColumn("gross_stock_qty", gross_qty)
        .selectExpr("*", *value_exprs)
    )


def measure_totals() -> list[Column]:
    """Return aggregates that sum the 13 measures. A value is null if no lot has that price.

    Summing high-precision decimals is the most expensive step of a report, so gross measures are
    derived from the on-hand and pending totals instead of being aggregated separately.
    """

    def sum_measure(name: str) -> Column:
        if not name.startswith("gross"):
            return F.sum(name)
        return add_values(
            *(F.sum(name.replace("gross", kind)) for kind in ("on_hand", "pending"))
        )

    return [
        *(quantity(sum_measure(name)).alias(name) for name in QUANTITY_MEASURES),
        *(sum_measure(name).alias(name) for name in VALUE_MEASURES),
    ]
