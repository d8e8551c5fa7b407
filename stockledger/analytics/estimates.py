"""Approximate metrics computed from bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from stockledger.functions.dates import txn_month
from stockledger.operators.balances import stock_qty
from stockledger.operators.cycles import product_stock_age
from stockledger.operators.ledger import STORE_PRODUCT
from stockledger.operators.ranking import with_position

# Log2 of the HLL and Theta sketch sizes. Both give a standard error under 1 percent.
COUNT_SKETCH_BITS = 14
ASSORTMENT_SKETCH_BITS = 12
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_sales_distinct_counts(sales: DataFrame) -> DataFrame:
    """Count lines and estimate distinct invoices and products over a store and month cube.

    HLL sketches are built once per store and month, then merged for the subtotals and grand total.
    """
    distinct_columns = {"invoice_count": "invoice_no", "product_count": "barcode"}
    # Hash the values first because sketches ignore empty strings.
    sketches = (
        hll_sketch_agg(xxhash64(column), COUNT_SKETCH_BITS).alias(name)
        for name, column in distinct_columns.items()
    )
    level = expr("array('store_month', 'store', 'month', 'total')[grouping_id()]")
    return (
        sales.groupBy("store_code", txn_month())
        .agg(count("*").alias("line_count"), *sketches)
        .cube("store_code", "month")
        .agg(
            level.alias("level_name"),
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ),
        )
        .select("level_name", "store_code", "month", "line_count", *distinct_columns)
    )


def estimate_stock_age_quantiles(
    ledger: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of stock age in days, per category."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx(
        "stock_age_days", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        product_stock_age(ledger, as_of)
        .join(products, "barcode")
        .groupBy("category")
        .agg(
            count("*").alias("pair_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_assortment_overlap(
    ledger: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the Jaccard similarity of in-stock products for each pair of ``stores``.

    Each store's assortment is reduced to one Theta sketch, which avoids a product-level self-join.
    """
    assortments = (
        stock_qty(ledger, as_of)
        .filter("stock_qty > 0")
        .select(*STORE_PRODUCT)
        .distinct()
        .groupBy("store_code")
        .agg(
            count("*").alias("products"),
            theta_sketch_agg(xxhash64("barcode"), ASSORTMENT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
        .join(stores, "store_code", "left_semi")
    )
    indexed_assortments = with_position(assortments, [asc("store_code")], "position")

    def build_join_side(suffix: str, position_expr: str) -> DataFrame:
        columns = {"store": "store_code", "products": "products", "sketch": "sketch"}
        alias_exprs = (
            f"{column} AS {prefix}_{suffix}" for prefix, column in columns.items()
        )
        return indexed_assortments.selectExpr(
            *alias_exprs, f"{position_expr} AS position"
        )

    pairs = build_join_side("a", "position").join(
        build_join_side("b", "explode(sequence(0, position - 1))"), "position"
    )
    union = theta_union("sketch_a", "sketch_b", ASSORTMENT_SKETCH_BITS)
    # Both estimates use the union's hash sample, so identical assortments score exactly 1.
    intersection = theta_intersection(theta_intersection("sketch_a", "sketch_b"), union)
    similarity = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    return pairs.select(
        "store_a", "store_b", "products_a", "products_b", similarity.alias("similarity")
    )
