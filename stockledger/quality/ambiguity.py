"""Report ambiguous source values that business rules resolve silently, for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from stockledger.frames import union_all
from stockledger.functions.amounts import total_quantity
from stockledger.functions.predicates import normalized_status, status_is_not
from stockledger.operators.ledger import POSTING_RULES
from stockledger.sources.extract import Tables


def status_summary(tables: Tables) -> DataFrame:
    """Return the line count, primary quantity total and ``moves_stock`` flag per feed and status.

    Status is free text and only an exact match on the normalized value voids a line, so a line
    with a misspelt rejection status still affects stock.
    """
    return union_all(
        tables[fact]
        .groupBy(
            lit(fact.table).alias("table_name"), normalized_status().alias("status")
        )
        .agg(
            count("*").alias("line_count"),
            total_quantity(fact.quantity).alias("qty_total"),
        )
        .withColumn("moves_stock", status_is_not(posting_rule.void_statuses))
        for fact, posting_rule in POSTING_RULES.items()
        if "status" in fact.columns
    )


def price_conflicts(raw_prices: DataFrame) -> DataFrame:
    """Return lots whose price list rows conflict on barcode, cost or retail price.

    Null counts as a distinct value when detecting conflicts. ``cpu`` and ``mrp`` are the maximum
    prices, used for stock valuation. ``mixes_rows`` is true if no single source row has both.
    """
    return (
        raw_prices.filter("sal_barcode IS NOT NULL")
        .groupBy("sal_barcode")
        .agg(
            count("*").alias("row_count"),
            count_distinct("barcode").alias("barcode_count"),
            *(
                F.min(price_col).alias(f"lowest_{price_col}")
                for price_col in ("cpu", "mrp")
            ),
            *(F.max(price_col).alias(price_col) for price_col in ("cpu", "mrp")),
            expr("NOT max(struct(cpu, mrp)).mrp <=> max(mrp) AS mixes_rows"),
            expr(
                "min(struct(barcode, cpu, mrp)) < max(struct(barcode, cpu, mrp)) AS differs"
            ),
        )
        .filter("differs")
        .drop("differs")
    )
