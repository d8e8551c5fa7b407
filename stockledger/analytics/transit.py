"""Inter-store transfer metrics: in-transit ageing, receipt exceptions and lead times."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr, lit, when

from stockledger.functions.amounts import ratio, total_quantity, value_at_price
from stockledger.functions.windows import cumulative_frame
from stockledger.operators.ledger import LOT
from stockledger.operators.transfers import (
    reconciled_transfers,
    transfer_lines,
    transfer_totals,
)
from stockledger.operators.valuation import with_prices
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PRICES

ROUTE_KEYS = ("delivery_from", "delivery_to")


def transit_ageing(tables: Tables, as_of: date) -> DataFrame:
    """Aggregate in-transit stock by destination store and days since dispatch, valued at cost."""
    age = datediff(lit(as_of), "first_dispatch_date")
    band = (
        when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )
    open_transfers = reconciled_transfers(tables, as_of).filter("pending_qty > 0")
    return (
        with_prices(open_transfers, tables[PRICES])
        .groupBy("store_code", band.alias("age_band"))
        .agg(
            count_distinct("challan_no").alias("document_count"),
            total_quantity("pending_qty").alias("pending_qty"),
            F.sum(value_at_price("pending_qty", "cpu")).alias("pending_cost_value"),
        )
    )


def receipt_exceptions(tables: Tables, as_of: date) -> DataFrame:
    """Return transfer lines whose receipts and dispatches disagree, with the first failed check.

    Unlike for pending stock, the destination must match, so goods received at the wrong store
    appear as ``not_received`` at one store and ``no_dispatch`` at the other.
    """
    sent = col("sent_qty")
    received = col("received_qty")
    finding = (
        when(sent.isNull(), "no_dispatch")
        .when(received.isNull(), "not_received")
        .when(received > sent, "over")
        .when(received < sent, "short")
        .when(col("receipt_date") < col("dispatch_date"), "early")
    )
    destination = col("store_code").alias("delivery_to")
    return (
        transfer_totals(transfer_lines(tables, as_of))
        .select(
            "challan_no", destination, *LOT, sent, received, finding.alias("finding")
        )
        .filter("finding IS NOT NULL")
    )


def compute_transfer_lead_times(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Compute ``lead_days`` from dispatch to first receipt for each dispatched document and route.

    The lead time is null if there is no receipt or the receipt is dated before the dispatch.
    """
    days = datediff("receipt_date", "dispatch_date").cast("bigint")
    return (
        transfer_lines(tables, as_of)
        .withColumnRenamed("store_code", "delivery_to")
        .groupBy("challan_no", *ROUTE_KEYS)
        .agg(*(F.min(name).alias(name) for name in ("dispatch_date", "receipt_date")))
        .filter("dispatch_date IS NOT NULL")
        .withColumn("lead_days", when(days >= 0, days))
    )


def route_lead_times(tables: Tables, as_of: date) -> DataFrame:
    """Compute the transfer count and the mean, median and 90th percentile lead time per route.

    The percentiles are exact. They are computed from a histogram of lead times, so memory use
    does not grow with a route's transfer volume.
    """
    route_window = Window.partitionBy(*ROUTE_KEYS)

    def percentile(percent: int) -> Column:
        meets_threshold = f"timed_so_far * 100 >= timed_in_all * {percent}"
        return expr(f"min(lead_days) FILTER (WHERE {meets_threshold})")

    return (
        compute_transfer_lead_times(tables, as_of)
        .groupBy(*ROUTE_KEYS, "lead_days")
        .agg(count("*").alias("transfers"), count("lead_days").alias("timed"))
        .withColumn(
            "timed_so_far",
            F.sum("timed").over(cumulative_frame(route_window.orderBy("lead_days"))),
        )
        .withColumn("timed_in_all", F.sum("timed").over(route_window))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.sum("transfers").alias("transfer_count"),
            F.sum("timed").alias("timed_count"),
            ratio("sum(lead_days * timed)", "sum(timed)").alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )
