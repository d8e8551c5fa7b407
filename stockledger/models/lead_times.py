"""Predict the lead time of dispatched transfers in days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, zeroifnull

from stockledger.analytics.transit import ROUTE_KEYS, compute_transfer_lead_times
from stockledger.operators.matching import skew_safe_join
from stockledger.sources.extract import Tables
from stockledger.sources.scratch import materialize

# Ordered from most to least specific. The chain-wide median is the final fallback.
FALLBACK_LEVELS = (ROUTE_KEYS, ("delivery_to",), ("delivery_from",))
# Minimum number of completed transfers required to use a level's estimate.
MIN_TRANSFERS = 5


def predict_lead_times(tables: Tables, trained_through: date) -> DataFrame:
    """Return predicted and actual lead times for transfers dispatched after ``trained_through``.

    The prediction is the median lead time of transfers completed by that date, since the median
    minimises absolute error and is robust to outliers. A route with too little history falls back
    to its destination, then its sender, then the whole chain. With no history, the prediction is 0.
    """
    completed = compute_transfer_lead_times(tables, trained_through).filter(
        "lead_days IS NOT NULL"
    )
    counts = materialize(
        completed.groupBy(*ROUTE_KEYS, "lead_days").count(), "lead-time-counts"
    )
    median = expr("percentile(lead_days, 0.5, count)")
    chain_median = counts.agg(zeroifnull(median)).first()[0]

    transfers = compute_transfer_lead_times(tables).filter(
        col("dispatch_date") > trained_through
    )
    median_columns = [f"median_{rank}" for rank in range(len(FALLBACK_LEVELS))]
    for level, median_column in zip(FALLBACK_LEVELS, median_columns, strict=True):
        estimate = when(F.sum("count") >= MIN_TRANSFERS, median).alias(median_column)
        transfers = skew_safe_join(
            transfers, counts.groupBy(*level).agg(estimate), level, "left"
        )
    return transfers.select(
        "challan_no",
        *ROUTE_KEYS,
        "dispatch_date",
        col("lead_days").alias("actual_days"),
        coalesce(*median_columns, lit(chain_median)).alias("predicted_days"),
    )
