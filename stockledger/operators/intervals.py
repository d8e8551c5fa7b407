"""Date interval merging and as-of joins over arbitrary key columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, last, lit

from stockledger.frames import union_all
from stockledger.functions.windows import preceding_frame, cumulative_frame


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping or adjacent inclusive date ranges for each key (gaps and islands).

    Returns the keys, ``island_id`` from 1 in date order, ``island_start``, ``island_end`` and
    ``interval_count``. Ranges with the same start date are aggregated first, so the window has at
    most one row per key and calendar day, and no ties in its ordering.
    """
    by_start = intervals.groupBy(*keys, start).agg(
        F.max(end).alias(end), count("*").alias("interval_count")
    )
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(preceding_frame(window))
    return (
        by_start.withColumn("after_gap", datediff(start, prev_max_end) > 1)
        .withColumn(
            "island_id", count_if("after_gap").over(cumulative_frame(window)) + 1
        )
        .groupBy(*keys, "island_id")
        .agg(
            F.min(start).alias("island_start"),
            F.max(end).alias("island_end"),
            F.sum("interval_count").alias("interval_count"),
        )
    )


def join_as_of(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Join each row to the latest non-null ``value`` for its key on or before its ``txn_date``.

    ``changes`` holds the keys, ``txn_date`` and the value, with one row per key and day. Both sides
    are unioned and forward-filled, which avoids join fan-out. All rows for a key go to a single
    task, so aggregate them per day first.
    """
    combined = union_all(
        [df.withColumn("is_row", lit(True)), changes.withColumn("is_row", lit(False))]
    )
    window = Window.partitionBy(*keys).orderBy("txn_date", "is_row")
    effective_value = last(value, ignorenulls=True).over(cumulative_frame(window))
    return combined.withColumn(value, effective_value).filter("is_row").drop("is_row")
