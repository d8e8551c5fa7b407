"""Measure how late source inserts, updates and deletes affect the warehouse and past reports."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from stockledger.frames import create_small_dataframe, union_all
from stockledger.functions.amounts import quantity, total_quantity
from stockledger.operators.documents import document_lines
from stockledger.operators.ledger import STOCK_KEY, movements, stock_ledger
from stockledger.operators.partitions import spread
from stockledger.sources.extract import Source, Tables, extract_fact, load_tables
from stockledger.sources.feeds import FACTS
from stockledger.sources.folder import (
    HISTORY_COLUMNS,
    FolderSource,
    is_current,
    is_visible_at,
)

CANDIDATE_OVERLAPS = (1, 7, 30, 90, 365)

# Comparison key for the lines of a feed. Prices are excluded because no balance depends on them.
_LINE_KEY = ("doc_no", "txn_date", *STOCK_KEY, "qty", "status")


def missed_changes(source: Source, warehouse_tables: Tables) -> DataFrame:
    """Return lines whose row counts differ between the source and the warehouse.

    After a successful refresh, these are the changes dated before its cutoff. An update usually
    appears as two rows: the old line and the new one.
    """
    source_df = document_lines(Tables(lambda fact: extract_fact(source, fact)))
    warehouse_df = document_lines(warehouse_tables)
    lines_df = source_df.withColumn("at_source", lit(True)).unionByName(
        warehouse_df.withColumn("at_source", lit(False))
    )
    return union_all(_find_count_mismatches(lines_df, fact.table) for fact in FACTS)


def _find_count_mismatches(lines_df: DataFrame, table: str) -> DataFrame:
    """Return the lines of one feed whose source and warehouse row counts differ.

    Nearly every line is unique on its side, so partial aggregation before the shuffle would hold
    a whole file split in memory while barely reducing the row count.
    """
    feed_df = lines_df.filter(col("table_name") == table).select(
        *_LINE_KEY, "at_source"
    )
    return (
        spread(feed_df, *_LINE_KEY)
        .groupBy(*_LINE_KEY)
        .agg(
            expr("count_if(at_source) AS source_lines"),
            expr("count_if(NOT at_source) AS warehouse_lines"),
        )
        .filter("source_lines <> warehouse_lines")
        .select(lit(table).alias("table_name"), "*")
    )


def overlap_sizing(
    source: FolderSource, overlaps: Sequence[int] = CANDIDATE_OVERLAPS
) -> DataFrame:
    """Count the late-arriving changes that each candidate overlap window would miss, per feed.

    A row's insert and its removal, if any, count as separate changes. Lag is the change date minus
    the business date. Changes are aggregated by lag once, regardless of the number of candidates.
    """
    history_source = source.with_history()
    changes_df = union_all(
        extract_fact(history_source, fact, keep=HISTORY_COLUMNS).selectExpr(
            f"'{fact.table}' AS table_name",
            "stack(2, datediff(entered_at, txn_date), datediff(removed_at, txn_date)) AS lag_days",
        )
        for fact in FACTS
    )
    lag_counts_df = changes_df.groupBy("table_name", "lag_days").agg(
        count("lag_days").alias("changes")
    )
    all_feeds_df = create_small_dataframe(
        source.spark,
        [(fact.table, 0) for fact in FACTS],
        "table_name string, changes bigint",
    )
    return (
        union_all([lag_counts_df, all_feeds_df])
        .withColumn(
            "overlap_days", explode(lit(sorted(set(overlaps))).cast("array<bigint>"))
        )
        .groupBy("table_name", "overlap_days")
        .agg(
            F.sum("changes").alias("change_count"),
            expr("sum(if(lag_days > overlap_days, changes, 0)) AS missed_count"),
            F.max("lag_days").cast("bigint").alias("max_lag_days"),
        )
    )


def stock_restatement(
    source: FolderSource, as_of: date, reported_at: datetime
) -> DataFrame:
    """Return stock keys whose balance for ``as_of`` has changed since ``reported_at``.

    The reported and current balances are computed in a single pass over the source history.
    """
    tables = load_tables(source.with_history(), keep=HISTORY_COLUMNS)
    net_qty = col("net_qty")
    return (
        movements(stock_ledger(tables, keep=HISTORY_COLUMNS), as_of)
        .groupBy(*STOCK_KEY)
        .agg(
            total_quantity(when(is_visible_at(reported_at), net_qty)).alias(
                "reported_qty"
            ),
            total_quantity(when(is_current(), net_qty)).alias("restated_qty"),
        )
        .withColumn("change_qty", quantity("restated_qty - reported_qty"))
        .filter("change_qty <> 0")
    )
