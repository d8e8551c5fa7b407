"""Streaming stock, sales and transfer tables built from incoming fact lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stockledger.analytics.sales import aggregate_daily_sales
from stockledger.functions.amounts import quantity, total_quantity
from stockledger.operators.cycles import stock_outs
from stockledger.operators.ledger import (
    LEDGER_SCHEMA,
    STOCK_KEY,
    movements,
    stock_ledger,
)
from stockledger.operators.transfers import DOCUMENT_LOT, TRANSFER_KEY, transfer_lines
from stockledger.sources.extract import load_tables
from stockledger.sources.feeds import SALES
from stockledger.sources.folder import FolderSource, is_current
from stockledger.streaming.day_totals import (
    explode_daily_totals,
    pre_aggregate_locally,
    track_daily_totals,
)
from stockledger.streaming.sinks import (
    KeyedTable,
    make_upsert_handler,
    publish_batches,
    start,
)

BALANCES = KeyedTable("stock_balances", STOCK_KEY)
DAILY_SALES = KeyedTable("daily_sales", ("store_code", "txn_date"))
OPEN_TRANSFERS = KeyedTable("open_transfers", DOCUMENT_LOT)
STOCK_OUT_ALERTS = KeyedTable("stock_out_alerts", STOCK_KEY)


def start_ledger(
    arrivals: FolderSource, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append every posted line to a ledger table exactly once, however late it arrives."""
    lines = stock_ledger(load_tables(arrivals))
    writer = lines.writeStream.format("parquet").option("path", f"{folder}/ledger")
    return start(writer, folder, every)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`start_ledger`. Spark skips files of uncommitted batches."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger")


def start_balances(
    arrivals: FolderSource, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``BALANCES``: the stock quantity and posted and reversed line counts per key."""
    history_columns = ["removed_at"]
    ledger = stock_ledger(
        load_tables(arrivals.with_history(), history_columns), keep=history_columns
    )
    balances = (
        movements(ledger)
        .groupBy(*STOCK_KEY)
        .agg(
            count("*").alias("posted_lines"),
            count("removed_at").alias("reversed_lines"),
            total_quantity(when(is_current(), col("net_qty"))).alias("stock_qty"),
        )
    )
    return publish_batches(balances, folder, BALANCES.upsert, every)


def start_daily_sales(
    arrivals: FolderSource, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_SALES``, updating the totals of earlier days when late data arrives."""
    totals = aggregate_daily_sales(load_tables(arrivals, keep=["entered_at"])[SALES])
    return publish_batches(totals, folder, DAILY_SALES.upsert, every)


def start_transfer_matching(
    arrivals: FolderSource, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``OPEN_TRANSFERS``: the dispatches that have not been fully received.

    A receipt may arrive before its dispatch, and a correction may reopen a transfer, so Spark's
    state store retains the received quantity and dispatch details for every document and lot.
    """

    def get_open_transfers(states: DataFrame) -> DataFrame:
        return (
            states.select("*", inline("dispatches"))
            .groupBy(*TRANSFER_KEY)
            .agg(
                F.min("dispatch_date").alias("first_dispatch_date"),
                total_quantity("sent_qty").alias("sent_qty"),
                F.max("received_qty").alias("received_qty"),
            )
            .withColumn("pending_qty", quantity("sent_qty - received_qty"))
            .filter("pending_qty > 0")
        )

    dispatch = when(
        isnotnull("sent_qty"), struct("store_code", "dispatch_date", "sent_qty")
    )
    quantity_columns = ("sent_qty", "received_qty")
    lines = transfer_lines(load_tables(arrivals)).select(
        *TRANSFER_KEY,
        "dispatch_date",
        *(quantity(name).alias(name) for name in quantity_columns),
    )
    states = (
        pre_aggregate_locally(lines, quantity_columns)
        .groupBy(*DOCUMENT_LOT)
        .agg(
            total_quantity("received_qty").alias("received_qty"),
            collect_list(dispatch).alias("dispatches"),
        )
    )
    return publish_batches(
        states, folder, make_upsert_handler(OPEN_TRANSFERS, get_open_transfers), every
    )


def start_stock_out_alerts(
    arrivals: FolderSource, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``STOCK_OUT_ALERTS``: every day on which a store ran out of a lot.

    A backdated line shifts all later balances for its key and may add, move or invalidate alerts.
    Each batch therefore recomputes the alerts for its updated keys from the daily movements in
    their state.
    """
    states = track_daily_totals(movements(stock_ledger(load_tables(arrivals))))
    handler = make_upsert_handler(
        STOCK_OUT_ALERTS, lambda df: stock_outs(explode_daily_totals(df))
    )
    return publish_batches(states, folder, handler, every)
