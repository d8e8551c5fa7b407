"""Inter-store transfers and in-transit stock.

Receipts are matched to dispatches by document and lot, regardless of the receiving store. If one
document sends a lot to two stores, each store is therefore credited with all of its receipts.

A document has few lines per lot, so map-side aggregation would fill a task's memory and barely
reduce the row count. Each step therefore repartitions first, based on the input size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from stockledger.frames import union_all
from stockledger.functions.amounts import quantity, total_quantity
from stockledger.functions.predicates import Codes
from stockledger.operators.ledger import LOT, STOCK_KEY, lines_as_of, posted_lines
from stockledger.operators.partitions import spread
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import DISPATCHES, RECEIPTS

DOCUMENT_LOT = ("challan_no", *LOT)
TRANSFER_KEY = ("challan_no", *STOCK_KEY)


def transfer_lines(
    tables: Tables, as_of: date | None = None, stores: Codes = None
) -> DataFrame:
    """Union posted dispatches with all receipts so that a single aggregation can match them.

    ``store_code`` is the destination. Dispatches populate ``sent_qty`` and ``dispatch_date``, and
    receipts ``received_qty`` and ``receipt_date``. The store filter applies to both, so a receipt
    booked at an excluded store is never matched. The tables may be streaming DataFrames.
    """
    common_cols = (
        "challan_no",
        "delivery_from",
        "delivery_to AS store_code",
        *LOT,
        "txn_date",
    )
    dispatches = posted_lines(tables, DISPATCHES).selectExpr(
        *common_cols, "del_qty AS sent_qty", "txn_date AS dispatch_date"
    )
    receipts = posted_lines(tables, RECEIPTS).selectExpr(
        *common_cols, "rcv_qty AS received_qty", "txn_date AS receipt_date"
    )
    return lines_as_of(union_all([dispatches, receipts]), as_of, stores)


def transfer_totals(lines: DataFrame) -> DataFrame:
    """Aggregate quantities and earliest dates per document, store and lot.

    Dispatch or receipt columns are null if that side has no lines. The output can be re-aggregated
    in place of the original lines.
    """
    partitioned = spread(lines, *TRANSFER_KEY)
    return partitioned.groupBy(*TRANSFER_KEY).agg(
        quantity("sum(sent_qty)").alias("sent_qty"),
        quantity("sum(received_qty)").alias("received_qty"),
        F.min("dispatch_date").alias("dispatch_date"),
        F.min("receipt_date").alias("receipt_date"),
    )


def reconcile(totals: DataFrame) -> DataFrame:
    """Return sent, received and pending quantities for each dispatched document, store and lot.

    Pending is floored at 0, so an over-receipt on one document never offsets another. Receipts
    without a dispatch produce no row. Each window partition (document and lot) has one row per store.
    """
    total_received = F.sum("received_qty").over(Window.partitionBy(*DOCUMENT_LOT))
    return (
        spread(totals, *DOCUMENT_LOT)
        .withColumn("received_qty", quantity(zeroifnull(total_received)))
        .filter("sent_qty IS NOT NULL")
        .select(
            *TRANSFER_KEY,
            col("dispatch_date").alias("first_dispatch_date"),
            "sent_qty",
            "received_qty",
            quantity("greatest(sent_qty - received_qty, 0)").alias("pending_qty"),
        )
    )


def reconciled_transfers(
    tables: Tables, as_of: date, stores: Codes = None
) -> DataFrame:
    """Reconcile dispatches with receipts, using lines dated on or before ``as_of``."""
    return reconcile(transfer_totals(transfer_lines(tables, as_of, stores)))


def pending_stock(tables: Tables, as_of: date, stores: Codes = None) -> DataFrame:
    """Return the in-transit quantity per stock key. Fully received keys are kept, with 0."""
    transfers = spread(reconciled_transfers(tables, as_of, stores), *STOCK_KEY)
    return transfers.groupBy(*STOCK_KEY).agg(
        total_quantity("pending_qty").alias("pending_stock")
    )
