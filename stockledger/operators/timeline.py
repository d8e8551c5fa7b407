"""Report measures as daily deltas, whose running sum gives the report for any date.

This computes for many dates at once what :mod:`stockledger.operators.reports` computes for one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from stockledger.frames import union_all
from stockledger.functions.amounts import QUANTITY, VALUE, quantity, value_at_price
from stockledger.functions.windows import date_ordered_window, cumulative_frame
from stockledger.operators.ledger import (
    STOCK_KEY,
    STORE_PRODUCT,
    movements,
    stock_ledger,
)
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.partitions import spread
from stockledger.operators.positions import HUB_STORE, passes_history_filter
from stockledger.operators.transfers import DOCUMENT_LOT, TRANSFER_KEY, transfer_lines
from stockledger.operators.valuation import with_prices
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PRICES, PRODUCTS, STORES

# SQL aggregates over the daily deltas. Opening and gross measures are derived from these.
TOTALS = {
    "lt_sale_qty": "-sum(qty) FILTER (WHERE kind = 'sale')",
    "on_hand_stock_qty": "sum(qty) FILTER (WHERE kind <> 'transit')",
    "on_hand_cost_value": "sum(cost_value) FILTER (WHERE kind <> 'transit')",
    "on_hand_sal_value": "sum(sal_value) FILTER (WHERE kind <> 'transit')",
    "pending_stock_qty": "sum(qty) FILTER (WHERE kind = 'transit')",
    "pending_cost_value": "sum(cost_value) FILTER (WHERE kind = 'transit')",
    "pending_sal_value": "sum(sal_value) FILTER (WHERE kind = 'transit')",
    # A report row requires at least one stock key, and a non-null value at least one priced key.
    "shown_changes": "count(qty)",
    "cost_changes": "count(cost_value)",
    "sal_changes": "count(sal_value)",
}

# Memory multiplier: a task buffers its transfer events in two sorts and the following aggregation.
_EVENTS_EXPANSION = 4


def change_totals() -> list[Column]:
    """Return aggregates over :func:`report_changes` that are additive across days and groups."""
    return [F.expr(f"{expr} AS {name}") for name, expr in TOTALS.items()]


def transfer_events(tables: Tables, as_of: date) -> DataFrame:
    """Return daily dispatch and receipt events for each dispatched document, store and lot.

    A receipt applies to every destination of its document and lot. ``booked_at`` is the store on
    the event's source lines, and ``other_receivers`` lists the stores other than the destination
    that booked a receipt on any date. ``pending_qty`` is the change in in-transit stock.
    """
    document_window = Window.partitionBy(*DOCUMENT_LOT)

    def collect_stores(qty_col: str) -> Column:
        return collect_set(when(isnotnull(qty_col), col("booked_at"))).over(
            document_window
        )

    daily_totals = (
        transfer_lines(tables, as_of)
        .groupBy(*DOCUMENT_LOT, col("store_code").alias("booked_at"), "txn_date")
        .agg(
            F.sum("sent_qty").alias("sent_qty"),
            F.sum("received_qty").alias("received_qty"),
        )
    )
    events = (
        spread(daily_totals, *DOCUMENT_LOT, expansion=_EVENTS_EXPANSION)
        .withColumns(
            {
                "targets": collect_stores("sent_qty"),
                "receivers": collect_stores("received_qty"),
            }
        )
        .withColumn("store_code", explode("targets"))
        .filter("booked_at = store_code OR received_qty IS NOT NULL")
        .selectExpr(
            *TRANSFER_KEY,
            "txn_date",
            "booked_at",
            "CASE WHEN booked_at = store_code THEN sent_qty END AS sent_qty",
            "received_qty",
            "sort_array(array_remove(receivers, store_code)) AS other_receivers",
        )
    )
    return with_pending_change(events)


def with_pending_change(events: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Set ``pending_qty`` to each event's in-transit delta, or null before the first dispatch.

    ``apart`` lists extra partition columns that split a transfer into independent histories.
    """
    event_window = Window.partitionBy(*TRANSFER_KEY, *apart).orderBy(
        "txn_date", "booked_at"
    )
    sent, received = (
        F.sum(name).over(cumulative_frame(event_window))
        for name in ("sent_qty", "received_qty")
    )
    return (
        events.withColumn("shortfall", sent - zeroifnull(received))
        .withColumn("shortfall", F.expr("if(shortfall < 0, 0, shortfall)"))
        .withColumn("before", lag("shortfall").over(event_window))
        .withColumn("pending_qty", quantity("shortfall - zeroifnull(before)"))
        .drop("shortfall", "before")
    )


def report_changes(
    tables: Tables,
    pending_changes: DataFrame,
    start_date: date,
    end_date: date,
    hub: str = HUB_STORE,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return daily deltas of reported stock: ``kind``, ``qty``, ``cost_value`` and ``sal_value``.

    ``pending_changes`` holds in-transit deltas. Its ``apart`` columns are kept in the result and
    are null for ledger deltas. History before ``start_date`` is aggregated into the preceding day.
    Deltas excluded by the history filter are deferred to the first day they pass it, or dropped if
    they never do. Each stock key therefore has a delta, possibly 0, on its first reported day and
    none before.
    """
    stock_movements = movements(stock_ledger(tables), end_date)
    kind_expr = "if(source_type = 'SALE', 'sale', 'other') AS kind"
    change_dfs = [
        stock_movements.selectExpr(*STOCK_KEY, "txn_date", kind_expr, "net_qty AS qty"),
        pending_changes.withColumns(
            {"kind": lit("transit"), "qty": col("pending_qty")}
        ),
    ]
    daily_changes = (
        union_all(change_dfs)
        .filter("qty IS NOT NULL")
        .withColumn("txn_date", greatest("txn_date", date_sub(lit(start_date), 1)))
        .groupBy(*STOCK_KEY, *apart, "kind", "txn_date")
        .agg(quantity("sum(qty)").alias("qty"))
    )
    hub_transfers = transfer_lines(tables, end_date, [hub]).withColumn(
        "moved", lit(False)
    )
    visible_products = (
        union_all([stock_movements, hub_transfers])
        .filter(passes_history_filter("moved", hub))
        .groupBy(*STORE_PRODUCT)
        .agg(F.min("txn_date").alias("gate_opens"))
        .join(tables[PRODUCTS].select("barcode", "category", "sub_category"), "barcode")
    )
    return (
        skew_safe_join(
            with_prices(daily_changes, tables[PRICES]), visible_products, STORE_PRODUCT
        )
        .withColumn("txn_date", greatest("txn_date", "gate_opens"))
        .withColumns(
            {
                "cost_value": value_at_price("qty", "cpu"),
                "sal_value": value_at_price("qty", "mrp"),
            }
        )
    )


def daily_store_valuation(
    tables: Tables, start_date: date, end_date: date, hub: str = HUB_STORE
) -> DataFrame:
    """Return daily reported stock, in-transit stock and stock value for each store in the master."""
    measure_types = {
        "on_hand_stock_qty": QUANTITY,
        "pending_stock_qty": QUANTITY,
        "on_hand_cost_value": VALUE,
        "on_hand_sal_value": VALUE,
    }
    changes = report_changes(
        tables, transfer_events(tables, end_date), start_date, end_date, hub
    )
    calendar = tables[STORES].selectExpr(
        "store_code",
        f"explode(sequence(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)) AS txn_date",
        "true AS listed",
    )
    running_window = cumulative_frame(date_ordered_window(["store_code"]))
    return (
        union_all([changes, calendar])
        .groupBy("store_code", "txn_date")
        .agg(*change_totals(), bool_or("listed").alias("listed"))
        .withColumns({name: F.sum(name).over(running_window) for name in measure_types})
        .filter("listed")
        .selectExpr(
            "store_code",
            "txn_date AS report_date",
            *(
                f"CAST(zeroifnull({name}) AS {dtype}) AS {name}"
                for name, dtype in measure_types.items()
            ),
        )
    )
