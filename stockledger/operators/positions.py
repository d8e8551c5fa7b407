"""Stock positions that combine balances, in-transit stock and lifetime sales.

Each function scans the ledger once, regardless of the columns it derives. Values that depend on all
lots of a product (the history flag and days in stock) are computed from subtotal rows. This limits
skew for products with many lots: only lots with no movement at a store share a window partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lead, when, zeroifnull

from stockledger.frames import union_all
from stockledger.functions.amounts import QUANTITY, total_quantity
from stockledger.functions.predicates import Codes
from stockledger.functions.windows import (
    date_ordered_window,
    cumulative_frame,
    full_partition_frame,
)
from stockledger.operators.balances import (
    repartition_by_stock_key,
    stock_key_window,
    opening_balance,
)
from stockledger.operators.cycles import days_in_stock, stock_transition
from stockledger.operators.ledger import (
    STOCK_KEY,
    STORE_PRODUCT,
    lines_as_of,
    movements,
    stock_ledger,
)
from stockledger.operators.matching import SALT_BUCKETS
from stockledger.operators.partitions import spread
from stockledger.operators.transfers import pending_stock
from stockledger.sources.extract import Tables

# The store code of the central warehouse.
HUB_STORE = "100010001"

QUANTITY_COLUMNS = (
    "opening_stock_qty",
    "on_hand_stock_qty",
    "pending_stock_qty",
    "lt_sale_qty",
)

# Each lot with a movement gets its own window partition. The others, such as lots still in transit,
# share a partition with their product's subtotal rows.
_HISTORY_GROUP_KEY = (*STORE_PRODUCT, "moved_lot")


def has_moved() -> Column:
    """Return an aggregate expression that is true if any line moved stock."""
    return F.expr("bool_or(moved) AS moved")


def passes_history_filter(history_col: str, hub: str) -> Column:
    """Return a predicate that keeps products with movement history at a store, and all hub rows."""
    return col(history_col) | (col("store_code") == hub)


def lot_quantities(ledger: DataFrame, pending: DataFrame, as_of: date) -> DataFrame:
    """Return the four quantities and ``moved`` for each stock key with a ledger line or dispatch."""
    in_transit = _in_transit(pending).drop("moved")
    joined = _balances(ledger, as_of).join(in_transit, list(STOCK_KEY), "full")
    quantity_exprs = (f"zeroifnull({name}) AS {name}" for name in QUANTITY_COLUMNS)
    return joined.selectExpr(*STOCK_KEY, *quantity_exprs, "moved IS TRUE AS moved")


def stock_position(
    tables: Tables, as_of: date, stores: Codes = None, hub: str = HUB_STORE
) -> DataFrame:
    """Return opening, on-hand and pending stock per stock key, with the history filter flags."""
    ledger = lines_as_of(stock_ledger(tables), None, stores)
    df = union_all(
        [_balances(ledger, as_of), _in_transit(pending_stock(tables, as_of, stores))]
    )
    return _merge_lot_rows(df).select(
        *STOCK_KEY,
        col("opening_stock_qty").alias("opening_qty"),
        col("on_hand_stock_qty").alias("on_hand_qty"),
        col("pending_stock_qty").alias("pending_qty"),
        "has_history",
        passes_history_filter("has_history", hub).alias("passes_gate"),
    )


def lots_with_stock_age(
    ledger: DataFrame, pending: DataFrame, as_of: date
) -> DataFrame:
    """Return quantities and ``stock_age_days`` per stock key, with product-level ``has_history``."""
    transitions = _transition_days(ledger, as_of)
    closing_aggs = (
        F.max(name).alias(name)
        for name in (*QUANTITY_COLUMNS, "moved")
        if name in transitions.columns
    )
    lots = transitions.groupBy(*STOCK_KEY).agg(
        *closing_aggs, days_in_stock(as_of).alias("stock_age_days")
    )
    df = union_all([lots, _in_transit(pending)])
    age_agg = F.max("stock_age_days").alias("stock_age_days")
    return _with_product_subtotals(df, age_agg).filter("sal_barcode IS NOT NULL")


def products_with_stock_age(
    ledger: DataFrame, pending: DataFrame, as_of: date
) -> DataFrame:
    """Return lot rows and stock age rows, both with ``has_history``, to sum by store and product.

    Each lot has one row with its four quantities. Each product that was ever in stock has one extra
    row, with a null lot and null quantities, that holds the product's ``stock_age_days``.
    """
    df = union_all([_transition_days(ledger, as_of), _in_transit(pending)])
    group_window = Window.partitionBy(*_HISTORY_GROUP_KEY)
    is_first_transition = col("txn_date") == F.min("txn_date").over(group_window)
    return (
        _with_product_subtotals(df, F.sum("turn").alias("lot_turns"), per=("txn_date",))
        .withColumn(
            "lots_in_stock",
            F.sum("lot_turns").over(
                cumulative_frame(date_ordered_window(_HISTORY_GROUP_KEY))
            ),
        )
        .withColumn("turn", stock_transition("lots_in_stock", "lot_turns"))
        .withColumn(
            "stock_age_days",
            when(is_first_transition, days_in_stock(as_of).over(group_window)),
        )
        .filter("sal_barcode IS NOT NULL OR stock_age_days IS NOT NULL")
    )


def _balances(ledger: DataFrame, as_of: date) -> DataFrame:
    lines = movements(ledger, as_of)
    return lines.groupBy(*STOCK_KEY).agg(
        opening_balance(as_of).alias("opening_stock_qty"),
        total_quantity("net_qty").alias("on_hand_stock_qty"),
        total_quantity("sold_qty").alias("lt_sale_qty"),
        has_moved(),
    )


def _in_transit(pending: DataFrame) -> DataFrame:
    return pending.selectExpr(
        *STOCK_KEY, "pending_stock AS pending_stock_qty", "false AS moved"
    )


def _transition_days(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return each key's stock transition days and last movement day; only the last has quantities."""
    running_window = cumulative_frame(stock_key_window())
    closing_exprs = {
        "opening_stock_qty": f"balance - if(txn_date = DATE '{as_of}', net_qty, 0)",
        "on_hand_stock_qty": "balance",
        "lt_sale_qty": "sold_qty",
    }
    daily_totals = (
        movements(ledger, as_of)
        .groupBy(*STOCK_KEY, "txn_date")
        .agg(
            F.sum("net_qty").alias("net_qty"),
            F.sum("sold_qty").alias("sold_qty"),
            has_moved(),
        )
    )
    return (
        repartition_by_stock_key(daily_totals)
        .withColumns(
            {
                "balance": F.sum("net_qty").over(running_window),
                "sold_qty": F.sum("sold_qty").over(running_window),
                "moved": bool_or("moved").over(running_window),
                "is_last": lead("txn_date").over(stock_key_window()).isNull(),
            }
        )
        .withColumn("turn", stock_transition("balance", "net_qty"))
        .filter("turn <> 0 OR is_last")
        .selectExpr(
            *STOCK_KEY,
            "if(turn <> 0, txn_date, NULL) AS txn_date",
            "turn",
            "moved",
            *(
                f"if(is_last, CAST({expr} AS {QUANTITY}), NULL) AS {name}"
                for name, expr in closing_exprs.items()
            ),
        )
    )


def _merge_lot_rows(df: DataFrame) -> DataFrame:
    """Aggregate to one row per lot and add ``has_history``, keeping partition sizes bounded.

    Each lot with a movement emits a product-level marker row with a null lot. Markers are salted,
    so those of a product with very many lots are aggregated across several tasks.
    """
    with_markers = (
        df.selectExpr(
            "*", "explode(if(moved, array(false, true), array(false))) AS is_mark"
        )
        .withColumn(
            "salt",
            F.expr(f"if(is_mark, pmod(hash(sal_barcode), {SALT_BUCKETS}), NULL)"),
        )
        .withColumn("sal_barcode", F.expr("if(is_mark, NULL, sal_barcode)"))
        .withColumns(
            {name: F.expr(f"if(is_mark, NULL, {name})") for name in QUANTITY_COLUMNS}
        )
    )
    lots = (
        spread(with_markers, *STOCK_KEY, "salt")
        .groupBy(*STOCK_KEY, "salt")
        .agg(
            *(zeroifnull(F.max(name)).alias(name) for name in QUANTITY_COLUMNS),
            has_moved(),
        )
        .withColumn("moved_lot", F.expr("if(moved, sal_barcode, NULL)"))
    )
    return (
        spread(lots, *_HISTORY_GROUP_KEY)
        .withColumn(
            "has_history",
            bool_or("moved").over(Window.partitionBy(*_HISTORY_GROUP_KEY)),
        )
        .filter("sal_barcode IS NOT NULL")
    )


def _with_product_subtotals(
    df: DataFrame, *extra_aggs: Column, per: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate to one row per lot, add subtotal rows with a null lot, and set ``has_history``.

    Subtotals are grouped by store, product and the ``per`` columns. Each quantity column may be
    non-null on at most one input row per lot.
    """
    quantity_aggs = (
        F.expr(f"if(sal_barcode IS NULL, NULL, zeroifnull(max({name}))) AS {name}")
        for name in QUANTITY_COLUMNS
    )
    # Ordering does not affect the result, but lets a later window over ``per`` reuse this sort.
    group_window = full_partition_frame(
        Window.partitionBy(*_HISTORY_GROUP_KEY).orderBy(*per)
    )
    return (
        df.groupingSets([STOCK_KEY, (*STORE_PRODUCT, *per)], *STOCK_KEY, *per)
        .agg(*quantity_aggs, has_moved(), *extra_aggs)
        .withColumn("moved_lot", F.expr("if(moved, sal_barcode, NULL)"))
        .withColumn("has_history", bool_or("moved").over(group_window))
    )
