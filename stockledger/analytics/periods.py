"""Stock over accounting periods: snapshots, monthly statements and turnover."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    size,
    when,
)

from stockledger.frames import union_all
from stockledger.functions.amounts import quantity, ratio, total_quantity
from stockledger.functions.dates import (
    dated_on_or_before,
    days_inclusive,
    txn_month,
    timestamp_ntz_literal,
)
from stockledger.functions.windows import cumulative_frame
from stockledger.operators.balances import stock_key_window, with_running_balance
from stockledger.operators.ledger import (
    STOCK_KEY,
    STORE_PRODUCT,
    movements,
    stock_ledger,
)
from stockledger.sources.extract import load_tables
from stockledger.sources.folder import (
    HISTORY_COLUMNS,
    FolderSource,
    is_current,
    is_visible_at,
)
from stockledger.sources.warehouse import Release, Warehouse, rebalance_by_partition

SNAPSHOT_TABLE = "stock_snapshots"
_MIN_CHANGE_TIME = datetime(1900, 1, 1)

STATEMENT_COLUMNS = {
    "PURCHASE": "purchase_qty",
    "DELIVERY_RECEIVE": "receipt_qty",
    "SALE": "sale_qty",
    "ADJUSTMENT": "adjustment_qty",
    "DELIVERY_DISPATCH": "dispatch_qty",
    "DAMAGE": "damage_qty",
    "PURCHASE_RETURN": "purchase_return_qty",
}


def build_stock_snapshots(ledger: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the non-zero balances per stock key on each of ``dates`` in a single pass.

    Each line is aggregated into the first snapshot on or after its date, and balances are
    forward-filled across snapshots until the key's next movement.
    """
    snapshot_dates = lit(sorted(set(dates)))
    first_snapshot = coalesce(
        *(when(dated_on_or_before(day), day) for day in sorted(dates))
    )
    period_totals = (
        movements(ledger, max(dates))
        .groupBy(*STOCK_KEY, first_snapshot.alias("txn_date"))
        .agg(F.sum("net_qty").alias("net_qty"))
    )
    position = array_position(snapshot_dates, col("txn_date")).cast("int")
    next_position = coalesce(
        lead("position").over(stock_key_window()), size(snapshot_dates) + 1
    )
    return (
        with_running_balance(period_totals.withColumn("position", position))
        .withColumn("snapshots", next_position - col("position"))
        .filter("running_balance <> 0")
        .select(
            explode(F.slice(snapshot_dates, "position", "snapshots")).alias(
                "snapshot_date"
            ),
            *STOCK_KEY,
            col("running_balance").alias("stock_qty"),
        )
    )


def read_ledger_history(source: FolderSource) -> DataFrame:
    """Read all current and removed ledger lines, with their entry and removal timestamps."""
    return stock_ledger(
        load_tables(source.with_history(), HISTORY_COLUMNS), keep=HISTORY_COLUMNS
    )


def write_snapshots(
    warehouse: Warehouse, history: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Write snapshots for ``dates`` from :func:`read_ledger_history` output; return the full table.

    Each snapshot's watermark is the latest change timestamp, as recorded by the source. Rewriting a
    date overwrites only that partition, even if the new snapshot is empty.
    """
    watermark = (
        history.agg(F.max(greatest(*HISTORY_COLUMNS))).first()[0] or _MIN_CHANGE_TIME
    )
    new_watermarks = dict.fromkeys(
        (day.isoformat() for day in dates), watermark.isoformat()
    )
    snapshots = build_stock_snapshots(history.filter(is_visible_at(watermark)), dates)
    rows = rebalance_by_partition(
        snapshots, col("snapshot_date").cast("string"), STOCK_KEY
    )
    with warehouse.draft() as draft:
        draft.replace_parts(
            SNAPSHOT_TABLE, rows, lambda partition: partition in new_watermarks
        )
        watermarks = {**get_snapshot_watermarks(draft.base), **new_watermarks}
        return draft.publish(snapshots_known_at=watermarks).read(SNAPSHOT_TABLE)


def get_snapshot_watermarks(release: Release) -> Mapping[str, str]:
    """Map each snapshot date to its watermark (latest change timestamp), both as ISO strings."""
    return release.note.get("snapshots_known_at", {})


def rolled_forward_stock(
    release: Release, history: DataFrame, as_of: date
) -> DataFrame:
    """Compute non-zero balances incrementally from the latest snapshot on or before ``as_of``.

    Only changes are applied: current lines dated after the snapshot or entered after its watermark
    are added, and lines it included that have since been removed are reversed.
    """
    lines = movements(history, as_of)
    candidate_dates = [
        day for day in get_snapshot_watermarks(release) if day <= as_of.isoformat()
    ]
    if candidate_dates:
        latest_partition = max(candidate_dates)
        snapshot_date = date.fromisoformat(latest_partition)
        watermark = datetime.fromisoformat(
            get_snapshot_watermarks(release)[latest_partition]
        )
        is_after_watermark = col("entered_at") > timestamp_ntz_literal(watermark)
        is_added = is_current() & (
            ~dated_on_or_before(snapshot_date) | is_after_watermark
        )
        is_removed = (
            ~is_current() & dated_on_or_before(snapshot_date) & is_visible_at(watermark)
        )
        changes = lines.filter(is_added | is_removed).withColumn(
            "net_qty", expr("if(removed_at IS NULL, net_qty, -net_qty)")
        )
        snapshot = release.read(
            SNAPSHOT_TABLE, parts=lambda partition: partition == latest_partition
        )
        lines = union_all([snapshot.withColumnRenamed("stock_qty", "net_qty"), changes])
    else:
        lines = lines.filter(is_current())
    balances = lines.groupBy(*STOCK_KEY).agg(
        total_quantity("net_qty").alias("stock_qty")
    )
    return balances.filter("stock_qty <> 0")


def monthly_stock_statement(ledger: DataFrame, as_of: date) -> DataFrame:
    """Build a stock roll-forward per store and product for each month with movements.

    Each movement column is inflow minus outflow, so outflows are negative and ``opening_qty`` plus
    the movement columns equals ``closing_qty``.
    """
    movement_totals = (
        total_quantity(f"if(source_type = '{source_type}', net_qty, NULL)").alias(
            column
        )
        for source_type, column in STATEMENT_COLUMNS.items()
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy(*STORE_PRODUCT).orderBy("month")
    )
    return (
        movements(ledger, as_of)
        .groupBy(*STORE_PRODUCT, txn_month())
        .agg(*movement_totals)
        .withColumn("net_qty", expr(" + ".join(STATEMENT_COLUMNS.values())))
        .withColumn("closing_qty", quantity(F.sum("net_qty").over(cumulative_window)))
        .withColumn("opening_qty", quantity("closing_qty - net_qty"))
        .select(
            *STORE_PRODUCT,
            "month",
            "opening_qty",
            *STATEMENT_COLUMNS.values(),
            "closing_qty",
        )
    )


def stock_turnover(
    ledger: DataFrame, products: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute turnover (units sold / average daily closing stock) per store and category.

    Negative balances count as 0. Each balance change is weighted by the days remaining in the
    period, which avoids generating a row per stock key per day.
    """
    period_days = (end_date - start_date).days + 1
    sold_in_period = when(col("txn_date") >= start_date, col("sold_qty"))
    daily_totals = (
        movements(ledger, end_date)
        .groupBy(*STOCK_KEY, greatest("txn_date", lit(start_date)).alias("txn_date"))
        .agg(
            total_quantity("net_qty").alias("net_qty"),
            F.sum(sold_in_period).alias("sold_qty"),
        )
    )
    balance_change = expr(
        "greatest(running_balance, 0) - greatest(running_balance - net_qty, 0)"
    )
    unit_days = balance_change * days_inclusive("txn_date", lit(end_date))
    return (
        with_running_balance(daily_totals)
        .groupBy(*STORE_PRODUCT)
        .agg(F.sum("sold_qty").alias("sold_qty"), F.sum(unit_days).alias("unit_days"))
        .join(products, "barcode")
        .groupBy("store_code", "category")
        .agg(
            total_quantity("sold_qty").alias("sold_qty"),
            (F.sum("unit_days").cast("double") / period_days).alias("avg_stock_qty"),
        )
        .withColumn("turnover", ratio("sold_qty", "avg_stock_qty"))
    )
