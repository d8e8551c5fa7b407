"""Incrementally maintained month-end stock snapshots, with a per-run change log.

A refresh only replaces lines on or after its cutoff, so the last snapshot before the cutoff stays
valid. Later snapshots are recomputed from it and the subsequent months. No earlier line or snapshot
is read, so the cost of a run scales with its overlap window rather than the full history.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    last_day,
    lead,
    lit,
)

from stockledger.functions.amounts import QUANTITY, quantity, total_quantity
from stockledger.functions.dates import month_ends
from stockledger.operators.balances import (
    stock_key_window,
    net_by_day,
    with_running_balance,
)
from stockledger.operators.ledger import STOCK_KEY, movements, stock_ledger
from stockledger.operators.partitions import co_partition
from stockledger.refresh.layout import published_tables
from stockledger.sources.feeds import FIRST_BUSINESS_DAY
from stockledger.sources.warehouse import (
    Draft,
    PartitionFilter,
    Release,
    rebalance_by_partition,
)

MONTH_END_STOCK = "month_end_stock"
SNAPSHOT_CHANGES = "snapshot_changes"

_KEY = ("snapshot_date", *STOCK_KEY)
_KEY_SCHEMA = (
    "snapshot_date date, store_code string, barcode string, sal_barcode string"
)
_SNAPSHOT_SCHEMA = f"{_KEY_SCHEMA}, stock_qty {QUANTITY}"
_CHANGES_SCHEMA = (
    f"run_no bigint, {_KEY_SCHEMA}, qty_before {QUANTITY}, qty_after {QUANTITY}"
)

# Sorted balances take far fewer bytes per row on disk than fact lines.
_SNAPSHOT_EXPANSION = 2


def has_snapshots(release: Release) -> bool:
    """Return whether the snapshot table exists. Once it does, every refresh maintains it."""
    return MONTH_END_STOCK in release.schemas


def month_end_stock(
    release: Release, date_filter: PartitionFilter = lambda day: True
) -> DataFrame:
    """Read non-zero balances per stock key and closed month end, optionally filtered by ISO date."""
    return release.read(MONTH_END_STOCK, _SNAPSHOT_SCHEMA, date_filter)


def snapshot_changes(release: Release) -> DataFrame:
    """Read the log of balance inserts, updates and deletes. A key's deltas sum to its balance."""
    return release.read(SNAPSHOT_CHANGES, _CHANGES_SCHEMA)


def stage_snapshots(
    draft: Draft, cutoff: date, run_date: date, run_no: int | None = None
) -> None:
    """Recompute and stage the snapshots affected by the draft's changes on or after ``cutoff``."""
    changed_from = cutoff if has_snapshots(draft.base) else FIRST_BUSINESS_DAY
    [base_month_end], [last_month_end] = month_ends(
        changed_from - timedelta(1), 1
    ), month_ends(run_date, 1)
    if last_month_end <= base_month_end and has_snapshots(draft.base):
        return

    def needs_recompute(day: str) -> bool:
        return day > base_month_end.isoformat()

    balances_df = _closing_balances(
        _movements_after(draft.preview(), base_month_end, last_month_end),
        last_month_end,
    )
    recomputed_df = balances_df.filter(col("snapshot_date") > base_month_end)
    partitioned_df = rebalance_by_partition(
        recomputed_df, col("snapshot_date").cast("string"), STOCK_KEY
    )
    draft.replace_parts(MONTH_END_STOCK, partitioned_df, needs_recompute)
    _log_changes(draft, needs_recompute, run_no)


def stock_on(release: Release, as_of: date) -> DataFrame:
    """Compute non-zero published balances on ``as_of`` from a snapshot plus later movements."""
    snapshot_dates = (date.fromisoformat(day) for day in release.parts(MONTH_END_STOCK))
    base_month_end = max(
        (day for day in snapshot_dates if day <= as_of),
        default=FIRST_BUSINESS_DAY - timedelta(1),
    )
    grouped = _movements_after(release, base_month_end, as_of).groupBy(*STOCK_KEY)
    return grouped.agg(total_quantity("net_qty").alias("stock_qty")).filter(
        "stock_qty <> 0"
    )


def _movements_after(release: Release, month_end: date, end_date: date) -> DataFrame:
    """Return the movements after a snapshot, plus one opening balance row per snapshot key."""
    opening_df = month_end_stock(release, lambda day: day == month_end.isoformat())
    tables = published_tables(release, end_date, since=month_end + timedelta(1))
    movements_df = movements(stock_ledger(tables), end_date).select(
        "txn_date", *STOCK_KEY, "net_qty"
    )
    return movements_df.union(opening_df)


def _closing_balances(movements_df: DataFrame, last_month_end: date) -> DataFrame:
    """Compute non-zero month-end balances per key, forward-filling months with no movements."""
    monthly_df = with_running_balance(
        net_by_day(movements_df.withColumn("txn_date", last_day("txn_date")))
    )
    next_active_month = lead("txn_date").over(stock_key_window())
    fill_until = coalesce(add_months(next_active_month, -1), lit(last_month_end))
    fill_months_sql = "sequence(trunc(txn_date, 'month'), until, INTERVAL 1 MONTH)"
    return (
        monthly_df.withColumn("until", fill_until)
        .filter("running_balance <> 0")
        .withColumn("month", explode(expr(fill_months_sql)))
        .selectExpr(
            "last_day(month) AS snapshot_date",
            *STOCK_KEY,
            "running_balance AS stock_qty",
        )
    )


def _log_changes(
    draft: Draft, is_rewritten: PartitionFilter, run_no: int | None
) -> None:
    """Append the draft's snapshot changes to the log. New month ends are copied without a diff."""
    staged_release = draft.preview()
    existing_dates = set(draft.base.parts(MONTH_END_STOCK))
    effective_run_no = staged_release.number if run_no is None else run_no
    before_df = month_end_stock(draft.base, is_rewritten)
    after_df = month_end_stock(
        staged_release, lambda day: is_rewritten(day) and day in existing_dates
    )
    added_df = month_end_stock(
        staged_release, lambda day: day not in existing_dates
    ).select(
        *_KEY, quantity("0").alias("qty_before"), col("stock_qty").alias("qty_after")
    )
    corrected_df = (
        _diff_snapshots(before_df, after_df)
        .hint("rebalance")
        .sortWithinPartitions(*_KEY)
    )
    changes_df = corrected_df.unionByName(added_df).selectExpr(
        f"{effective_run_no}L AS run_no", "*"
    )
    draft.append(SNAPSHOT_CHANGES, changes_df)


def _diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the balances that differ. Assumes unique keys, no nulls and no zero balances."""
    join_inputs = [before_df.toDF(*_KEY, "was"), after_df.toDF(*_KEY, "now")]
    old_df, new_df = co_partition(join_inputs, *_KEY, expansion=_SNAPSHOT_EXPANSION)
    return (
        new_df.join(old_df.hint("shuffle_hash"), list(_KEY), "full")
        .filter("was IS DISTINCT FROM now")
        .select(
            *_KEY,
            quantity("zeroifnull(was)").alias("qty_before"),
            quantity("zeroifnull(now)").alias("qty_after"),
        )
    )
