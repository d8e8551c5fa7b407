"""Price history, rebuilt from source row versions as the price master has only current prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from stockledger.frames import union_all
from stockledger.functions.amounts import (
    VALUE,
    subtract_values,
    total_value,
    value_at_price,
)
from stockledger.functions.dates import txn_month
from stockledger.operators.balances import (
    daily_net,
    stock_key_window,
    with_running_balance,
)
from stockledger.operators.ledger import STOCK_KEY
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.partitions import spread
from stockledger.sources.extract import conform_to_schema
from stockledger.sources.feeds import PRICES
from stockledger.sources.folder import HISTORY_COLUMNS, FolderSource
from stockledger.sources.warehouse import Warehouse

HISTORY_TABLE = "price_history"

# Each day's prices are taken as of this cutoff hour, when the daily refresh reads the source.
CLOSING_HOUR = 23

_PRICE_STATE_COLUMNS = ("barcode", "cpu", "mrp")


def build_price_history(source: FolderSource) -> DataFrame:
    """Build an SCD Type 2 history of each lot's deduplicated prices.

    Periods run from ``valid_from`` through ``valid_to``, which is null for an open period. Days when
    a lot is absent from the price master are not covered. Rows with the same date range are
    deduplicated first, so the work per lot is bounded by the number of dates rather than rows.
    """
    max_exprs = [F.max(name).alias(name) for name in _PRICE_STATE_COLUMNS]
    versions = (
        conform_to_schema(source.with_history().rows(PRICES), PRICES, HISTORY_COLUMNS)
        .withColumns(
            {
                "since": _first_closing_date("entered_at"),
                "until": _first_closing_date("removed_at"),
            }
        )
        .filter("sal_barcode IS NOT NULL AND (until IS NULL OR until > since)")
        .groupBy("sal_barcode", "since", "until")
        .agg(*max_exprs)
    )
    boundaries = versions.selectExpr(
        "sal_barcode", "explode(array(since, until)) AS valid_from"
    ).dropna()
    boundaries_by_lot = boundaries.groupBy("sal_barcode").agg(
        collect_set("valid_from").alias("days")
    )
    active_dates_expr = (
        "explode(filter(days, day -> day >= since AND (until IS NULL OR day < until)))"
    )
    active_versions = skew_safe_join(
        versions, boundaries_by_lot, ["sal_barcode"]
    ).withColumn("valid_from", expr(active_dates_expr))
    lot_window = Window.partitionBy("sal_barcode").orderBy("valid_from")
    state = when(isnotnull("barcode"), struct(*_PRICE_STATE_COLUMNS))
    return (
        union_all([active_versions, boundaries])
        .groupBy("sal_barcode", "valid_from")
        .agg(*max_exprs)
        .withColumn("is_change", ~state.eqNullSafe(lag(state).over(lot_window)))
        .filter("is_change")
        .withColumn("valid_to", date_sub(lead("valid_from").over(lot_window), 1))
        .filter("barcode IS NOT NULL")
        .select("sal_barcode", "valid_from", "valid_to", *_PRICE_STATE_COLUMNS)
    )


def write_price_history(source: FolderSource, warehouse: Warehouse) -> DataFrame:
    """Overwrite the price history table with :func:`build_price_history` output and return it."""
    with warehouse.draft() as draft:
        draft.replace(HISTORY_TABLE, build_price_history(source))
        return draft.publish().read(HISTORY_TABLE)


def stock_revaluation(
    ledger: DataFrame, price_history: DataFrame, as_of: date
) -> DataFrame:
    """Value each store's stock at the costs effective at each month end since its first movement.

    The change from ``opening_value`` to ``closing_value`` is split into ``movement_value``, with
    each line costed as of its transaction date, and the residual ``revaluation``. Stock without a
    cost is excluded from the values and counted in ``unpriced_keys``. The last month closes on
    ``as_of``.
    """
    last_month = lit(as_of.replace(day=1))
    daily_totals = daily_net(spread(ledger, *STOCK_KEY, "txn_date"), as_of)
    movement_values = _with_cost(daily_totals, price_history).select(
        "store_code", txn_month(), value_at_price("net_qty", "cpu").alias("moved_value")
    )
    monthly_totals = (
        spread(daily_totals, *STOCK_KEY)
        .groupBy(*STOCK_KEY, txn_month().alias("txn_date"))
        .agg(F.sum("net_qty").alias("net_qty"))
    )
    end_month = coalesce(
        add_months(lead("txn_date").over(stock_key_window()), -1), last_month
    )
    month_end_balances = (
        with_running_balance(monthly_totals)
        .withColumn("held_through", end_month)
        .filter("running_balance <> 0")
        .withColumn("month", _explode_months("txn_date", "held_through"))
        .withColumn("txn_date", least(last_day("month"), lit(as_of)))
    )
    closing_values = _with_cost(month_end_balances, price_history).select(
        "store_code",
        "month",
        value_at_price("running_balance", "cpu").alias("held_value"),
        isnull("cpu").alias("is_unpriced"),
    )
    monthly_values = (
        union_all([movement_values, closing_values])
        .groupBy("store_code", col("month").alias("active_month"))
        .agg(
            total_value("moved_value").alias("movement_value"),
            total_value("held_value").alias("closing_value"),
            count_if("is_unpriced").alias("unpriced_keys"),
        )
    )
    return _with_opening_values(_with_idle_months(monthly_values, last_month))


def _first_closing_date(timestamp_column: str) -> Column:
    """Return the first date whose closing hour is at or after the timestamp."""
    offset = f"INTERVAL {24 - CLOSING_HOUR} HOURS - INTERVAL 1 MICROSECOND"
    return expr(f"date({timestamp_column} + {offset})")


def _explode_months(start: Column | str, end: Column | str) -> Column:
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))


def _with_cost(df: DataFrame, price_history: DataFrame) -> DataFrame:
    """Add the lot's ``cpu`` as of ``txn_date``. A lot has at most one price period per day."""
    period = struct("valid_from", "valid_to", "cpu")
    periods = price_history.groupBy("sal_barcode").agg(
        collect_list(period).alias("periods")
    )
    is_effective = (
        "p -> txn_date BETWEEN p.valid_from AND coalesce(p.valid_to, txn_date)"
    )
    joined = skew_safe_join(df, periods, ["sal_barcode"], "left")
    return joined.withColumn(
        "cpu", expr(f"get(filter(periods, {is_effective}), 0).cpu")
    )


def _with_idle_months(monthly_values: DataFrame, last_month: Column) -> DataFrame:
    """Zero-fill months with no movements or stock after each store's first active month."""
    next_active_month = lead("active_month").over(
        Window.partitionBy("store_code").orderBy("active_month")
    )
    metrics = ("movement_value", "closing_value", "unpriced_keys")
    return (
        monthly_values.withColumn(
            "through", coalesce(add_months(next_active_month, -1), last_month)
        )
        .withColumn("month", _explode_months("active_month", "through"))
        .withColumns(
            {name: expr(f"if(month = active_month, {name}, 0)") for name in metrics}
        )
    )


def _with_opening_values(monthly_values: DataFrame) -> DataFrame:
    previous_closing = lag("closing_value").over(
        Window.partitionBy("store_code").orderBy("month")
    )
    change = subtract_values("closing_value", "opening_value")
    return monthly_values.withColumn(
        "opening_value", zeroifnull(previous_closing).cast(VALUE)
    ).select(
        "store_code",
        "month",
        "opening_value",
        "movement_value",
        subtract_values(change, "movement_value").alias("revaluation"),
        "closing_value",
        "unpriced_keys",
    )
