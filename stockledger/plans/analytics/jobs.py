"""Analytics jobs for in-transit stock, availability, ageing, sales and costs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockledger.analytics import (
    ageing,
    availability,
    costs,
    estimates,
    orders,
    periods,
    prices,
    replenishment,
    sales,
    strays,
    tracing,
    transit,
)
from stockledger.functions.dates import month_ends
from stockledger.plans.defaults import HALF_YEAR_START, REPORT_DATE, TRADING_YEAR_START
from stockledger.plans.inputs import load_ledger, load_source_tables, open_warehouse
from stockledger.quality.constraints import unchecked_masters
from stockledger.refresh import snapshots
from stockledger.sources.feeds import PRICES, PRODUCTS, SALES, STORES
from stockledger.sources.folder import FolderSource
from stockledger.sources.scratch import materialize


def transit_ageing(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the age and cost value of the goods still in transit to each store."""
    return transit.transit_ageing(load_source_tables(spark, source_dir), as_of)


def receipt_exceptions(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List the transfer lines whose receipts do not match their dispatches."""
    return transit.receipt_exceptions(load_source_tables(spark, source_dir), as_of)


def stray_receipt_matching(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Match orphan receipts (wrong document number or store) to their likely dispatches."""
    return strays.match_orphan_receipts(load_source_tables(spark, source_dir), as_of)


def route_lead_times(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute transfer lead times for each route."""
    return transit.route_lead_times(load_source_tables(spark, source_dir), as_of)


def stock_out_gaps(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List stockout periods per store and product, with the sales preceding each period."""
    return availability.find_stockout_periods(load_ledger(spark, source_dir), as_of)


def negative_stock_spells(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List the periods of negative book stock."""
    return availability.negative_stock_spells(load_ledger(spark, source_dir), as_of)


def fifo_stock_ageing(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Break down on-hand stock by age on a FIFO basis."""
    return ageing.fifo_stock_ageing(load_ledger(spark, source_dir), as_of)


def dead_stock(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find products that a store has held for a long time without a sale."""
    lot_prices = load_source_tables(spark, source_dir)[PRICES]
    return ageing.dead_stock(load_ledger(spark, source_dir), lot_prices, as_of)


def month_end_snapshots(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    months: int = 12,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write closing stock snapshots for the latest month ends and return the snapshot table."""
    history = periods.read_ledger_history(FolderSource(spark, source_dir))
    warehouse = open_warehouse(spark, warehouse_dir)
    return periods.write_snapshots(warehouse, history, month_ends(as_of, months))


def rolled_forward_stock(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Roll stock forward to ``as_of`` from a month-end snapshot, writing the snapshot if missing.

    If refreshes maintain the warehouse's snapshots, only the published months after the snapshot
    are read. Otherwise a full source scan is needed to find backdated changes.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if snapshots.has_snapshots(release := warehouse.current()):
        return snapshots.stock_on(release, as_of)
    history = periods.read_ledger_history(FolderSource(spark, source_dir))
    (prev_month_end,) = month_ends(as_of.replace(day=1), 1)
    if prev_month_end.isoformat() not in periods.get_snapshot_watermarks(
        warehouse.current()
    ):
        periods.write_snapshots(warehouse, history, [prev_month_end])
    return periods.rolled_forward_stock(warehouse.current(), history, as_of)


def monthly_stock_statement(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build a monthly stock roll-forward, broken down by movement type."""
    return periods.monthly_stock_statement(load_ledger(spark, source_dir), as_of)


def stock_turnover(
    spark: SparkSession,
    source_dir: str,
    first_day: date = HALF_YEAR_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Compute stock turnover (sales relative to average stock) per store and category."""
    products = load_source_tables(spark, source_dir)[PRODUCTS]
    return periods.stock_turnover(
        load_ledger(spark, source_dir), products, first_day, last_day
    )


def days_of_cover(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate how many days each store's stock of a product will last."""
    return replenishment.days_of_cover(load_source_tables(spark, source_dir), as_of)


def rebalancing_plan(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Propose transfers from stores with surplus stock to stores with a projected shortfall."""
    tables = load_source_tables(spark, source_dir)
    stock_cover = replenishment.days_of_cover(tables, as_of)
    return replenishment.build_rebalancing_plan(stock_cover, tables[STORES])


def replenishment_orders(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each store's replenishment orders from demand, lead time and safety stock."""
    return orders.compute_replenishment_orders(
        load_source_tables(spark, source_dir), as_of
    )


def basket_rules(
    spark: SparkSession, source_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Mine association rules for products bought together, with the strength of each rule."""
    return sales.mine_association_rules(
        load_source_tables(spark, source_dir)[SALES], min_baskets
    )


def sell_through(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each purchased lot's sell-through and when it reached 50%."""
    return sales.sell_through(load_source_tables(spark, source_dir), as_of)


def abc_classes(
    spark: SparkSession,
    source_dir: str,
    first_day: date = TRADING_YEAR_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Rank products by revenue and assign ABC classes for stock control."""
    return sales.abc_classes(
        load_source_tables(spark, source_dir)[SALES], first_day, last_day
    )


def shrinkage(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate shrinkage from damage and stock count variances per store and month."""
    return costs.compute_shrinkage(load_source_tables(spark, source_dir), as_of)


def margin_at_last_cost(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute gross margin per store and month at the last purchase price as of each sale date."""
    return costs.margin_at_last_cost(load_source_tables(spark, source_dir), as_of)


def moving_average_cost(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each product's moving average unit cost over its purchase history."""
    return costs.moving_average_cost(load_source_tables(spark, source_dir), as_of)


def price_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each lot's price history with validity periods, since refreshes overwrite prices."""
    source = FolderSource(spark, source_dir)
    return prices.write_price_history(source, open_warehouse(spark, warehouse_dir))


def stock_revaluation(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Split each store's monthly change in stock value into movements and revaluation."""
    history = materialize(
        prices.build_price_history(FolderSource(spark, source_dir)), "price-history"
    )
    return prices.stock_revaluation(load_ledger(spark, source_dir), history, as_of)


def lot_trace(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Trace every lot from the stores that bought it through all its transfers."""
    return tracing.trace_lots(load_source_tables(spark, source_dir), as_of)


def product_code_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group barcodes that identify the same product."""
    raw_prices = unchecked_masters(FolderSource(spark, source_dir))[PRICES]
    return tracing.group_product_codes(
        load_source_tables(spark, source_dir)[PRODUCTS], raw_prices
    )


def approx_sales_breadth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counts of invoices and products sold, by store, by month and in total."""
    return estimates.estimate_sales_distinct_counts(
        load_source_tables(spark, source_dir)[SALES]
    )


def approx_stock_age_quantiles(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate quantiles of days in stock for each category."""
    products = load_source_tables(spark, source_dir)[PRODUCTS]
    return estimates.estimate_stock_age_quantiles(
        load_ledger(spark, source_dir), products, as_of
    )


def approx_assortment_overlap(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the in-stock assortment overlap for each pair of stores."""
    stores = load_source_tables(spark, source_dir)[STORES]
    return estimates.estimate_assortment_overlap(
        load_ledger(spark, source_dir), stores, as_of
    )
