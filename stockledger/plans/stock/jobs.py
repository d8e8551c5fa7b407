"""Ledger, balance, transfer and time-in-stock jobs. None of these reads the master tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockledger.functions.predicates import Codes
from stockledger.operators import balances, cycles, ledger, positions, transfers
from stockledger.plans.defaults import REPORT_DATE
from stockledger.plans.inputs import load_ledger, load_source_tables
from stockledger.sources.feeds import SALES


def stock_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the seven document line types into one ledger of inbound and outbound movements."""
    return load_ledger(spark, source_dir)


def stock_qty(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Return the on-hand quantity per store and lot."""
    return balances.stock_qty(load_ledger(spark, source_dir), as_of, stores)


def opening_onhand(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Return the opening and closing balances per store and lot on ``as_of``."""
    return balances.opening_onhand(load_ledger(spark, source_dir), as_of, stores)


def lifetime_sales(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Return the units sold per store and lot, net of returns."""
    sales = ledger.stock_ledger(load_source_tables(spark, source_dir), [SALES])
    return balances.lifetime_sales(sales, as_of, stores)


def store_history(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """List the products with movement history at each store."""
    return balances.store_history(load_ledger(spark, source_dir), as_of, stores)


def daily_net(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Return the net stock movement per store, lot and day."""
    return balances.daily_net(load_ledger(spark, source_dir), as_of, stores)


def running_balance(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Return the closing balance per movement date, with the previous and next movement dates."""
    return balances.running_balance(load_ledger(spark, source_dir), as_of, stores)


def transfer_reconciliation(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Reconcile dispatches with receipts and return the in-transit quantities per document."""
    reconciled = transfers.reconciled_transfers(
        load_source_tables(spark, source_dir), as_of, stores
    )
    return reconciled.drop("first_dispatch_date")


def pending_stock(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Return the in-transit quantity per destination store and lot."""
    return transfers.pending_stock(load_source_tables(spark, source_dir), as_of, stores)


def stock_position(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
    hub: str = positions.HUB_STORE,
) -> DataFrame:
    """Combine balances with in-transit stock and flag rows that pass the store history filter."""
    return positions.stock_position(
        load_source_tables(spark, source_dir), as_of, stores, hub
    )


def stock_cycles(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """List the in-stock periods for each store and lot."""
    return cycles.stock_cycles(load_ledger(spark, source_dir), as_of, stores)


def lot_stock_period(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Return the first and last in-stock dates and total days in stock per store and lot."""
    return cycles.lot_stock_period(stock_cycles(spark, source_dir, as_of, stores))


def stock_islands(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """List the contiguous in-stock periods per store and product, merged across lots."""
    return cycles.stock_islands(stock_cycles(spark, source_dir, as_of, stores))


def product_stock_age(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Count the days with at least one lot in stock, per store and product."""
    return cycles.product_stock_age(load_ledger(spark, source_dir), as_of, stores)
