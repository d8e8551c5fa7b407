"""Source validation and warehouse audit jobs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators.positions import HUB_STORE
from stockledger.plans.defaults import MAY_CLOSE, MONTHLY_RUNS, REPORT_DATE
from stockledger.plans.inputs import load_source_tables, open_warehouse
from stockledger.plans.loading.jobs import run_schedule
from stockledger.quality import ambiguity, constraints, coverage, lateness
from stockledger.refresh.layout import published_tables
from stockledger.sources.feeds import PRICES
from stockledger.sources.folder import FolderSource


def source_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate store codes and product barcodes that would fail a refresh."""
    return constraints.source_duplicate_keys(FolderSource(spark, source_dir))


def master_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the source's store, product and lot keys are unique, in that order."""
    masters = constraints.unchecked_masters(FolderSource(spark, source_dir))
    return constraints.master_integrity(masters)


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that violate each not-null and primary key constraint."""
    return constraints.constraint_violations(FolderSource(spark, source_dir))


def orphan_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List codes referenced by stock movements but missing from the master tables."""
    return coverage.orphan_codes(load_source_tables(spark, source_dir))


def unreported_stock(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    hub: str = HUB_STORE,
) -> DataFrame:
    """List the stock excluded from the reports, with the exclusion reason."""
    return coverage.unreported_stock(load_source_tables(spark, source_dir), as_of, hub)


def status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line count and total quantity per status, and whether the status moves stock."""
    return ambiguity.status_summary(load_source_tables(spark, source_dir))


def price_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List lots with conflicting price list rows, along with the prices that reports use."""
    masters = constraints.unchecked_masters(FolderSource(spark, source_dir))
    return ambiguity.price_conflicts(masters[PRICES])


def overlap_sizing(
    spark: SparkSession,
    source_dir: str,
    overlaps: Sequence[int] = lateness.CANDIDATE_OVERLAPS,
) -> DataFrame:
    """Count the source changes that each candidate overlap window would miss."""
    return lateness.overlap_sizing(FolderSource(spark, source_dir), overlaps)


def stock_restatement(
    spark: SparkSession, source_dir: str, reported_at: datetime = MAY_CLOSE
) -> DataFrame:
    """Compare a day's closing stock as known at ``reported_at`` with its restated balance."""
    source = FolderSource(spark, source_dir)
    return lateness.stock_restatement(source, reported_at.date(), reported_at)


def late_changes_missed(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime] = MONTHLY_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refresh, then list the backdated changes that fell outside the overlap window."""
    warehouse = open_warehouse(spark, warehouse_dir)
    last_run = run_schedule(source_dir, warehouse, run_times)[-1]
    source = FolderSource(spark, source_dir).at(last_run.run_at)
    return lateness.missed_changes(source, published_tables(warehouse.current()))
