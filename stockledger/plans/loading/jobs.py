"""Warehouse load and refresh jobs.

Each run reads the source as of its run time. Jobs given a ``warehouse_dir`` operate on that
warehouse; otherwise they start from an empty warehouse in scratch space.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockledger.frames import union_all
from stockledger.operators import reports
from stockledger.operators.documents import document_lines
from stockledger.plans.defaults import (
    APRIL_CLOSE,
    MAY_CLOSE,
    MONTHLY_RUNS,
    QUARTER_WITH_BACKFILL,
    TEN_DAILY_RUNS,
)
from stockledger.plans.inputs import load_source_tables, open_warehouse
from stockledger.quality.constraints import DataQualityError
from stockledger.refresh import loads, snapshots, totals
from stockledger.refresh.bookmarks import (
    DEFAULT_OVERLAP_DAYS,
    MAX_OVERLAP_DAYS,
    next_cutoffs,
)
from stockledger.refresh.job import RefreshOutcome, refresh, stage_refresh
from stockledger.refresh.layout import published_tables
from stockledger.sources.extract import Tables, extract_fact
from stockledger.sources.feeds import PRICES, PRODUCTS, STORES
from stockledger.sources.folder import FolderSource
from stockledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_schedule(
    source_dir: str,
    warehouse: Warehouse,
    run_times: Sequence[datetime],
    overlap_days: int = DEFAULT_OVERLAP_DAYS,
) -> list[RefreshOutcome]:
    """Run one refresh per run time, chronologically. A failed run does not stop later runs."""
    source = FolderSource(warehouse.spark, source_dir)
    return [
        refresh(source.at(run_at), warehouse, run_at, overlap_days)
        for run_at in sorted(run_times)
    ]


def refresh_first_load(
    spark: SparkSession,
    source_dir: str,
    run_at: datetime = MAY_CLOSE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the initial load of all ten feeds and report staged and published totals."""
    (outcome,) = run_schedule(
        source_dir, open_warehouse(spark, warehouse_dir), [run_at]
    )
    return totals.run_report(outcome).select(
        "table_name",
        "succeeded",
        "cutoff",
        "rows_staged",
        "rows_published",
        "qty_total",
    )


def refresh_incremental(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime] = MONTHLY_RUNS,
    overlap_days: int = DEFAULT_OVERLAP_DAYS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run an incremental refresh at each run time, then return all published fact lines."""
    warehouse = open_warehouse(spark, warehouse_dir)
    run_schedule(source_dir, warehouse, run_times, overlap_days)
    return document_lines(published_tables(warehouse.current()))


def refresh_snapshot_upkeep(
    spark: SparkSession,
    source_dir: str,
    runs: Sequence[tuple[datetime, int]] = QUARTER_WITH_BACKFILL,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refresh with month-end snapshots enabled and return the log of balance changes per run."""
    source = FolderSource(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    for run_no, (run_at, overlap_days) in enumerate(runs, start=1):
        refresh(
            source.at(run_at),
            warehouse,
            run_at,
            overlap_days,
            snapshots=True,
            run_no=run_no,
        )
    return snapshots.snapshot_changes(warehouse.current())


def refresh_all_or_nothing(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime] = TEN_DAILY_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run scheduled refreshes and report each run's outcome and the resulting table states."""
    outcomes = run_schedule(source_dir, open_warehouse(spark, warehouse_dir), run_times)
    return union_all(totals.run_report(outcome) for outcome in outcomes).select(
        "run_date",
        "table_name",
        "succeeded",
        "cutoff",
        "rows_published",
        "qty_total",
        "last_synced_date",
    )


def refresh_restart(
    spark: SparkSession,
    source_dir: str,
    earlier_run: datetime = APRIL_CLOSE,
    stopped_run: datetime = MAY_CLOSE,
) -> DataFrame:
    """Simulate a crash between staging and publishing, and report published totals per phase.

    The interrupted run leaves orphaned files. The restart relies only on the warehouse directory.
    """
    warehouse = open_warehouse(spark)
    releases_by_phase = {
        "before": run_schedule(source_dir, warehouse, [earlier_run])[0].release
    }

    abandoned_draft = warehouse.draft()
    source = FolderSource(spark, source_dir).at(stopped_run)
    try:
        stage_refresh(
            abandoned_draft, source, next_cutoffs(abandoned_draft.base), stopped_run
        )
    except DataQualityError as error:
        log.warning("The stopped run would not have been published anyway: %s", error)
    releases_by_phase["stopped"] = warehouse.current()

    for phase in ("restarted", "repeated"):
        reopened_warehouse = Warehouse(spark, warehouse.files.folder)
        run_schedule(source_dir, reopened_warehouse, [stopped_run])
        releases_by_phase[phase] = reopened_warehouse.current()
    output_columns = ("table_name", "rows_published", "qty_total", "last_synced_date")
    return union_all(
        totals.table_totals(release).select(lit(phase).alias("phase"), *output_columns)
        for phase, release in releases_by_phase.items()
    )


def refresh_backfill(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime] = MONTHLY_RUNS,
    overlap_days: int = MAX_OVERLAP_DAYS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run scheduled refreshes, rerun the last with a wide overlap, and compare monthly totals."""
    warehouse = open_warehouse(spark, warehouse_dir)
    last_run = run_schedule(source_dir, warehouse, run_times)[-1]
    run_schedule(source_dir, warehouse, [last_run.run_at], overlap_days)
    return totals.monthly_comparison(last_run.release, warehouse.current())


def refresh_then_report(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime] = MONTHLY_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refresh, then build the store report from the published tables as of the last run date."""
    warehouse = open_warehouse(spark, warehouse_dir)
    as_of = run_schedule(source_dir, warehouse, run_times)[-1].run_at.date()
    return reports.store_report(
        published_tables(warehouse.current(), through=as_of), as_of
    )


def load_fact_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all valid lines of the seven fact feeds into typed tables and return them."""
    warehouse = open_warehouse(spark, warehouse_dir)
    loads.load_facts(FolderSource(spark, source_dir), warehouse)
    return document_lines(published_tables(warehouse.current()))


def incremental_extract(
    spark: SparkSession, source_dir: str, cutoff: date = MAY_CLOSE.date()
) -> DataFrame:
    """Preview the lines that a refresh from ``cutoff`` would stage, including invalid lines."""
    source = FolderSource(spark, source_dir)
    return document_lines(Tables(lambda fact: extract_fact(source, fact, cutoff)))


def store_master(
    spark: SparkSession,
    source_dir: str,
    earlier_run: datetime = MAY_CLOSE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the store master as of ``earlier_run``, then overwrite it with the current version."""
    source = FolderSource(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    loads.replace_master(source.at(earlier_run), warehouse, STORES)
    return loads.replace_master(source, warehouse, STORES)


def product_master(
    spark: SparkSession,
    source_dir: str,
    earlier_run: datetime = MAY_CLOSE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite an earlier product master with the current one and flag new or changed rows."""
    source = FolderSource(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    previous_products = loads.replace_master(
        source.at(earlier_run), warehouse, PRODUCTS
    )
    current_products = loads.replace_master(source, warehouse, PRODUCTS)
    return loads.with_change_kind(current_products, previous_products, PRODUCTS)


def price_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the price list to one cost and one retail price per lot."""
    return load_source_tables(spark, source_dir)[PRICES]
