"""Stock report jobs, for a single user or for all users in bulk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockledger.access import bulk_reports
from stockledger.access.entitlements import scope_for_user
from stockledger.functions.amounts import QUANTITY
from stockledger.functions.predicates import Codes
from stockledger.operators import reports, timeline
from stockledger.operators.positions import HUB_STORE
from stockledger.operators.reports import WHOLE_CHAIN, Scope
from stockledger.operators.views import register_views
from stockledger.plans import defaults
from stockledger.plans.defaults import REPORT_DATE
from stockledger.plans.inputs import load_source_tables
from stockledger.sources.feeds import PRODUCTS
from stockledger.sources.folder import FolderSource

WATCH_LIST = Scope(
    defaults.WATCHED_STORES,
    defaults.WATCHED_CATEGORIES,
    defaults.WATCHED_SUB_CATEGORIES,
)


def store_report(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    scope: Scope = WHOLE_CHAIN,
    user_id: str | None = None,
) -> DataFrame:
    """Report each store's stock, goods in transit and lifetime sales, with their values."""
    scope = _resolve_user_scope(spark, source_dir, user_id, scope)
    return reports.store_report(load_source_tables(spark, source_dir), as_of, scope)


def product_report(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    scope: Scope = WHOLE_CHAIN,
    user_id: str | None = None,
) -> DataFrame:
    """Report quantities, values and days in stock for each store and product."""
    scope = _resolve_user_scope(spark, source_dir, user_id, scope)
    return reports.product_report(load_source_tables(spark, source_dir), as_of, scope)


def lot_report(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    scope: Scope = WHOLE_CHAIN,
    user_id: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Report prices, quantities, values and days in stock for each store and lot."""
    scope = _resolve_user_scope(spark, source_dir, user_id, scope)
    return reports.lot_report(
        load_source_tables(spark, source_dir), as_of, scope, search
    )


def store_report_filtered(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    scope: Scope = WATCH_LIST,
) -> DataFrame:
    """Return the store report for the watch list's stores, categories and sub-categories."""
    return store_report(spark, source_dir, as_of, scope)


def lot_report_search(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    search: str | None = defaults.WATCHED_CODE,
) -> DataFrame:
    """Filter the lot report by a partial match on product, lot or shelf code."""
    return lot_report(spark, source_dir, as_of, search=search)


def user_product_report(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    user_id: str = defaults.AREA_MANAGER,
) -> DataFrame:
    """Return the product report for the stores and categories that a user can access."""
    return product_report(spark, source_dir, as_of, user_id=user_id)


def user_store_reports(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    hub: str = HUB_STORE,
) -> DataFrame:
    """Build a store report for each user, scoped to their entitlements."""
    users = FolderSource(spark, source_dir).users()
    return bulk_reports.user_store_reports(
        load_source_tables(spark, source_dir), users, as_of, hub
    )


def requested_store_reports(
    spark: SparkSession, source_dir: str, hub: str = HUB_STORE
) -> DataFrame:
    """Build a store report for each logged request, using its date, filters and user."""
    source = FolderSource(spark, source_dir)
    tables = load_source_tables(spark, source_dir)
    return bulk_reports.build_requested_store_reports(
        tables, source.requests(), source.users(), hub
    )


def stock_valuation(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    stores: Codes = None,
) -> DataFrame:
    """Value every stock key for accounting, including keys excluded from the reports."""
    return reports.stock_valuation(load_source_tables(spark, source_dir), as_of, stores)


def category_rollup(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORT_DATE,
    scope: Scope = WHOLE_CHAIN,
) -> DataFrame:
    """Roll up reported stock to sub-category, category and grand totals."""
    return reports.category_rollup(load_source_tables(spark, source_dir), as_of, scope)


def daily_store_valuation(
    spark: SparkSession,
    source_dir: str,
    first_day: date = defaults.HALF_YEAR_START,
    last_day: date = REPORT_DATE,
    hub: str = HUB_STORE,
) -> DataFrame:
    """Return reported stock, goods in transit and stock value per store and day."""
    return timeline.daily_store_valuation(
        load_source_tables(spark, source_dir), first_day, last_day, hub
    )


def report_sql_views(
    spark: SparkSession,
    source_dir: str,
    as_of: date = defaults.LAST_YEAR_END,
    scope: Scope = WHOLE_CHAIN,
) -> DataFrame:
    """Register the ledger, stock quantities and reports as SQL views and return control totals."""
    control_total_specs = {
        "stock_ledger": ("in_qty - out_qty", "txn_date <= :as_of"),
        "stock_qty": ("stock_qty", "true"),
        "pending_stock": ("pending_stock", "true"),
        "lot_report": ("on_hand_stock_qty", "true"),
        "product_report": ("on_hand_stock_qty", "true"),
        "store_report": ("on_hand_stock_qty", "true"),
    }
    register_views(
        load_source_tables(spark, source_dir), as_of, scope, names=control_total_specs
    )
    query = " UNION ALL ".join(
        f"SELECT '{view}' AS relation_name, count(*) AS row_count, "
        f"CAST(zeroifnull(sum({qty_expr})) AS {QUANTITY}) AS qty_total FROM {view} WHERE {predicate}"
        for view, (qty_expr, predicate) in control_total_specs.items()
    )
    return spark.sql(query, args={"as_of": as_of})


def _resolve_user_scope(
    spark: SparkSession, source_dir: str, user_id: str | None, scope: Scope
) -> Scope:
    if user_id is None:
        return scope
    users = FolderSource(spark, source_dir).users()
    return scope_for_user(
        users, load_source_tables(spark, source_dir)[PRODUCTS], user_id, scope
    )
