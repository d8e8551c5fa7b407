"""Stock reports by store, product, lot and category.

Reports include stock keys whose store and product exist in the master tables and that pass the
history filter. Each report scans the ledger once, including for days in stock, and joins master
data only after aggregation. Every measure belongs to a single product, so product filters are
pushed down ahead of the first shuffle.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from stockledger.functions.predicates import Codes, contains_search, is_listed
from stockledger.operators.ledger import (
    STOCK_KEY,
    STORE_PRODUCT,
    lines_as_of,
    stock_ledger,
)
from stockledger.operators.matching import skew_safe_join, with_match_flag
from stockledger.operators.positions import (
    HUB_STORE,
    lots_with_stock_age,
    products_with_stock_age,
    has_moved,
    lot_quantities,
    passes_history_filter,
)
from stockledger.operators.transfers import pending_stock
from stockledger.operators.valuation import MEASURES, measure_totals, with_values
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PRICES, PRODUCTS, STORES, Feed
from stockledger.sources.scratch import materialize

PRODUCT_DETAILS = ("user_barcode", "category", "sub_category", "item_name")
SEARCH_COLUMNS = ("barcode", "sal_barcode", "user_barcode")


@dataclass(frozen=True)
class Scope:
    """Report filters. For each list, None disables the filter and an empty list matches nothing.

    The first three lists come from the user's request, and the ``allowed`` lists from the user's
    grants. They differ in one way: requested stores filter transfers before matching, and allowed
    stores afterwards, so a receipt at a store the user cannot access still reduces pending stock.
    """

    stores: Codes = None
    categories: Codes = None
    sub_categories: Codes = None
    allowed_stores: Codes = None
    allowed_categories: Codes = None
    hub: str = HUB_STORE


WHOLE_CHAIN = Scope()


def store_report(tables: Tables, as_of: date, scope: Scope = WHOLE_CHAIN) -> DataFrame:
    """Return the 13 measures per store name, sorted. Stores that share a name are summed together."""
    products = reported_products(tables, as_of, scope)
    return products.groupBy("store_name").agg(*measure_totals()).orderBy("store_name")


def product_report(
    tables: Tables, as_of: date, scope: Scope = WHOLE_CHAIN
) -> DataFrame:
    """Return the 13 measures and days in stock per store name and product, sorted.

    Stores that share a name are summed together. The total is repeated for every allowed store
    with that name, requested or not, and each row has that store's own stock age.
    """
    df = products_with_stock_age(*_stock_in_scope(tables, as_of, scope), as_of)
    df = df.filter(passes_history_filter("has_history", scope.hub))
    # Stock age rows have no lot and nothing to price. A null join key would skew them into one task.
    df = df.withColumn("sal_barcode", coalesce("sal_barcode", "barcode"))
    stores = _allowed_stores(tables, scope)
    age_entry = "if(stock_age_days IS NULL, NULL, struct(store_code, stock_age_days))"
    ages_by_store = expr(f"map_from_entries(collect_list({age_entry})) AS ages")
    return (
        skew_safe_join(with_values(df, tables[PRICES]), stores, ["store_code"])
        .groupBy("store_name", "barcode")
        .agg(*measure_totals(), ages_by_store)
        .join(stores, "store_name")
        .join(_products_in_scope(tables, scope), "barcode")
        .selectExpr(
            f"DATE '{as_of}' AS report_date",
            "store_name",
            "barcode",
            *PRODUCT_DETAILS,
            *MEASURES,
            "try_element_at(ages, store_code) AS stock_age_days",
        )
        .orderBy("store_name", "barcode")
    )


def lot_report(
    tables: Tables, as_of: date, scope: Scope = WHOLE_CHAIN, search: str | None = None
) -> DataFrame:
    """Return prices, the 13 measures and days in stock per stock key, sorted.

    ``search`` is a substring filter on the product, lot or shelf code. All lots of a matching
    product are computed first, because a non-matching lot may determine its ``has_history`` flag.
    """
    lots = lots_with_stock_age(*_stock_in_scope(tables, as_of, scope, search), as_of)
    visible_lots = lots.filter(passes_history_filter("has_history", scope.hub))
    return (
        _with_masters(with_values(visible_lots, tables[PRICES]), tables, scope)
        .filter(contains_search(SEARCH_COLUMNS, search))
        .selectExpr(
            f"DATE '{as_of}' AS report_date",
            "store_name",
            "barcode",
            "sal_barcode",
            *PRODUCT_DETAILS,
            "cpu",
            "mrp",
            *MEASURES,
            "stock_age_days",
        )
        .orderBy("store_name", "barcode", "sal_barcode")
    )


def category_rollup(
    tables: Tables, as_of: date, scope: Scope = WHOLE_CHAIN
) -> DataFrame:
    """Roll up product counts and the 13 measures by sub-category, category and grand total.

    ``level_name`` distinguishes subtotal rows from groups with a null category or sub-category.
    """
    level = "CASE grouping_id() WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' ELSE 'total' END"
    return (
        reported_products(tables, as_of, scope)
        .groupBy("barcode", "category", "sub_category")
        .agg(*measure_totals())
        .rollup("category", "sub_category")
        .agg(
            expr(f"{level} AS level_name"),
            expr("count(*) product_count"),
            *measure_totals(),
        )
        .select("level_name", "category", "sub_category", "product_count", *MEASURES)
    )


def stock_valuation(tables: Tables, as_of: date, stores: Codes = None) -> DataFrame:
    """Return prices and the 13 measures per stock key, without master data or history filters."""
    lots = lot_quantities(*_stock_in_scope(tables, as_of, Scope(stores)), as_of)
    return with_values(lots, tables[PRICES]).select(*STOCK_KEY, "cpu", "mrp", *MEASURES)


def reported_products(
    tables: Tables, as_of: date, scope: Scope = WHOLE_CHAIN
) -> DataFrame:
    """Return the 13 measures and master data columns for each reported store code and product."""
    lots = lot_quantities(*_stock_in_scope(tables, as_of, scope), as_of)
    products = (
        with_values(lots, tables[PRICES])
        .groupBy(*STORE_PRODUCT)
        .agg(*measure_totals(), has_moved())
        .filter(passes_history_filter("moved", scope.hub))
    )
    return _with_masters(products, tables, scope)


def _with_masters(df: DataFrame, tables: Tables, scope: Scope) -> DataFrame:
    """Join store names and product details, dropping rows with unknown or out-of-scope codes."""
    with_store_names = skew_safe_join(
        df, _allowed_stores(tables, scope), ["store_code"]
    )
    return skew_safe_join(
        with_store_names, _products_in_scope(tables, scope), ["barcode"]
    )


def _stock_in_scope(
    tables: Tables, as_of: date, scope: Scope, search: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger and pending stock, filtered to the stores and products in scope."""
    barcodes = _barcodes_in_scope(tables, as_of, scope, search)

    def filter_feed(feed: Feed) -> DataFrame:
        return (
            tables[feed]
            if barcodes is None
            else tables[feed].join(barcodes, "barcode", "left_semi")
        )

    facts = Tables(filter_feed)
    is_allowed_store = is_listed("store_code", scope.allowed_stores)
    ledger = stock_ledger(facts).filter(
        is_listed("store_code", scope.stores) & is_allowed_store
    )
    return ledger, pending_stock(facts, as_of, scope.stores).filter(is_allowed_store)


def _barcodes_in_scope(
    tables: Tables, as_of: date, scope: Scope, search: str | None
) -> DataFrame | None:
    """Return the barcodes that match the scope and search, or None if no product filter applies.

    The result is materialized so that Spark has accurate size statistics when deciding whether to
    broadcast it. Lot codes are searched in the ledger, since the price list may not contain them.
    """
    category_filters = (
        scope.categories,
        scope.allowed_categories,
        scope.sub_categories,
    )
    if not search and all(codes is None for codes in category_filters):
        return None
    products = _products_in_scope(tables, scope)
    if search:
        lines = lines_as_of(stock_ledger(tables), as_of, scope.stores)
        lot_matches = (
            lines.filter(contains_search(["sal_barcode"], search))
            .select("barcode")
            .distinct()
        )
        products = with_match_flag(
            products, "barcode", lot_matches, "lot_matches"
        ).filter(
            col("lot_matches") | contains_search(["barcode", "user_barcode"], search)
        )
    return materialize(products.select("barcode"), "wanted-products")


def _allowed_stores(tables: Tables, scope: Scope) -> DataFrame:
    return tables[STORES].filter(is_listed("store_code", scope.allowed_stores))


def _products_in_scope(tables: Tables, scope: Scope) -> DataFrame:
    return tables[PRODUCTS].filter(
        is_listed("category", scope.categories)
        & is_listed("category", scope.allowed_categories)
        & is_listed("sub_category", scope.sub_categories)
    )
