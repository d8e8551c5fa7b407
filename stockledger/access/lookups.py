"""Lookup lists that populate a client's filter dropdowns and admin pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_set,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from stockledger.access.entitlements import (
    is_admin,
    get_report_requests,
    require_admin,
    get_user_entitlements,
)
from stockledger.access.grants import GRANT_KINDS, explode_grants
from stockledger.frames import union_all
from stockledger.functions.lists import restrict_to_allowed
from stockledger.functions.predicates import is_listed
from stockledger.operators.matching import join_on_key_list
from stockledger.operators.ranking import with_position
from stockledger.operators.reports import Scope

USER_LIST_SCHEMA = "user_id string, email string, list_position bigint"
PICK_LIST_SCHEMA = "list_name string, code string, label string, list_position bigint"


def categories_in(products: DataFrame, scope: Scope) -> DataFrame:
    """Return the sorted categories allowed by the scope."""
    visible_products = products.filter(is_listed("category", scope.allowed_categories))
    return visible_products.select("category").dropna().distinct().orderBy("category")


def sub_categories_in(products: DataFrame, scope: Scope) -> DataFrame:
    """Return the sorted sub-categories allowed by the scope, within any selected categories."""
    visible_products = products.filter(
        is_listed("category", scope.allowed_categories)
        & is_listed("category", scope.categories)
    )
    return (
        visible_products.select("sub_category")
        .dropna()
        .distinct()
        .orderBy("sub_category")
    )


def user_categories(users: DataFrame, products: DataFrame) -> DataFrame:
    """List the categories each user can select, numbered in sort order."""
    entitlements = get_user_entitlements(users, products)
    return _build_choices(
        entitlements, "user_id", "allowed_categories", products, "category"
    )


def user_sub_categories(users: DataFrame, products: DataFrame) -> DataFrame:
    """List the sub-categories of each user's visible products, numbered in sort order."""
    entitlements = get_user_entitlements(users, products)
    return _build_choices(
        entitlements, "user_id", "allowed_categories", products, "sub_category"
    )


def sub_categories_for_requests(
    requests: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """List the sub-categories in each report request's categories that are visible to its caller."""
    report_requests = get_report_requests(
        requests, get_user_entitlements(users, products)
    )
    scoped_requests = report_requests.withColumn(
        "chosen", restrict_to_allowed("categories", "allowed_categories")
    )
    return _build_choices(
        scoped_requests, "request_id", "chosen", products, "sub_category"
    )


def build_admin_pick_lists(
    users: DataFrame, stores: DataFrame, products: DataFrame, caller_id: str
) -> DataFrame:
    """List all stores and categories, regardless of the caller's grants. Administrators only."""
    require_admin(users, caller_id)
    categories = products.selectExpr("category AS code").dropna().distinct()
    entries = union_all(
        [
            stores.selectExpr(
                "'store' AS list_name", "store_code AS code", "store_name AS label"
            ),
            categories.selectExpr("'category' AS list_name", "code", "code AS label"),
        ]
    )
    list_window = Window.partitionBy("list_name").orderBy("label", "code")
    return entries.withColumn(
        "list_position", row_number().over(list_window).cast("bigint")
    )


def list_users(users: DataFrame, caller_id: str) -> DataFrame:
    """List all users, numbered in email order with nulls last. Administrators only."""
    require_admin(users, caller_id)
    sort_order = [asc_nulls_last("email"), asc("user_id")]
    return with_position(users.select("user_id", "email"), sort_order, "list_position")


def access_listing(users: DataFrame, viewer_ids: Sequence[str]) -> DataFrame:
    """List the stored grants visible to each viewer: all for administrators, otherwise their own."""
    grants = union_all(
        explode_grants(users, kind).selectExpr(
            "user_id", f"'{kind.name}' AS grant_kind", f"{kind.item_column} AS granted"
        )
        for kind in GRANT_KINDS
    )

    def get_grants_for_viewer(viewer_id: str) -> DataFrame:
        visible_grants = (
            grants
            if is_admin(users, viewer_id)
            else grants.filter(col("user_id") == viewer_id)
        )
        return visible_grants.select(lit(viewer_id).alias("viewer_id"), "*")

    viewer_grants = union_all(
        get_grants_for_viewer(viewer_id) for viewer_id in dict.fromkeys(viewer_ids)
    )
    return viewer_grants.orderBy("viewer_id", "user_id", "grant_kind", "granted")


def _build_choices(
    df: DataFrame,
    id_column: str,
    categories_column: str,
    products: DataFrame,
    choice_column: str,
) -> DataFrame:
    """Number the distinct ``choice_column`` values of the products in each id's categories.

    The join uses the deduplicated category hierarchy rather than the products table, so each list
    is bounded by the size of the hierarchy.
    """
    hierarchy = products.filter(isnotnull(choice_column)).selectExpr(
        "category", f"{choice_column} AS choice"
    )
    return (
        join_on_key_list(
            df, id_column, categories_column, hierarchy.distinct(), "category"
        )
        .groupBy(id_column)
        .agg(sort_array(collect_set("choice")).alias("choices"))
        .select(id_column, posexplode("choices").alias("position", choice_column))
        .selectExpr(id_column, choice_column, "position + 1L AS list_position")
    )
