"""Resolve each user's store and category entitlements.

A user with no grants is unrestricted. Administrators are subject to their grants like other users.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, sort_array

from stockledger.functions.lists import (
    distinct_items,
    restrict_to_allowed,
    null_if_empty,
)
from stockledger.functions.predicates import is_listed
from stockledger.operators.matching import join_on_key_list, skew_safe_join
from stockledger.operators.reports import WHOLE_CHAIN, Scope


class NotAuthorized(PermissionError):
    """Raised when the caller is unknown or lacks required administrator privileges."""


def is_admin(users: DataFrame, user_id: str | None) -> bool:
    """Return whether the user is an administrator, or False if the user is unknown."""
    return not users.filter(col("is_admin") & (col("user_id") == user_id)).isEmpty()


def require_admin(users: DataFrame, caller_id: str | None) -> None:
    """Raise ``NotAuthorized`` unless the caller is an administrator."""
    if not is_admin(users, caller_id):
        raise NotAuthorized(f"user {caller_id} is not an administrator")


def require_user(users: DataFrame, caller_id: str | None) -> None:
    """Reject an unknown caller, who would otherwise have no grants and so be unrestricted."""
    if users.filter(col("user_id") == caller_id).isEmpty():
        raise NotAuthorized(f"there is no user {caller_id}")


def get_store_entitlements(users: DataFrame) -> DataFrame:
    """Return each user's sorted ``allowed_stores``, where null means unrestricted.

    Codes are not validated against the store master, so a user with only stale codes sees no store.
    """
    allowed_stores = null_if_empty(distinct_items("store_codes")).alias(
        "allowed_stores"
    )
    return users.select("user_id", "is_admin", allowed_stores)


def get_user_entitlements(users: DataFrame, products: DataFrame) -> DataFrame:
    """Return each user's administrator flag, ``allowed_stores`` and ``allowed_categories``.

    Categories that no longer have any products are ignored. A user whose categories have all been
    removed from the catalog therefore has no category grants and sees every product.
    """
    category_grants = users.select("user_id", explode("categories").alias("category"))
    allowed_categories = (
        skew_safe_join(
            category_grants,
            products.select("category").dropna().distinct(),
            ["category"],
            "left_semi",
        )
        .groupBy("user_id")
        .agg(sort_array(collect_set("category")).alias("allowed_categories"))
    )
    return get_store_entitlements(users).join(allowed_categories, "user_id", "left")


def scope_for_user(
    users: DataFrame, products: DataFrame, user_id: str, scope: Scope = WHOLE_CHAIN
) -> Scope:
    """Apply a user's grants to a report scope. An unknown user has none and is unrestricted.

    The user's row is collected up front so the grants can be pushed down to the scans as filters.
    """
    user = get_user_entitlements(
        users.filter(col("user_id") == user_id), products
    ).first()
    if user is None:
        return scope
    return replace(
        scope,
        allowed_stores=user.allowed_stores,
        allowed_categories=user.allowed_categories,
    )


def visible_stores(users: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per user and visible store in the store master."""
    visible_stores = join_on_key_list(
        get_store_entitlements(users), "user_id", "allowed_stores", stores, "store_code"
    )
    return visible_stores.select("user_id", "store_code", "store_name")


def get_visible_products(
    users: DataFrame, products: DataFrame, user_id: str
) -> DataFrame:
    """Return a user's visible products. Any category restriction hides uncategorized products."""
    allowed_categories = scope_for_user(users, products, user_id).allowed_categories
    return products.filter(is_listed("category", allowed_categories))


def get_report_requests(requests: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Return deduplicated report requests from known callers, joined to their entitlements."""
    report_requests = requests.filter("request_kind = 'report'").select(
        "request_id",
        "caller_id",
        "as_of_date",
        "store_codes",
        "categories",
        "sub_categories",
    )
    callers = entitlements.withColumnRenamed("user_id", "caller_id")
    return skew_safe_join(report_requests.distinct(), callers, ["caller_id"])


def resolve_effective_stores(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Restrict each report request's store filter to the stores granted to its caller."""
    effective_stores = restrict_to_allowed("store_codes", "allowed_stores").alias(
        "effective_stores"
    )
    report_requests = get_report_requests(requests, get_store_entitlements(users))
    return report_requests.select("request_id", "caller_id", effective_stores)
