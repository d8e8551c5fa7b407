"""Job entry points for users, grants and pick lists."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockledger.access import entitlements, grants, lookups, replay
from stockledger.access.entitlements import NotAuthorized
from stockledger.access.grants import CATEGORY_GRANTS, STORE_GRANTS, GrantKind
from stockledger.access.tables import (
    apply_validated_requests,
    delete_users,
    set_grants,
    read_stored_permissions,
)
from stockledger.frames import create_small_dataframe
from stockledger.plans.defaults import ADMINISTRATOR, AREA_MANAGER
from stockledger.plans.inputs import open_warehouse
from stockledger.sources.extract import load_tables
from stockledger.sources.feeds import PRODUCTS, STORES
from stockledger.sources.folder import FolderSource

log = logging.getLogger(__name__)


def user_entitlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's allowed stores, allowed categories and administrator flag."""
    source = FolderSource(spark, source_dir)
    return entitlements.get_user_entitlements(
        source.users(), load_tables(source)[PRODUCTS]
    )


def effective_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restrict each report request's store list to the stores granted to its caller."""
    source = FolderSource(spark, source_dir)
    return entitlements.resolve_effective_stores(source.requests(), source.users())


def visible_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the stores visible to each user."""
    source = FolderSource(spark, source_dir)
    return entitlements.visible_stores(source.users(), load_tables(source)[STORES])


def visible_products(
    spark: SparkSession, source_dir: str, user_id: str = AREA_MANAGER
) -> DataFrame:
    """List the products visible to the given user."""
    source = FolderSource(spark, source_dir)
    return entitlements.get_visible_products(
        source.users(), load_tables(source)[PRODUCTS], user_id
    )


def unknown_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the unknown stores and categories that cause a grant request to be rejected."""
    source = FolderSource(spark, source_dir)
    return grants.find_unknown_grants(source.requests(), load_tables(source))


def stale_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find grants that no longer match the master data, and users left unrestricted as a result."""
    source = FolderSource(spark, source_dir)
    return grants.stale_grants(source.users(), load_tables(source))


def grant_request_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each grant request against caller permissions, master data and the user list."""
    source = FolderSource(spark, source_dir)
    validated = grants.validate_grant_requests(
        source.requests(), source.users(), load_tables(source)
    )
    return validated.select(
        "request_id", "request_kind", "user_id", "bad_items", "outcome"
    )


def set_user_stores(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the requests that replace users' store grants, and write the updated table."""
    return _replace_grants(spark, source_dir, warehouse_dir, STORE_GRANTS)


def set_user_categories(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the requests that replace users' category grants, and write the updated table."""
    return _replace_grants(spark, source_dir, warehouse_dir, CATEGORY_GRANTS)


def cascade_user_delete(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cascade user deletions to the three grant tables, and return the remaining grants."""
    source = FolderSource(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    return read_stored_permissions(
        delete_users(warehouse, source.requests(), source.users())
    )


def request_log_replay(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the request log in time order, returning the target user's pick lists after each step."""
    source = FolderSource(spark, source_dir)
    users = source.users()
    master_tables = load_tables(source)
    validated = replay.validate_requests_in_order(
        source.requests(), users, master_tables
    )
    apply_validated_requests(open_warehouse(spark, warehouse_dir), validated, users)
    return replay.with_pick_lists(validated, users, master_tables)


def access_listing(
    spark: SparkSession,
    source_dir: str,
    viewer_ids: Sequence[str] = (ADMINISTRATOR, AREA_MANAGER),
) -> DataFrame:
    """List stored grants per viewer. Administrators see all grants; other users see their own."""
    return lookups.access_listing(FolderSource(spark, source_dir).users(), viewer_ids)


def list_users(
    spark: SparkSession, source_dir: str, caller_id: str = ADMINISTRATOR
) -> DataFrame:
    """List all users by email. The result is empty if the caller is not an administrator."""
    try:
        return lookups.list_users(FolderSource(spark, source_dir).users(), caller_id)
    except NotAuthorized as exc:
        return _empty_result_for_denial(spark, exc, lookups.USER_LIST_SCHEMA)


def admin_pick_lists(
    spark: SparkSession, source_dir: str, caller_id: str = ADMINISTRATOR
) -> DataFrame:
    """List every store and category. The result is empty if the caller is not an administrator."""
    source = FolderSource(spark, source_dir)
    tables = load_tables(source)
    try:
        return lookups.build_admin_pick_lists(
            source.users(), tables[STORES], tables[PRODUCTS], caller_id
        )
    except NotAuthorized as exc:
        return _empty_result_for_denial(spark, exc, lookups.PICK_LIST_SCHEMA)


def user_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the categories available to each user."""
    source = FolderSource(spark, source_dir)
    return lookups.user_categories(source.users(), load_tables(source)[PRODUCTS])


def user_sub_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the sub-categories available to each user."""
    source = FolderSource(spark, source_dir)
    return lookups.user_sub_categories(source.users(), load_tables(source)[PRODUCTS])


def sub_categories_for_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the sub-categories available for the categories selected in each report request."""
    source = FolderSource(spark, source_dir)
    products = load_tables(source)[PRODUCTS]
    return lookups.sub_categories_for_requests(
        source.requests(), source.users(), products
    )


def _replace_grants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, kind: GrantKind
) -> DataFrame:
    source = FolderSource(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    release = set_grants(
        warehouse, source.requests(), source.users(), load_tables(source), (kind,)
    )
    return release.read(kind.table)


def _empty_result_for_denial(
    spark: SparkSession, refusal: NotAuthorized, schema: str
) -> DataFrame:
    log.warning("Refused: %s", refusal)
    return create_small_dataframe(spark, [], schema)
