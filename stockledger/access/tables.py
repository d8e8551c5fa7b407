"""Read and write the user grants stored in a warehouse.

The ``accounts`` table is the source of truth. Like the user list, it has one row per user; the user
list only seeds the initial grants of users not yet in the warehouse. The table also tracks which
request last set each grant list. Three flattened tables are published with it for downstream
consumers: stores per user, categories per user, and administrators.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stockledger.access.entitlements import NotAuthorized
from stockledger.access.grants import (
    GRANT_KINDS,
    GrantKind,
    get_admin_ids,
    get_deleted_user_ids,
    explode_grants,
    validate_grant_requests,
    latest_requests,
    replace_grants,
    get_latest_accepted_requests,
)
from stockledger.frames import create_small_dataframe, union_all
from stockledger.functions.predicates import Codes
from stockledger.operators.matching import with_match_flag
from stockledger.session import run_concurrently
from stockledger.sources.extract import Tables
from stockledger.sources.warehouse import Draft, Release, Warehouse

ACCOUNTS_TABLE = "accounts"
ADMIN_TABLE = "admin_users"

_VERSION_COLUMNS = [kind.stamp_column for kind in GRANT_KINDS]


class GrantRejected(ValueError):
    """Raised when a grant update references an unknown item or user, or has been superseded."""


def with_stored_grants(users: DataFrame, release: Release) -> DataFrame:
    """Return the user list with the warehouse's stored grants applied, excluding deleted users."""
    return _filter_active_accounts(_load_accounts(users, release))


def set_grants(
    warehouse: Warehouse,
    requests: DataFrame,
    users: DataFrame,
    masters: Tables,
    kinds: tuple[GrantKind, ...] = GRANT_KINDS,
) -> Release:
    """Apply a log of grant requests and publish the new grant tables.

    This operation is idempotent. Rejected requests are skipped, and unaffected users keep all their
    grants, including stale ones.
    """
    with warehouse.draft() as draft:
        accounts = _load_accounts(users, draft.base)
        active_accounts = _filter_active_accounts(accounts)
        for kind in kinds:
            latest_accepted = get_latest_accepted_requests(
                requests, active_accounts, masters, (kind,)
            )
            accounts = replace_grants(accounts, latest_accepted, kind)
        return _publish(draft, accounts)


def set_one_users_grants(
    warehouse: Warehouse,
    users: DataFrame,
    masters: Tables,
    kind: GrantKind,
    *,
    caller_id: str,
    user_id: str,
    items: Codes,
    requested_at: datetime | None = None,
) -> Release:
    """Replace one user's grants, raising an error where batch processing would skip the request.

    ``requested_at`` defaults to the current time, so an older log cannot revert the update.
    """
    requested_at = requested_at or datetime.now()
    release = warehouse.current()
    # Break timestamp ties between single-user updates by release number, so the last write wins.
    request_id = release.number
    schema = "request_id bigint, requested_at timestamp_ntz, request_kind string, caller_id string"
    request = create_small_dataframe(
        warehouse.spark,
        [(request_id, requested_at, kind.request_kind, caller_id, user_id, items)],
        f"{schema}, user_id string, {kind.list_column} array<string>",
    )
    accounts = _load_accounts(users, release)
    outcome = (
        validate_grant_requests(
            request, _filter_active_accounts(accounts), masters, (kind,)
        )
        .first()
        .outcome
    )
    is_superseded = f"struct(requested_at, request_id) <= {kind.stamp_column}"
    if (
        outcome == "accepted"
        and not request.join(accounts, "user_id").filter(is_superseded).isEmpty()
    ):
        outcome = "superseded"
    if outcome != "accepted":
        error_class = NotAuthorized if outcome == "not_authorized" else GrantRejected
        raise error_class(
            f"{caller_id} cannot set the {kind.name} grants of {user_id}: {outcome}"
        )
    return set_grants(warehouse, request, users, masters, (kind,))


def delete_users(
    warehouse: Warehouse, requests: DataFrame, users: DataFrame
) -> Release:
    """Apply a log's delete requests and publish the three grant tables without those users.

    Accounts are soft-deleted; otherwise they would be recreated from the user list.
    """
    with warehouse.draft() as draft:
        accounts = _load_accounts(users, draft.base)
        return _publish(
            draft,
            _mark_deleted(
                accounts,
                get_deleted_user_ids(requests, _filter_active_accounts(accounts)),
            ),
        )


def apply_validated_requests(
    warehouse: Warehouse, validated: DataFrame, users: DataFrame
) -> Release:
    """Idempotently apply a chronologically validated request log and publish the result."""
    accepted = validated.filter("outcome = 'accepted'").withColumnRenamed(
        "subject_id", "user_id"
    )
    deleted_ids = (
        accepted.filter("request_kind = 'delete_user'")
        .select("user_id")
        .dropna()
        .distinct()
    )
    with warehouse.draft() as draft:
        accounts = _load_accounts(users, draft.base)
        for kind in GRANT_KINDS:
            accounts = replace_grants(accounts, latest_requests(accepted), kind)
        return _publish(draft, _mark_deleted(accounts, deleted_ids))


def read_stored_permissions(release: Release) -> DataFrame:
    """Union the three grant tables. ``granted`` is an empty string for rows of the admin table."""
    granted_expr_by_table = {
        **{kind.table: kind.item_column for kind in GRANT_KINDS},
        ADMIN_TABLE: "''",
    }
    return union_all(
        release.read(name).selectExpr(
            f"'{name}' AS table_name", "user_id", f"{granted_expr} AS granted"
        )
        for name, granted_expr in granted_expr_by_table.items()
    )


def _load_accounts(users: DataFrame, release: Release) -> DataFrame:
    """Load or initialize an account for each user, dropping accounts no longer in the user list."""
    null_version = lit(None).cast(
        "struct<requested_at: timestamp_ntz, request_id: bigint>"
    )
    initial_accounts = users.withColumns(
        {"deleted": lit(False), **dict.fromkeys(_VERSION_COLUMNS, null_version)}
    )
    if ACCOUNTS_TABLE not in release.schemas:
        return initial_accounts
    stored_accounts = release.read(ACCOUNTS_TABLE).drop("email")
    existing_accounts = users.select("user_id", "email").join(
        stored_accounts, "user_id"
    )
    return union_all(
        [
            existing_accounts,
            initial_accounts.join(stored_accounts, "user_id", "left_anti"),
        ]
    )


def _mark_deleted(accounts: DataFrame, user_ids: DataFrame) -> DataFrame:
    flagged = with_match_flag(accounts, "user_id", user_ids, "named")
    return flagged.withColumn("deleted", expr("deleted OR named")).drop("named")


def _filter_active_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter("NOT deleted").drop("deleted", *_VERSION_COLUMNS)


def _publish(draft: Draft, accounts: DataFrame) -> Release:
    draft.replace(ACCOUNTS_TABLE, accounts)
    active_accounts = _filter_active_accounts(draft.preview().read(ACCOUNTS_TABLE))
    tables = {kind.table: explode_grants(active_accounts, kind) for kind in GRANT_KINDS}
    tables[ADMIN_TABLE] = get_admin_ids(active_accounts)
    run_concurrently(
        active_accounts.sparkSession,
        lambda name: draft.replace(name, tables[name]),
        [*tables],
    )
    return draft.publish()
