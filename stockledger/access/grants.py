"""Batch processing of administrator requests to change grants and delete users."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stockledger.frames import union_all
from stockledger.functions.lists import distinct_items
from stockledger.operators.matching import skew_safe_join, with_match_flag
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PRODUCTS, STORES, Master


@dataclass(frozen=True)
class GrantKind:
    """Metadata for a grant type: store or category."""

    name: str
    request_kind: str
    list_column: str  # Array column in the users and requests tables
    master: Master
    item_column: str  # Item column in the master and grant tables
    table: str

    @property
    def stamp_column(self) -> str:
        """Account column holding the timestamp and id of the request that last set these grants."""
        return f"{self.name}_request"


STORE_GRANTS = GrantKind(
    "store", "set_stores", "store_codes", STORES, "store_code", "user_store_access"
)
CATEGORY_GRANTS = GrantKind(
    "category",
    "set_categories",
    "categories",
    PRODUCTS,
    "category",
    "user_category_access",
)
GRANT_KINDS = (STORE_GRANTS, CATEGORY_GRANTS)


def get_admin_ids(users: DataFrame) -> DataFrame:
    """Return the user ids of all administrators."""
    return users.filter("is_admin").select("user_id")


def explode_grants(users: DataFrame, kind: GrantKind) -> DataFrame:
    """Explode grant arrays into one row per user and distinct non-null item."""
    item = explode(distinct_items(kind.list_column)).alias(kind.item_column)
    return users.select("user_id", item)


def get_grant_requests(
    requests: DataFrame, kinds: tuple[GrantKind, ...] = GRANT_KINDS
) -> DataFrame:
    """Return deduplicated grant requests, with the requested grants in ``items``."""
    request_kind = col("request_kind")
    items = coalesce(
        *(when(request_kind == k.request_kind, col(k.list_column)) for k in kinds)
    )
    return (
        requests.filter(request_kind.isin([kind.request_kind for kind in kinds]))
        .withColumn("items", items)
        .select(
            "request_id",
            "requested_at",
            "request_kind",
            "caller_id",
            "user_id",
            "items",
        )
        .distinct()
    )


def find_unknown_grants(
    requests: DataFrame, masters: Tables, kinds: tuple[GrantKind, ...] = GRANT_KINDS
) -> DataFrame:
    """Return each requested ``item`` that is null or not in its master table, keeping duplicates."""
    valid_items = union_all(
        masters[kind.master]
        .selectExpr(
            f"'{kind.request_kind}' AS request_kind", f"{kind.item_column} AS item"
        )
        .distinct()
        for kind in kinds
    )
    requested_items = get_grant_requests(requests, kinds).withColumn(
        "item", explode("items")
    )
    unknown_items = skew_safe_join(
        requested_items, valid_items.dropna(), ["request_kind", "item"], "left_anti"
    )
    return unknown_items.select("request_id", "request_kind", "item")


def validate_grant_requests(
    requests: DataFrame,
    users: DataFrame,
    masters: Tables,
    kinds: tuple[GrantKind, ...] = GRANT_KINDS,
) -> DataFrame:
    """Validate each grant request, adding its ``bad_items`` count and ``outcome``.

    A single invalid item rejects the whole request. Clearing an unknown user's grants is accepted
    as a no-op. Requests are validated independently of each other, against the stored users.
    """
    invalid_counts = (
        find_unknown_grants(requests, masters, kinds).groupBy("request_id").count()
    )
    validated = get_grant_requests(requests, kinds).join(
        invalid_counts, "request_id", "left"
    )
    validated = with_match_flag(
        validated, "caller_id", get_admin_ids(users), "by_admin"
    )
    validated = with_match_flag(
        validated, "user_id", users.select("user_id"), "known_user"
    )
    outcome = (
        when(~col("by_admin"), "not_authorized")
        .when(col("count") > 0, "unknown_item")
        .when((size("items") > 0) & ~col("known_user"), "unknown_user")
        .otherwise("accepted")
    )
    result_columns = {"bad_items": zeroifnull("count"), "outcome": outcome}
    return validated.withColumns(result_columns).drop("count")


def get_latest_accepted_requests(
    requests: DataFrame,
    users: DataFrame,
    masters: Tables,
    kinds: tuple[GrantKind, ...] = GRANT_KINDS,
) -> DataFrame:
    """Return the latest accepted request per user and kind, ordered by timestamp and then id.

    A request overwrites all of a user's grants of its kind, so earlier ones need not be replayed.
    """
    validated = validate_grant_requests(requests, users, masters, kinds)
    return latest_requests(validated.filter("outcome = 'accepted' AND known_user"))


def latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request per user and kind."""
    latest_struct = F.max(struct("requested_at", "request_id", "items")).alias("last")
    latest = requests.groupBy("user_id", "request_kind").agg(latest_struct)
    return latest.select("user_id", "request_kind", "last.*")


def replace_grants(
    accounts: DataFrame, latest_accepted: DataFrame, kind: GrantKind
) -> DataFrame:
    """Overwrite each account's grants from its latest request. A null or empty list clears them.

    A request applies only if it is newer than the stored version. Otherwise, replaying a log after
    the caller of its latest request has been deleted would restore older grants.
    """
    updates = latest_accepted.filter(col("request_kind") == kind.request_kind).select(
        "user_id",
        coalesce(distinct_items("items"), array()).alias("granted"),
        struct("requested_at", "request_id").alias("stamp"),
    )
    is_newer = expr(f"coalesce(stamp > {kind.stamp_column}, stamp IS NOT NULL)")
    updated_columns = {
        kind.list_column: when(is_newer, col("granted")).otherwise(
            col(kind.list_column)
        ),
        kind.stamp_column: greatest("stamp", kind.stamp_column),
    }
    return (
        accounts.join(updates, "user_id", "left")
        .withColumns(updated_columns)
        .drop("granted", "stamp")
    )


def stale_grants(users: DataFrame, masters: Tables) -> DataFrame:
    """Find users with grants no longer in the master tables, and the ``effect`` on their access.

    The effect is ``none`` if a valid grant of that kind remains. Otherwise it is ``sees_no_store``
    for stores or ``sees_all_categories`` for categories, a widening of access that is easy to miss.
    """

    def audit_grants(kind: GrantKind, all_stale_effect: str) -> DataFrame:
        valid_items = masters[kind.master].select(kind.item_column).dropna().distinct()
        stale_items = collect_set(when(~col("valid"), col(kind.item_column)))
        return (
            with_match_flag(
                explode_grants(users, kind), kind.item_column, valid_items, "valid"
            )
            .groupBy("user_id", lit(kind.name).alias("grant_kind"))
            .agg(
                sort_array(stale_items).alias("stale_items"),
                when(bool_or("valid"), "none")
                .otherwise(all_stale_effect)
                .alias("effect"),
            )
            .filter("size(stale_items) > 0")
        )

    return union_all(
        [
            audit_grants(STORE_GRANTS, "sees_no_store"),
            audit_grants(CATEGORY_GRANTS, "sees_all_categories"),
        ]
    )


def get_deleted_user_ids(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the user ids in administrators' delete requests, even if the caller is also deleted."""
    admin_callers = get_admin_ids(users).withColumnRenamed("user_id", "caller_id")
    deletions = requests.filter("request_kind = 'delete_user' AND user_id IS NOT NULL")
    return (
        deletions.join(admin_callers, "caller_id", "left_semi")
        .select("user_id")
        .distinct()
    )
