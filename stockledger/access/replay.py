"""Replay a request log chronologically, checking each request against point-in-time permissions.

Requests never create users or administrators, so the only state carried between requests is each
user's deletion time. Once that is resolved, all requests are validated in a single batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from stockledger.access import entitlements, lookups
from stockledger.access.grants import GRANT_KINDS, get_admin_ids, find_unknown_grants
from stockledger.functions.lists import distinct_items
from stockledger.operators.matching import skew_safe_join, with_match_flag
from stockledger.operators.ranking import forward_fill
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PRODUCTS, STORES
from stockledger.sources.scratch import materialize, materialize_with_counts

REPLAYED_KINDS = ("report", "delete_user", *(kind.request_kind for kind in GRANT_KINDS))
PICK_LISTS = ("store_codes", "categories", "sub_categories")

_REQUEST_ORDER_KEY = "struct(requested_at, request_id)"


def validate_requests_in_order(
    requests: DataFrame, users: DataFrame, masters: Tables
) -> DataFrame:
    """Deduplicate and validate requests, adding ``subject_id``, ``outcome`` and ``remains``.

    The subject is the caller for a report and the target user for any other request; ``remains``
    is true if the subject still exists. Deleting an administrator invalidates only their later
    requests.
    """
    request_log = requests.filter(col("request_kind").isin(*REPLAYED_KINDS)).selectExpr(
        "request_id",
        "requested_at",
        "request_kind",
        "caller_id",
        "if(request_kind = 'report', caller_id, user_id) AS subject_id",
        "CASE request_kind WHEN 'set_stores' THEN store_codes "
        "WHEN 'set_categories' THEN categories END AS items",
    )
    request_log = request_log.distinct()
    user_status = users.select("user_id", "is_admin").join(
        _resolve_deletions(request_log, users), "user_id", "left"
    )
    callers = user_status.toDF("caller_id", "caller_is_admin", "caller_deleted")
    subjects = user_status.selectExpr(
        "user_id AS subject_id", "true AS is_listed", "deleted"
    )
    invalid_request_ids = (
        find_unknown_grants(requests, masters).select("request_id").distinct()
    )
    joined = skew_safe_join(
        skew_safe_join(request_log, callers, ["caller_id"], "left"),
        subjects,
        ["subject_id"],
        "left",
    )
    has_permission = "if(request_kind = 'report', caller_is_admin IS NOT NULL, caller_is_admin IS TRUE)"
    outcome = f"""
        CASE WHEN NOT {has_permission} OR {_REQUEST_ORDER_KEY} > caller_deleted THEN 'not_authorized'
             WHEN has_bad_item THEN 'unknown_item'
             WHEN size(items) > 0 AND NOT remains THEN 'unknown_user'
             ELSE 'accepted' END AS outcome
    """
    validated = (
        with_match_flag(joined, "request_id", invalid_request_ids, "has_bad_item")
        .withColumn(
            "remains",
            expr(
                f"is_listed IS TRUE AND ({_REQUEST_ORDER_KEY} >= deleted) IS NOT TRUE"
            ),
        )
        .selectExpr(*request_log.columns, "remains", outcome)
    )
    return materialize(validated, "judged-requests")


def with_pick_lists(
    validated: DataFrame, users: DataFrame, masters: Tables
) -> DataFrame:
    """Add the subject's sorted pick lists as of immediately after each validated request.

    The lists are null if the subject is unknown or deleted. They are computed once per distinct
    combination of store and category grants rather than once per request.
    """
    grant_columns = [kind.list_column for kind in GRANT_KINDS]
    grant_updates = {
        f"set_{kind.list_column}": when(
            expr(f"outcome = 'accepted' AND request_kind = '{kind.request_kind}'"),
            coalesce("items", array()),
        )
        for kind in GRANT_KINDS
    }
    forward_filled = forward_fill(
        validated.withColumns(grant_updates),
        "subject_id",
        ["requested_at", "request_id"],
        list(grant_updates),
    )
    initial_grants = users.select(col("user_id").alias("subject_id"), *grant_columns)
    effective_grants = (
        skew_safe_join(forward_filled, initial_grants, ["subject_id"], "left")
        .withColumns(
            {
                name: distinct_items(coalesce(f"set_{name}", name))
                for name in grant_columns
            }
        )
        .withColumn("profile", sha2(to_json(struct(*grant_columns)), 256))
    )
    effective_grants = materialize(effective_grants, "grants-in-force")
    profiles = effective_grants.selectExpr(
        "profile AS user_id", "false AS is_admin", *grant_columns
    ).distinct()
    pick_lists = _build_pick_lists(profiles, masters).withColumnRenamed(
        "user_id", "profile"
    )
    pick_list_columns = (
        when(col("remains"), coalesce(n, array())).alias(n) for n in PICK_LISTS
    )
    return skew_safe_join(
        effective_grants.drop(*grant_columns), pick_lists, ["profile"], "left"
    ).select("request_id", "request_kind", "subject_id", "outcome", *pick_list_columns)


def _build_pick_lists(users: DataFrame, masters: Tables) -> DataFrame:
    def collect_sorted_set(
        df: DataFrame, item_column: str, output_column: str
    ) -> DataFrame:
        return df.groupBy("user_id").agg(
            sort_array(collect_set(item_column)).alias(output_column)
        )

    stores = entitlements.visible_stores(users, masters[STORES])
    categories = lookups.user_categories(users, masters[PRODUCTS])
    sub_categories = lookups.user_sub_categories(users, masters[PRODUCTS])
    return (
        collect_sorted_set(stores, "store_code", "store_codes")
        .join(
            collect_sorted_set(categories, "category", "categories"), "user_id", "full"
        )
        .join(
            collect_sorted_set(sub_categories, "sub_category", "sub_categories"),
            "user_id",
            "full",
        )
    )


def _resolve_deletions(request_log: DataFrame, users: DataFrame) -> DataFrame:
    """Return the timestamp and id of the request that deleted each ``user_id``, as ``deleted``.

    A deletion is valid unless its caller was deleted earlier. That dependency is circular among
    administrators, so their deletions are revalidated until they converge. Each iteration resolves
    at least the earliest unresolved deletion, so the iteration count is determined by the longest
    chain of administrators deleting one another.
    """
    admins = get_admin_ids(users)
    delete_requests = (
        skew_safe_join(
            request_log.filter("request_kind = 'delete_user'"),
            admins.toDF("caller_id"),
            ["caller_id"],
        )
        .groupBy("caller_id", col("subject_id").alias("user_id"))
        .agg(expr(f"min({_REQUEST_ORDER_KEY}) AS stamp"))
        .withColumn("counts", lit(True))
    )

    def get_earliest_deletions(validated: DataFrame) -> DataFrame:
        return (
            validated.filter("counts")
            .groupBy("user_id")
            .agg(F.min("stamp").alias("deleted"))
        )

    def validate_deletions(
        candidates: DataFrame, caller_deletions: DataFrame
    ) -> DataFrame:
        deleted_callers = get_earliest_deletions(caller_deletions).withColumnRenamed(
            "user_id", "caller_id"
        )
        caller_is_active = "(stamp > deleted) IS NOT TRUE"
        return skew_safe_join(
            candidates, deleted_callers, ["caller_id"], "left"
        ).selectExpr(
            "caller_id",
            "user_id",
            "stamp",
            f"{caller_is_active} AS counts",
            f"nullif(counts <> ({caller_is_active}), false) AS changed",
        )

    admin_deletions = delete_requests.join(admins, "user_id", "left_semi")
    changed = True
    while changed:
        validated = validate_deletions(admin_deletions, admin_deletions)
        admin_deletions, (changed,) = materialize_with_counts(
            validated, "deletions", "changed"
        )
    return materialize(
        get_earliest_deletions(validate_deletions(delete_requests, admin_deletions)),
        "deletions",
    )
