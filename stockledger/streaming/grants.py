"""Maintain user grants from a stream of administrator requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from stockledger.access.grants import (
    CATEGORY_GRANTS,
    GRANT_KINDS,
    STORE_GRANTS,
    GrantKind,
    latest_requests,
    get_latest_accepted_requests,
)
from stockledger.frames import union_all
from stockledger.functions.lists import distinct_items
from stockledger.sources.extract import Tables
from stockledger.sources.warehouse import Draft, Release, Warehouse
from stockledger.streaming.sinks import AggregateTable, publish_batches

# One list per user and grant kind, with the request that set it. The latest request is kept
# regardless of arrival order, so late and duplicate requests need no special handling.
_USER_GRANTS = AggregateTable("user_grants", latest_requests)


def start_grant_upserts(
    requests: DataFrame,
    users: DataFrame,
    masters: Tables,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert accepted grant requests into a stored table, skipping rejected ones.

    The table is seeded from ``users`` on the first run.
    """
    with Warehouse(users.sparkSession, folder).draft() as initial_draft:
        if _USER_GRANTS.name not in initial_draft.base.schemas:
            initial_grants = union_all(
                _get_initial_grants(users, kind) for kind in GRANT_KINDS
            )
            initial_draft.replace(_USER_GRANTS.name, initial_grants)
            initial_draft.publish()

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        _USER_GRANTS.add(draft, get_latest_accepted_requests(batch_df, users, masters))

    return publish_batches(requests, folder, upsert_batch, every)


def read_grants(release: Release) -> DataFrame:
    """Return each user's sorted stores and categories, with the IDs of any requests that set them."""

    def value_for_kind(kind: GrantKind, column: str) -> Column:
        return F.max(when(col("request_kind") == kind.request_kind, col(column)))

    return (
        _USER_GRANTS.read(release)
        .withColumn("items", coalesce(distinct_items("items"), array()))
        .groupBy("user_id")
        .agg(
            *(
                value_for_kind(kind, "items").alias(kind.list_column)
                for kind in GRANT_KINDS
            ),
            value_for_kind(STORE_GRANTS, "request_id").alias("stores_request_id"),
            value_for_kind(CATEGORY_GRANTS, "request_id").alias(
                "categories_request_id"
            ),
        )
    )


def _get_initial_grants(users: DataFrame, kind: GrantKind) -> DataFrame:
    """Return the grants in ``users`` with a null timestamp, so any request overrides them."""
    return users.selectExpr(
        "user_id",
        f"'{kind.request_kind}' AS request_kind",
        "CAST(NULL AS timestamp_ntz) AS requested_at",
        "CAST(NULL AS bigint) AS request_id",
        f"{kind.list_column} AS items",
    )
