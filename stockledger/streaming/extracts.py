"""Refresh the warehouse from source extracts as they complete.

A partial extract would delete valid rows, so the stream reads notifications instead of data files.
Each notification is written only after its extract is complete. It references the previous extract
and is deferred until that one is processed, so notifications can arrive out of order.
"""

import json
import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockledger.refresh.bookmarks import DEFAULT_OVERLAP_DAYS
from stockledger.refresh.job import refresh, refreshed_at
from stockledger.sources.files import ClusterStorageFolder
from stockledger.sources.folder import STREAM_OPTIONS, FolderSource
from stockledger.sources.warehouse import Warehouse
from stockledger.streaming.sinks import start

log = logging.getLogger(__name__)

NOTIFICATION_SCHEMA = "taken_at timestamp_ntz, folder string, follows timestamp_ntz"


def publish_extract_notification(
    spark: SparkSession,
    inbox: str,
    folder: str,
    taken_at: datetime,
    previous_taken_at: datetime | None,
) -> None:
    """Publish a notification that a source folder holds all rows visible at ``taken_at``.

    ``previous_taken_at`` is the timestamp of the previous extract. Pass None for no dependency,
    either for the first extract or to skip one that was lost.
    """
    if previous_taken_at is not None and previous_taken_at >= taken_at:
        raise ValueError(
            f"the extract of {taken_at} cannot follow that of {previous_taken_at}"
        )
    notification = {
        "taken_at": taken_at,
        "folder": folder,
        "follows": previous_taken_at,
    }
    name = f"{_name_prefix(taken_at)}-{uuid4().hex}.json"
    ClusterStorageFolder(spark, inbox).create_text(
        name, json.dumps(notification, default=datetime.isoformat)
    )


def start_refresh_stream(
    inbox: str,
    warehouse: Warehouse,
    every: str | None = None,
    overlap_days: int = DEFAULT_OVERLAP_DAYS,
) -> StreamingQuery:
    """Run one refresh per notified extract, after its predecessor has been applied or has failed.

    Extracts no newer than the warehouse are skipped, so duplicate notifications and replayed
    batches are idempotent. An extract that fails validation changes nothing and does not stop the
    stream; it is retried on each new notification until a later extract has been applied.
    """
    spark = warehouse.spark

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        # Re-read the inbox: a new notification may unblock ones deferred by earlier batches.
        processed_until = refreshed_at(warehouse.current())
        for taken_at, folder, previous_taken_at in _read_notifications_since(
            spark, inbox, processed_until
        ):
            if processed_until is not None and taken_at <= processed_until:
                continue
            if previous_taken_at is not None and (
                processed_until is None or processed_until < previous_taken_at
            ):
                log.warning(
                    "The extract of %s waits for that of %s",
                    taken_at,
                    previous_taken_at,
                )
                continue
            refresh(
                FolderSource(spark, folder).at(taken_at),
                warehouse,
                taken_at,
                overlap_days,
            )
            processed_until = taken_at

    reader = spark.readStream.options(**STREAM_OPTIONS)
    notifications = reader.json(f"{inbox}/*.json", NOTIFICATION_SCHEMA, mode="FAILFAST")
    return start(
        notifications.writeStream.foreachBatch(process_batch),
        warehouse.files.folder,
        every,
    )


def _read_notifications_since(
    spark: SparkSession, inbox: str, since: datetime | None
) -> list[Row]:
    """Return sorted notifications from about ``since`` onward, pruning older files by name."""
    files = ClusterStorageFolder(spark, inbox)
    min_prefix = _name_prefix(since) if since else ""
    paths = [
        files.location(name) for name in files.matching("*.json") if name >= min_prefix
    ]
    notifications = (
        spark.read.json(paths, NOTIFICATION_SCHEMA, mode="FAILFAST").collect()
        if paths
        else []
    )
    return sorted(notifications, key=lambda row: (row.taken_at, row.folder))


def _name_prefix(taken_at: datetime) -> str:
    return f"{taken_at:%Y%m%dT%H%M%S}"
