"""A source backed by a folder of Parquet tables with change history.

Each table is a file or folder named ``<table>.parquet``. Feed rows have an ``entered_at`` timestamp
and, once deleted or superseded by an update, a ``removed_at`` timestamp, which enables
point-in-time reads. A fact table may be partitioned into folders such as
``business_month=2025-06-01``, in which case a refresh prunes the months before its cutoff.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from stockledger.functions.dates import timestamp_ntz_literal
from stockledger.sources.feeds import Fact, Feed

HISTORY_COLUMNS = ("entered_at", "removed_at")
HISTORY_SCHEMA = "entered_at timestamp_ntz, removed_at timestamp_ntz"
MONTH_PARTITION = "business_month"

# By default, a file stream skips files more than a week older than the newest one it has seen.
STREAM_OPTIONS = {"maxFileAge": "36500d"}

USERS_TABLE = "app_user"
USERS_SCHEMA = (
    "user_id string, email string, is_admin boolean, store_codes array<string>, "
    "categories array<string>"
)
REQUESTS_TABLE = "app_request"
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, caller_id string, request_kind string, "
    "user_id string, as_of_date date, store_codes array<string>, categories array<string>, "
    "sub_categories array<string>"
)


def is_current() -> Column:
    """Return a predicate for source rows that have not been deleted or superseded."""
    return isnull("removed_at")


def is_visible_at(timestamp: datetime) -> Column:
    """Return a predicate for source rows entered, and not yet removed, as of ``timestamp``."""
    as_of = timestamp_ntz_literal(timestamp)
    return (col("entered_at") <= as_of) & (is_current() | (col("removed_at") > as_of))


@dataclass(frozen=True)
class FolderSource:
    """Reads the current rows of a source folder using explicit schemas."""

    spark: SparkSession
    folder: str
    moment: datetime | None = None
    removed_rows: bool = False
    stream_options: Mapping[str, str] | None = None
    tables_at_once: int | None = None

    def at(self, timestamp: datetime) -> Self:
        """Return a copy of this source that reads the data as of ``timestamp``."""
        return replace(self, moment=timestamp, removed_rows=False)

    def with_history(self) -> Self:
        """Return a copy of this source that includes deleted and superseded rows."""
        return replace(self, moment=None, removed_rows=True)

    def streaming(self, **options: str) -> Self:
        """Return a streaming copy of this source with the given Spark file source options."""
        return replace(self, stream_options={**STREAM_OPTIONS, **options})

    def rows(self, feed: Feed) -> DataFrame:
        """Read a full feed with its source column names."""
        df = self._table(feed.source_table, f"{feed.source_schema}, {HISTORY_SCHEMA}")
        if self.removed_rows:
            return df
        return df.filter(
            is_current() if self.moment is None else is_visible_at(self.moment)
        )

    def rows_since(self, fact: Fact, cutoff: date) -> DataFrame:
        """Read lines with a business timestamp on or after ``cutoff``."""
        df = self.rows(fact)
        if MONTH_PARTITION in df.columns:
            df = df.filter(col(MONTH_PARTITION) >= cutoff.replace(day=1))
        return df.filter(f"{fact.source_time} >= TIMESTAMP_NTZ '{cutoff:%Y-%m-%d}'")

    def users(self) -> DataFrame:
        """Read one row per user, with their grants as arrays."""
        return self._table(USERS_TABLE, USERS_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the log of report, grant and deletion requests, which may contain duplicates."""
        return self._table(REQUESTS_TABLE, REQUESTS_SCHEMA)

    def _table(self, name: str, schema: str) -> DataFrame:
        if self.stream_options is None:
            return self.spark.read.schema(schema).parquet(
                f"{self.folder}/{name}.parquet"
            )
        # A plain streaming path must be a directory; a glob pattern can also match a single file.
        reader = self.spark.readStream.schema(schema).options(**self.stream_options)
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
