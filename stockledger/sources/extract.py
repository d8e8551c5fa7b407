"""Extract source data and conform it to the warehouse schemas."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockledger.sources.feeds import FIRST_BUSINESS_DAY, Fact, Feed, Master


class Source(Protocol):
    """Interface for reading feeds with their source column names."""

    spark: SparkSession

    @property
    def tables_at_once(self) -> int | None:
        """Maximum number of feeds to read concurrently, or None for no limit."""

    def rows(self, feed: Feed) -> DataFrame:
        """Read all rows of a feed."""

    def rows_since(self, fact: Fact, cutoff: date) -> DataFrame:
        """Read lines with a non-null business timestamp on or after ``cutoff``."""


@runtime_checkable
class GroupingSource(Protocol):
    """A source that supports aggregate pushdown on master tables, to avoid fetching every row."""

    def repeated_keys(self, master: Master) -> DataFrame:
        """Return each duplicated non-null ``key_value`` with its ``row_count``."""

    def folded_rows(self, master: Master) -> DataFrame:
        """Return the equivalent of :func:`deduplicate_by_key`, with source column names."""


class Tables:
    """The ten warehouse tables, indexed by feed, as in ``tables[SALES]``.

    Tables are loaded lazily on first access, so a job only opens the ones it reads.
    """

    def __init__(self, loader: Callable[[Feed], DataFrame]):
        self._read = cache(loader)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._read(feed)


def conform_to_schema(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Rename source columns and cast them to the warehouse types, preserving nulls."""
    cast_exprs = (f"CAST({f.source_name} AS {f.type}) AS {f.name}" for f in feed.fields)
    return df.selectExpr(*cast_exprs, *keep)


def deduplicate_by_key(df: DataFrame, master: Master) -> DataFrame:
    """Return one row per key using each column's maximum, which may mix values across rows."""
    max_exprs = (
        F.max(name).alias(name) for name in master.columns if name != master.key
    )
    return df.groupBy(master.key).agg(*max_exprs).select(*master.columns)


def extract_master(source: Source, master: Master) -> DataFrame:
    """Extract a full master table for staging. Only the price list is deduplicated."""
    if master.may_repeat and isinstance(source, GroupingSource):
        return conform_to_schema(source.folded_rows(master), master)
    df = conform_to_schema(source.rows(master), master)
    return deduplicate_by_key(df, master) if master.may_repeat else df


def extract_fact(
    source: Source,
    fact: Fact,
    cutoff: date = FIRST_BUSINESS_DAY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract fact lines on or after ``cutoff`` for staging, including invalid ones."""
    return conform_to_schema(source.rows_since(fact, cutoff), fact, keep)


def is_complete(feed: Feed) -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in feed.required))


def load_tables(source: Source, keep: Sequence[str] = ()) -> Tables:
    """Build the warehouse tables directly from a source, without persisting them.

    Data that would fail refresh validation is cleaned instead: master tables are deduplicated by
    key, and rows missing a required value are dropped. ``keep`` lists extra source columns to
    retain in the fact tables.
    """

    def load_feed(feed: Feed) -> DataFrame:
        if isinstance(feed, Master):
            return deduplicate_by_key(
                conform_to_schema(source.rows(feed), feed), feed
            ).filter(is_complete(feed))
        return extract_fact(source, feed, keep=keep).filter(is_complete(feed))

    return Tables(load_feed)
