"""Skew-resistant lookup joins against master data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnotnull, lit, pmod, sequence

from stockledger.functions.lists import value_join_keys, filter_join_keys

# Number of salt values used to distribute rows that match the same catalog entry.
SALT_BUCKETS = 32


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise it splits skewed partitions across
    tasks, but only when both sides come directly from a shuffle, and a table just grouped by the
    join key is normally joined without one. A null-safe join forces a shuffle on both sides. It
    also matches null keys to each other, if the lookup has any.
    """
    aliases = {name: f"found_{name}" for name in key}
    condition = " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    return df.join(lookup.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that neither side is collected to the driver for broadcast.

    Spark estimates each side from its file size and does not account for exploded arrays.
    Repetitive rows can therefore look small on disk but take hundreds of times as much memory.
    """
    return df.hint("merge")


def with_match_flag(
    df: DataFrame, column: str, known_values: DataFrame, flag: str
) -> DataFrame:
    """Flag whether ``column`` is in ``known_values``, which must be distinct and non-null."""
    lookup = known_values.toDF(column).withColumn(flag, lit(True))
    return skew_safe_join(df, lookup, [column], "left").withColumn(
        flag, isnotnull(flag)
    )


def join_on_key_list(
    df: DataFrame, row_id: str, list_column: str, catalog: DataFrame, key: str
) -> DataFrame:
    """Join each row to the catalog entries whose ``key`` is in its list. A null list matches all.

    A catalog, such as the stores table, has few keys and most rows reference the same ones. The
    join is therefore salted by ``row_id`` to avoid skew when the catalog is not broadcast.
    """
    salted = df.withColumn("salt", pmod(F.hash(row_id), lit(SALT_BUCKETS)))
    exploded = salted.withColumn("wanted", explode(filter_join_keys(list_column)))
    salted_catalog = catalog.withColumn(
        "offered", explode(value_join_keys(key))
    ).withColumn("offered_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1))))
    matched = exploded.join(
        salted_catalog, expr("wanted <=> offered AND salt = offered_salt")
    )
    return matched.drop(list_column, "wanted", "offered", "salt", "offered_salt")
