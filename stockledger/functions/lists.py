"""Expressions on array columns where null matches everything and an empty array matches nothing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)


def distinct_items(items: Column | str) -> Column:
    """Return the distinct non-null items in ascending order. A null array stays null."""
    return sort_array(array_except(items, _wildcard()))


def null_if_empty(items: Column) -> Column:
    """Convert an empty array to null, so that having no grants means unrestricted access."""
    return when(size(items) > 0, items)


def restrict_to_allowed(requested: str, allowed: str) -> Column:
    """Filter the requested items by an allowlist.

    If either array is null, return the other unchanged. Otherwise return the requested items
    that are allowed, sorted and with duplicates preserved.
    """
    granted = F.filter(requested, lambda item: array_contains(allowed, item))
    return when(
        isnotnull(requested) & isnotnull(allowed), sort_array(granted)
    ).otherwise(coalesce(requested, allowed))


def filter_join_keys(items: Column | str) -> Column:
    """Return a filter array's join keys: its distinct items, or the null wildcard if it is null.

    Exploding this on one side and :func:`value_join_keys` on the other turns "the array is null or
    contains the value" into a null-safe equi-join in which each pair of rows matches at most once.
    """
    return coalesce(distinct_items(items), _wildcard())


def value_join_keys(value: str) -> Column:
    """Return a value's join keys: the value itself and the null wildcard."""
    return when(isnull(value), _wildcard()).otherwise(array(value, lit(None)))


def _wildcard() -> Column:
    return expr("array(CAST(NULL AS string))")
