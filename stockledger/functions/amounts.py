"""Exact decimal arithmetic on quantities and monetary values.

Spark silently reduces the scale when a result would exceed 38 digits of precision. These helpers
cast their operands to a lower precision first, so a result is either exact or an overflow error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when, zeroifnull

AMOUNT = "decimal(18,4)"  # a line-level quantity or price
QUANTITY = "decimal(19,4)"  # a summed quantity: the widest type whose product with a price is exact
VALUE = "decimal(38,8)"  # a quantity times a price
_VALUE_OPERAND = "decimal(37,8)"  # leaves one digit for the carry of an addition


def _to_column(column: Column | str) -> Column:
    return expr(column) if isinstance(column, str) else column


def quantity(column: Column | str) -> Column:
    """Cast a column or SQL expression to the ``QUANTITY`` type."""
    return _to_column(column).cast(QUANTITY)


def total_quantity(column: Column | str) -> Column:
    """Sum a quantity column, returning 0 for empty or all-null input."""
    return quantity(zeroifnull(F.sum(_to_column(column))))


def value_at_price(qty: Column | str, price: Column | str) -> Column:
    """Multiply a quantity by a unit price without rounding. Return null if the price is null."""
    return quantity(qty) * _to_column(price)


def total_value(column: Column | str) -> Column:
    """Sum a value column, returning 0 for empty or all-null input."""
    return zeroifnull(F.sum(_to_column(column))).cast(VALUE)


def add_values(left: Column | str, right: Column | str) -> Column:
    """Add two values, preserving all eight decimal places."""
    return _to_column(left).cast(_VALUE_OPERAND) + _to_column(right).cast(
        _VALUE_OPERAND
    )


def subtract_values(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left``, preserving all eight decimal places."""
    return _to_column(left).cast(_VALUE_OPERAND) - _to_column(right).cast(
        _VALUE_OPERAND
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator`` is positive."""
    denominator = _to_column(denominator)
    return when(
        denominator > 0,
        _to_column(numerator).cast("double") / denominator.cast("double"),
    )
