"""Date-ordered window specifications and row frames."""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``txn_date``."""
    return Window.partitionBy(*keys).orderBy("txn_date")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows in the partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
