"""Date expressions. Business time is timezone-naive, so none depend on the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, trunc


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would shift it by the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")


def dated_on_or_before(as_of: date) -> Column:
    """Check whether ``txn_date`` is on or before ``as_of``. Null dates do not match."""
    return expr(f"txn_date <= DATE '{as_of.isoformat()}'")


def dated_in_last(days: int, as_of: date) -> Column:
    """Check whether ``txn_date`` is in the last ``days`` days, up to and including ``as_of``."""
    return col("txn_date").between(as_of - timedelta(days - 1), as_of)


def txn_month() -> Column:
    """Truncate ``txn_date`` to the first day of its month, aliased as ``month``."""
    return trunc("txn_date", "month").alias("month")


def days_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days in a date range, including both endpoints."""
    return (datediff(end_date, start_date) + 1).cast("bigint")


def month_ends(as_of: date, count: int) -> list[date]:
    """Return the latest ``count`` month-end dates on or before ``as_of``, oldest first."""
    end_dates = []
    first_of_month = (as_of + timedelta(1)).replace(day=1)
    for _ in range(count):
        end_dates.append(first_of_month - timedelta(1))
        first_of_month = end_dates[-1].replace(day=1)
    return end_dates[::-1]
