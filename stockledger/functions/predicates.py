"""Row predicates for optional filter lists, document status and code search."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, trim, upper

# An optional filter: None keeps every row, and an empty list keeps none.
Codes = Sequence[str | None] | None


def is_listed(column: str, codes: Codes) -> Column:
    """Check whether a column passes an optional filter. Nulls in the list or column never match."""
    if codes is None:
        return lit(True)
    if isinstance(codes, str):
        raise TypeError(
            f"the filter on {column} must be a list, not the text {codes!r}"
        )
    return col(column).isin([code for code in codes if code is not None])


def normalized_status() -> Column:
    """Uppercase ``status`` and trim surrounding spaces. Tabs are not trimmed."""
    return upper(trim("status"))


def status_is_not(statuses: Sequence[str]) -> Column:
    """Check whether the normalized status is null or not in ``statuses``."""
    return isnull("status") | ~normalized_status().isin(list(statuses))


def contains_search(columns: Iterable[str], search: str | None) -> Column:
    """Check whether any column contains ``search``, ignoring case. Empty or None matches all rows.

    As in SQL ``LIKE``, ``_`` matches one character and ``%`` matches any sequence of characters.
    A backslash escapes the next character.
    """
    if not search:
        return lit(True)
    # Spark rejects a backslash before an ordinary character, so strip these redundant escapes.
    pattern = re.sub(r"(\\[%_\\])|\\", lambda match: match[1] or "", f"%{search}%")
    return reduce(or_, (col(column).ilike(pattern) for column in columns))
