"""Helpers for building small source datasets and comparing results against reference SQL."""

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame

from stockledger.sources import feeds, folder

HUB = "100010001"
LONG_AGO = datetime(2020, 1, 1)

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "bigint": pyarrow.int64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "decimal(18,4)": pyarrow.decimal128(18, 4),
    "array<string>": pyarrow.list_(pyarrow.string()),
}
_SCHEMAS = {
    **{
        f.source_table: f"{f.source_schema}, {folder.HISTORY_SCHEMA}"
        for f in feeds.FEEDS
    },
    folder.USERS_TABLE: folder.USERS_SCHEMA,
    folder.REQUESTS_TABLE: folder.REQUESTS_SCHEMA,
}


def june_date(day: int) -> date:
    """Return the date for a day number relative to June 2025 (0 is May 31, 31 is July 1)."""
    return date(2025, 5, 31) + timedelta(day)


def at(day: int, hour: int = 12) -> datetime:
    return datetime.combine(june_date(day), time(hour))


class Shop:
    """Test data builder that buffers synthetic rows and writes them to a source directory.

    Days are day numbers passed to :func:`june_date`. A lot such as ``P1-A`` belongs to product
    ``P1``. Keyword arguments set additional columns by their warehouse names, or ``entered_at``
    and ``removed_at``.
    """

    def __init__(self, path: Path):
        self.path = path
        self._rows = defaultdict(list)
        self._requests = 0

    def add(self, feed: feeds.Feed, **values) -> "Shop":
        row = {name: values.pop(name, None) for name in folder.HISTORY_COLUMNS}
        row["entered_at"] = row["entered_at"] or values.get("txn_date") or LONG_AGO
        for field in feed.fields:
            value = values.pop(field.name, None)
            is_decimal = field.type.startswith("decimal") and value is not None
            row[field.source_name] = Decimal(str(value)) if is_decimal else value
        assert not values, f"{feed.table} has no {list(values)}"
        self._rows[feed.source_table].append(row)
        return self

    def store(self, code, name, **overrides):
        return self.add(feeds.STORES, store_code=code, store_name=name, **overrides)

    def product(self, barcode, category=None, sub_category=None, **overrides):
        return self.add(
            feeds.PRODUCTS,
            barcode=barcode,
            category=category,
            sub_category=sub_category,
            **overrides,
        )

    def price(self, lot, cpu, mrp, **overrides):
        return self.add(
            feeds.PRICES, **{**_lot_fields(lot), "cpu": cpu, "mrp": mrp, **overrides}
        )

    def line(self, fact: feeds.Fact, day, lot, qty, doc="D1", **overrides):
        # Default line prices are deliberately unrealistic, to expose metrics that use them by mistake.
        values = {
            fact.document: doc,
            fact.quantity: qty,
            "cpu": 999,
            "mrp": 999,
            **_lot_fields(lot),
        }
        return self.add(
            fact,
            **{**values, "txn_date": None if day is None else at(day), **overrides},
        )

    def purchase(self, day, store, lot, qty, **overrides):
        return self.line(feeds.PURCHASES, day, lot, qty, store_code=store, **overrides)

    def sale(self, day, store, lot, qty, returned=0, **overrides):
        return self.line(
            feeds.SALES, day, lot, qty, store_code=store, rtn_qty=returned, **overrides
        )

    def damage(self, day, store, lot, qty, **overrides):
        return self.line(feeds.DAMAGE, day, lot, qty, store_code=store, **overrides)

    def supplier_return(self, day, store, lot, qty, **overrides):
        return self.line(
            feeds.PURCHASE_RETURNS, day, lot, qty, store_code=store, **overrides
        )

    def count(self, day, store, lot, qty, **overrides):
        return self.line(
            feeds.ADJUSTMENTS, day, lot, qty, store_code=store, **overrides
        )

    def dispatch(self, day, from_store, to_store, lot, qty, **overrides):
        route = {"delivery_from": from_store, "delivery_to": to_store}
        return self.line(feeds.DISPATCHES, day, lot, qty, **route, **overrides)

    def receipt(self, day, from_store, to_store, lot, qty, **overrides):
        route = {"delivery_from": from_store, "delivery_to": to_store}
        return self.line(feeds.RECEIPTS, day, lot, qty, **route, **overrides)

    def user(self, user_id, stores=(), categories=(), admin=False, email=None):
        grants = {"store_codes": list(stores), "categories": list(categories)}
        row = {"user_id": user_id, "email": email, "is_admin": admin, **grants}
        self._rows[folder.USERS_TABLE].append(row)
        return self

    def request(self, kind, caller, user=None, day=31, copies=1, **overrides):
        self._requests += 1
        row = {
            "request_id": self._requests,
            "requested_at": at(day),
            "request_kind": kind,
        }
        row = {**row, "caller_id": caller, "user_id": user, **overrides}
        self._rows[folder.REQUESTS_TABLE] += [row] * copies
        return self

    def write(self) -> str:
        """Flush buffered rows to new Parquet files and return the source directory path."""
        for table_name, ddl in _SCHEMAS.items():
            table_dir = self.path / f"{table_name}.parquet"
            pending_rows = self._rows.pop(table_name, [])
            if pending_rows or not table_dir.exists():
                columns = (column.split(" ") for column in ddl.split(", "))
                schema = pyarrow.schema(
                    [(name, _ARROW_TYPES[dtype]) for name, dtype in columns]
                )
                table_dir.mkdir(parents=True, exist_ok=True)
                table = pyarrow.Table.from_pylist(pending_rows, schema)
                pyarrow.parquet.write_table(table, table_dir / f"{uuid4().hex}.parquet")
        return str(self.path)


def _lot_fields(lot: str | None) -> dict:
    return {"barcode": lot and lot.split("-")[0], "sal_barcode": lot}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(records) -> list[tuple]:
    """Sort tuples with nulls first. Floats are ignored in the sort key, as they may be inexact."""

    def sort_key(value):
        if value is None or isinstance(value, float):
            return (0,)
        return (
            (1, [sort_key(item) for item in value])
            if isinstance(value, list)
            else (1, value)
        )

    return sorted(records, key=lambda row: [sort_key(value) for value in row])


def connect_duckdb(source_dir) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the source tables registered as views."""
    conn = duckdb.connect(config={"threads": 4})
    for table_name in _SCHEMAS:
        path = Path(source_dir) / f"{table_name}.parquet"
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, source_dir) -> None:
    """Assert that the DataFrame has the same columns and rows as the query, including duplicates.

    Floats are compared with a tolerance; all other values must match exactly.
    """
    sql_result = connect_duckdb(source_dir).sql(sql)
    assert result_df.columns == sql_result.columns
    actual = rows(result_df)
    expected = sort_rows(sql_result.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, 1e-9) if type(v) is float else v for v in expected_row
            )
