"""Tests for report edge cases that produce plausible but incorrect numbers if mishandled."""

from decimal import Decimal

import pytest

from stockledger.operators import reports
from stockledger.operators.reports import Scope
from stockledger.plans.inputs import load_source_tables
from stockledger.plans.reports.jobs import requested_store_reports
from tests.support import HUB, Shop, june_date, rows

AS_OF = june_date(10)


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    shop = Shop(tmp_path_factory.mktemp("reports"))
    shop.store("S1", "One").store("S2", "Two")
    shop.store("N1", "North").store("N2", "North").store("N3", "North")
    for barcode in ("SPLIT", "TWIN", "FLASH", "MIXED", "SIBLING", "EXACT", "ZERO"):
        shop.product(barcode, barcode.lower())
    shop.purchase(1, "S2", "SPLIT-A", 1).dispatch(2, HUB, "S1", "SPLIT-A", 10)
    shop.dispatch(2, HUB, "S2", "SPLIT-A", 10).receipt(3, HUB, "S1", "SPLIT-A", 10)
    shop.purchase(1, "N1", "TWIN-A", 3).purchase(6, "N2", "TWIN-A", 4)
    shop.purchase(4, "S1", "FLASH-A", 5).sale(4, "S1", "FLASH-A", 5)
    shop.count(1, "S1", "MIXED-A", 5).count(1, "S1", "MIXED-B", -9)
    shop.sale(1, "S1", "SIBLING-A", 1).dispatch(9, HUB, "S1", "SIBLING-B", 2)
    shop.purchase(1, "S1", "EXACT-A", 1.2345).price(
        "EXACT-A", 1.2345, None, barcode="OTHER"
    )
    shop.count(1, "S1", "ZERO-A", 0)
    shop.user("boss").user("clerk", stores=["S2"])
    for caller, stores in (
        ("boss", None),
        ("boss", ["S2"]),
        ("clerk", None),
        ("boss", []),
    ):
        shop.request(
            "report", caller, as_of_date=AS_OF, store_codes=stores, categories=["split"]
        )
    return shop.write()


@pytest.fixture(scope="module")
def tables(spark, source_dir):
    return load_source_tables(spark, source_dir)


@pytest.fixture(scope="module")
def product_rows(tables):
    report = reports.product_report(tables, AS_OF).collect()

    def get_rows(barcode, *columns):
        return [
            tuple(row[name] for name in columns)
            for row in report
            if row.barcode == barcode
        ]

    return get_rows


def test_same_day_sellout_has_history_and_null_stock_age(product_rows):
    assert product_rows("FLASH", "on_hand_stock_qty", "stock_age_days") == [(0, None)]


def test_zero_quantity_line_does_not_count_as_history(product_rows):
    assert product_rows("ZERO") == []


def test_negative_lot_does_not_cancel_stock_age_of_positive_lot(product_rows):
    assert product_rows("MIXED", "on_hand_stock_qty", "stock_age_days") == [(-4, 10)]


def test_values_are_unrounded_and_prices_join_on_lot_only(product_rows):
    values = product_rows("EXACT", "gross_cost_value", "gross_sal_value")
    assert values == [(Decimal("1.52399025"), None)]


def test_stores_with_same_name_share_total_but_keep_own_stock_age(product_rows):
    actual = product_rows("TWIN", "on_hand_stock_qty", "stock_age_days")
    assert sorted(actual, key=str) == [(7, 10), (7, 5), (7, None)]


@pytest.mark.parametrize(
    ("scope", "pending"),
    [(Scope(stores=["S2"]), 10), (Scope(allowed_stores=["S2"]), 0)],
)
def test_store_filter_excludes_other_stores_receipts_but_grant_does_not(
    tables, scope, pending
):
    report = reports.store_report(tables, AS_OF, scope)
    assert rows(report, "store_name", "pending_stock_qty") == [("Two", pending)]


def test_filters_and_grants_apply_independently_per_request(spark, source_dir):
    reports_df = requested_store_reports(spark, source_dir)
    assert rows(
        reports_df, "request_id", "store_name", "pending_stock_qty", "gross_cost_value"
    ) == [
        (1, "One", 0, None),
        (1, "Two", 0, None),
        (2, "Two", 10, None),
        (3, "Two", 0, None),
    ]


def test_request_counts_receipts_for_listed_stores_only(spark, tmp_path):
    shop = Shop(tmp_path).product("P").user("boss").store("S1", "One")
    shop.purchase(1, "S1", "P-A", 1).dispatch(2, HUB, "S1", "P-A", 10)
    for day, store, qty in ((3, "S1", 1), (4, "S2", 2), (5, "S3", 4), (6, "S4", 8)):
        shop.receipt(day, HUB, store, "P-A", qty)
    cases = [
        (10, None, 0),
        (10, ["S1"], 9),
        (10, ["S1", "S9"], 9),
        (10, ["S1", "S3"], 5),
        (10, ["S3", "S2", None, "S2", "S1"], 3),
        (10, ["S1", "S3", "S4"], 0),
        (4, ["S1", "S2", "S3"], 7),
        (1, ["S1", "S2"], 0),
    ]
    for day, stores, _ in cases:
        shop.request("report", "boss", as_of_date=june_date(day), store_codes=stores)
    reports_df = requested_store_reports(spark, shop.write())
    expected = [
        (request_id, pending) for request_id, (*_, pending) in enumerate(cases, start=1)
    ]
    assert rows(reports_df, "request_id", "pending_stock_qty") == expected


def test_search_keeps_lot_whose_history_comes_from_filtered_out_lot(tables):
    report = reports.lot_report(tables, AS_OF, search="sibling-b")
    assert rows(report, "sal_barcode", "pending_stock_qty") == [("SIBLING-B", 2)]


@pytest.mark.parametrize("scope", [Scope(stores=[]), Scope(sub_categories=[None])])
def test_empty_or_null_only_filter_returns_no_rows(tables, scope):
    assert reports.store_report(tables, AS_OF, scope).isEmpty()
