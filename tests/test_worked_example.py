"""Tests against hand-calculated results for a small retail chain, as of June 20."""

import pytest

from stockledger.operators import cycles, reports
from stockledger.operators.ledger import stock_ledger
from stockledger.operators.positions import stock_position
from stockledger.operators.reports import Scope
from stockledger.operators.valuation import VALUE_MEASURES
from stockledger.plans.inputs import load_source_tables
from tests.support import Shop, june_date, rows

AS_OF = june_date(20)
SCOPE = Scope(hub="W")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    shop = Shop(tmp_path_factory.mktemp("example"))
    shop.store("W", "Central").store("S1", "North").store("S2", "South")
    shop.product("P1", "Toys", "Cars", user_barcode="U-100", item_name="Racer")
    shop.product("P2", "Home", "Cups", user_barcode="U-200", item_name="Mug")
    shop.price("P1-A", 10, 15).price("P1-B", 12, 20)
    shop.purchase(1, "W", "P1-A", 100).purchase(2, "W", "P1-A", 50, status=" pending ")
    shop.purchase(8, "S1", "P1-B", 5).purchase(5, "S1", "P2-A", 8).purchase(
        5, "S9", "P1-A", 7
    )
    shop.dispatch(3, "W", "S1", "P1-A", 20, doc="TR1", status="Pending")
    shop.dispatch(4, "W", "S1", "P1-A", 9, doc="TR2", status="rejected")
    shop.dispatch(15, "W", "S2", "P1-A", 6, doc="TR3")
    shop.dispatch(16, "S1", "W", "P2-A", 3, doc="TR4")
    shop.dispatch(17, "W", "S1", "P1-A", 4, doc="TR5")
    shop.receipt(5, "W", "S1", "P1-A", 15, doc="TR1", status="REJECTED")
    shop.receipt(18, "W", "S1", "P1-A", 6, doc="TR5")
    shop.receipt(25, "W", "S2", "P1-A", 6, doc="TR3")
    shop.sale(10, "S1", "P1-A", 15).sale(12, "S1", "P1-B", 6, returned=1).sale(
        20, "S1", "P1-A", 2
    )
    shop.damage(6, "W", "P1-A", 1, status="PENDING").damage(
        6, "W", "P1-A", 2, status="REJECTED"
    )
    shop.supplier_return(7, "W", "P1-A", 4)
    shop.count(9, "W", "P1-A", -2).count(20, "W", "P1-A", 1).count(
        None, "W", "P1-A", 99
    )
    return load_source_tables(spark, shop.write())


def test_stock_position(tables):
    assert rows(stock_position(tables, AS_OF, hub="W")) == [
        ("S1", "P1", "P1-A", 6, 4, 5, True, True),
        ("S1", "P1", "P1-B", 0, 0, 0, True, True),
        ("S1", "P2", "P2-A", 5, 5, 0, True, True),
        ("S2", "P1", "P1-A", 0, 0, 6, False, False),
        ("S9", "P1", "P1-A", 7, 7, 0, True, True),
        ("W", "P1", "P1-A", 63, 64, 0, True, True),
        ("W", "P2", "P2-A", 0, 0, 3, False, True),
    ]


def test_stock_cycles_for_single_store(tables):
    cycles_df = cycles.stock_cycles(stock_ledger(tables), AS_OF, stores=["S1", None])
    assert rows(cycles_df, "sal_barcode", "cycle_start", "cycle_end") == [
        ("P1-A", june_date(5), june_date(10)),
        ("P1-A", june_date(18), june_date(20)),
        ("P1-B", june_date(8), june_date(12)),
        ("P2-A", june_date(5), june_date(20)),
    ]


def test_store_report_is_sorted(tables):
    assert reports.store_report(tables, AS_OF, SCOPE).collect() == [
        ("Central", 63, 64, 3, 67, 0, 630, 640, 0, 640, 945, 960, 0, 960),
        ("North", 11, 9, 5, 14, 22, 60, 40, 50, 90, 90, 60, 75, 135),
    ]


def test_product_report_counts_overlapping_days_once_and_leaves_unpriced_values_null(
    tables,
):
    report = reports.product_report(tables, AS_OF, SCOPE).collect()
    assert [(row.store_name, row.barcode, row.stock_age_days) for row in report] == [
        ("Central", "P1", 20),
        ("Central", "P2", None),
        ("North", "P1", 11),
        ("North", "P2", 16),
    ]
    unpriced_rows = [row for row in report if row.barcode == "P2"]
    assert {row[name] for row in unpriced_rows for name in VALUE_MEASURES} == {None}


def test_lot_report_is_sorted(tables):
    report = reports.lot_report(tables, AS_OF, SCOPE, search="").collect()
    assert [
        (r.store_name, r.sal_barcode, r.lt_sale_qty, r.stock_age_days) for r in report
    ] == [
        ("Central", "P1-A", 0, 20),
        ("Central", "P2-A", 0, None),
        ("North", "P1-A", 17, 9),
        ("North", "P1-B", 5, 5),
        ("North", "P2-A", 0, 16),
    ]


@pytest.mark.parametrize(("search", "found"), [("u-1", 3), ("p1_a", 2), ("racer", 0)])
def test_search_matches_codes_but_not_names(tables, search, found):
    assert reports.lot_report(tables, AS_OF, SCOPE, search).count() == found
