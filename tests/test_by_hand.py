"""Test jobs on a small synthetic retail chain against manually calculated results.

Day offsets are relative to June (day 0 is 31 May), and reports are as of day 30.
"""

from datetime import date

import pytest

from stockledger.plans.catalog import ready_made_jobs
from stockledger.plans.defaults import ADMINISTRATOR as ADMIN
from stockledger.plans.defaults import AREA_MANAGER as MANAGER
from tests.support import HUB, Shop, at, sort_rows, june_date, rows

JANUARY = date(2025, 1, 1)
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
NEW_YEAR_DAY_OFFSET = -150


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    shop = (
        Shop(tmp_path_factory.mktemp("chain"))
        .store(HUB, "Hub")
        .store("S1", "One")
        .store("S2", "Two")
    )
    shop.product("P", "Toys", "Cars").product("R", None, "Odd", entered_at=at(3))
    shop.product("Q", "Home", "Mugs", removed_at=at(3)).product(
        "Q", "Home", "Cups", entered_at=at(3)
    )
    shop.price("P-A", 2, 3).price("P-A", 2, 3).price("Q-A", 10, None).price(
        "Q-A", None, 20
    )

    # The hub buys 20 of P, returns 2, and dispatches 10 to S1 and 3 to S2. Closing stock: 5.
    shop.purchase(-10, HUB, "P-A", 20, cpu=1).purchase(
        4, HUB, "P-A", 9, cpu=7, status=" pending"
    )
    shop.supplier_return(-9, HUB, "P-A", 2, status="rejeted")
    shop.dispatch(-8, HUB, "S1", "P-A", 10, doc="T1").dispatch(
        28, HUB, "S2", "P-A", 3, doc="T2"
    )
    # S1 receives 8, sells 3 (late-arriving) and a net 6, and adjusts by +3. Closing stock: 2.
    shop.receipt(-5, HUB, "S1", "P-A", 8, doc="T1").sale(
        -1, "S1", "P-A", 3, mrp=3, entered_at=at(2)
    )
    shop.sale(5, "S1", "P-A", 7, returned=1, mrp=4).count(9, "S1", "P-A", 3)
    # S2 buys 4 of Q on 1 January. One is damaged on 1 April, but not recorded until June.
    shop.purchase(NEW_YEAR_DAY_OFFSET, "S2", "Q-A", 4).damage(
        -60, "S2", "Q-A", 1, entered_at=at(10)
    )
    # Sales for a store and lot missing from the master data, one dated after the report date.
    shop.sale(29, "s1", "X-A", 1).sale(31, "s1", "X-A", 1)

    shop.user(ADMIN, categories=["Gone"], admin=True).user(
        MANAGER, ["S1", "S9"], ["Toys"]
    )
    shop.request("report", ADMIN, categories=["Home", None], copies=2)
    shop.request("report", MANAGER).request("report", MANAGER, categories=["Home"])
    return shop.request("report", "nobody").write()


def close_to(value):
    return pytest.approx(value, 1e-9)


# Job name -> (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "lifetime_sales": ("", [("S1", "P", "P-A", 9), ("s1", "X", "X-A", 1)]),
    "store_history": ("", [(HUB, "P"), ("S1", "P"), ("S2", "Q"), ("s1", "X")]),
    "running_balance": (
        "store_code txn_date net_qty running_balance prev_balance next_txn_date next_balance",
        [
            (HUB, june_date(-10), 20, 20, None, june_date(-9), 18),
            (HUB, june_date(-9), -2, 18, 20, june_date(-8), 8),
            (HUB, june_date(-8), -10, 8, 18, june_date(28), 5),
            (HUB, june_date(28), -3, 5, 8, None, None),
            ("S1", june_date(-5), 8, 8, None, june_date(-1), 5),
            ("S1", june_date(-1), -3, 5, 8, june_date(5), -1),
            ("S1", june_date(5), -6, -1, 5, june_date(9), 2),
            ("S1", june_date(9), 3, 2, -1, None, None),
            ("S2", JANUARY, 4, 4, None, june_date(-60), 3),
            ("S2", june_date(-60), -1, 3, 4, None, None),
            ("s1", june_date(29), -1, -1, None, None, None),
        ],
    ),
    "stock_valuation": (
        "store_code barcode on_hand_cost_value pending_cost_value gross_sal_value",
        [
            (HUB, "P", 10, 0, 15),
            ("S1", "P", 4, 4, 12),
            ("S2", "P", 0, 6, 9),
            ("S2", "Q", 30, 0, 60),
            ("s1", "X", None, None, None),
        ],
    ),
    "category_rollup": (
        "level_name category sub_category product_count gross_stock_qty gross_cost_value",
        [
            ("category", "Home", None, 1, 3, 30),
            ("category", "Toys", None, 1, 9, 18),
            ("sub_category", "Home", "Cups", 1, 3, 30),
            ("sub_category", "Toys", "Cars", 1, 9, 18),
            ("total", None, None, 2, 12, 48),
        ],
    ),
    "user_store_reports": (
        "user_id store_name on_hand_stock_qty pending_stock_qty lt_sale_qty",
        [
            (ADMIN, "Hub", 5, 0, 0),
            (ADMIN, "One", 2, 2, 9),
            (ADMIN, "Two", 3, 0, 0),
            (MANAGER, "One", 2, 2, 9),
        ],
    ),
    "product_master": (
        "barcode sub_category change_kind",
        [("P", "Cars", "same"), ("Q", "Cups", "changed"), ("R", "Odd", "new")],
    ),
    "orphan_codes": (
        "",
        [
            ("lot", "X-A", 2, june_date(29), june_date(31), -2),
            ("product", "X", 2, june_date(29), june_date(31), -2),
            ("store", "s1", 2, june_date(29), june_date(31), -2),
        ],
    ),
    "unreported_stock": (
        "",
        [
            ("S2", "P", "P-A", "no_history", 0, 3),
            ("s1", "X", "X-A", "unknown_store", -1, 0),
        ],
    ),
    "status_summary": (
        "",
        [
            ("purchase_rcv_details", None, 2, 24, True),
            ("purchase_rcv_details", "PENDING", 1, 9, False),
            ("purchase_return_details", "REJETED", 1, 2, True),
            ("store_delivery_details", None, 2, 13, True),
            ("store_delivery_receive", None, 1, 8, True),
            ("store_dml", None, 1, 1, True),
        ],
    ),
    "price_conflicts": ("", [("Q-A", 2, 1, 10, 20, 10, 20, True)]),
    "stock_restatement": (
        "",
        [("S1", "P", "P-A", 8, 5, -3), ("S2", "Q", "Q-A", 4, 3, -1)],
    ),
    "late_changes_missed": (
        "",
        [("store_dml", "D1", june_date(-60), "S2", "Q", "Q-A", 1, None, 1, 0)],
    ),
    "stale_grants": (
        "",
        [
            (ADMIN, "category", ["Gone"], "sees_all_categories"),
            (MANAGER, "store", ["S9"], "none"),
        ],
    ),
    "access_listing": (
        "",
        [
            (ADMIN, ADMIN, "category", "Gone"),
            (ADMIN, MANAGER, "category", "Toys"),
            (ADMIN, MANAGER, "store", "S1"),
            (ADMIN, MANAGER, "store", "S9"),
            (MANAGER, MANAGER, "category", "Toys"),
            (MANAGER, MANAGER, "store", "S1"),
            (MANAGER, MANAGER, "store", "S9"),
        ],
    ),
    "user_categories": (
        "",
        [(ADMIN, "Home", 1), (ADMIN, "Toys", 2), (MANAGER, "Toys", 1)],
    ),
    "user_sub_categories": (
        "",
        [
            (ADMIN, "Cars", 1),
            (ADMIN, "Cups", 2),
            (ADMIN, "Odd", 3),
            (MANAGER, "Cars", 1),
        ],
    ),
    "sub_categories_for_request": ("", [(1, "Cups", 1), (2, "Cars", 1)]),
    "transit_ageing": ("", [("S1", "31-90", 1, 2, 4), ("S2", "0-7", 1, 3, 6)]),
    "receipt_exceptions": (
        "",
        [
            ("T1", "S1", "P", "P-A", 10, 8, "short"),
            ("T2", "S2", "P", "P-A", 3, None, "not_received"),
        ],
    ),
    "route_lead_times": (
        "",
        [(HUB, "S1", 1, 1, 3.0, 3, 3), (HUB, "S2", 1, 0, None, None, None)],
    ),
    "negative_stock_spells": (
        "",
        [
            ("S1", "P", "P-A", june_date(5), june_date(8), -1, False),
            ("s1", "X", "X-A", june_date(29), june_date(30), -1, True),
        ],
    ),
    "dead_stock": ("", [("S2", "Q", 3, None, 30)]),
    "rolled_forward_stock": (
        "",
        [
            (HUB, "P", "P-A", 5),
            ("S1", "P", "P-A", 2),
            ("S2", "Q", "Q-A", 3),
            ("s1", "X", "X-A", -1),
        ],
    ),
    "monthly_stock_statement": (
        "",
        [
            (HUB, "P", MAY, 0, 20, 0, 0, 0, -10, 0, -2, 8),
            (HUB, "P", JUNE, 8, 0, 0, 0, 0, -3, 0, 0, 5),
            ("S1", "P", MAY, 0, 0, 8, -3, 0, 0, 0, 0, 5),
            ("S1", "P", JUNE, 5, 0, 0, -6, 3, 0, 0, 0, 2),
            ("S2", "Q", JANUARY, 0, 4, 0, 0, 0, 0, 0, 0, 4),
            ("S2", "Q", june_date(-60), 4, 0, 0, 0, 0, 0, -1, 0, 3),
            ("s1", "X", JUNE, 0, 0, 0, -1, 0, 0, 0, 0, -1),
        ],
    ),
    # Day-weighted balances: the hub 20 + 18 + 8 * 36 + 5 * 3, S1 8 * 4 + 5 * 6 + 2 * 22, and S2
    # 4 * 90 + 3 * 91.
    "stock_turnover": (
        "",
        [
            (HUB, "Toys", 0, close_to(341 / 181), 0),
            ("S1", "Toys", 9, close_to(106 / 181), close_to(9 * 181 / 106)),
            ("S2", "Home", 0, close_to(633 / 181), 0),
        ],
    ),
    "days_of_cover": (
        "",
        [
            (HUB, "P", 5, 0, 0, None),
            ("S1", "P", 2, 2, 6, close_to(4 * 28 / 6)),
            ("S2", "P", 0, 3, 0, None),
            ("S2", "Q", 3, 0, 0, None),
            ("s1", "X", -1, 0, 1, 0),
        ],
    ),
    "sell_through": (
        "",
        [
            ("P", "P-A", june_date(-10), 18, 9, 0.5, june_date(5)),
            ("Q", "Q-A", JANUARY, 4, 0, 0, None),
        ],
    ),
    "shrinkage": (
        "",
        [("S1", JUNE, 0, 0, 3, -6, 0), ("S2", june_date(-60), 1, 0, 0, 10, 0)],
    ),
    "margin_at_last_cost": (
        "",
        [
            ("S1", MAY, 1, 0, 9, 3, 6),
            ("S1", JUNE, 1, 0, 24, 6, 18),
            ("s1", JUNE, 1, 1, 0, 0, 0),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, chain, name):
    columns, expected = EXPECTED[name]
    assert rows(ready_made_jobs()[name](spark, chain), *columns.split()) == expected


def test_overlap_sizing_counts_missed_changes_per_window(spark, chain):
    sizing_df = ready_made_jobs()["overlap_sizing"](spark, chain)
    late_damage = [("store_dml", days, 1, 1, 70) for days in (1, 7, 30)]
    assert sizing_df.count() == 35
    assert rows(sizing_df.filter("missed_count > 0")) == sort_rows(
        [("sale", 1, 4, 1, 3), *late_damage]
    )
