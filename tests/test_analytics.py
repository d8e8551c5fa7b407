"""Test the analytics jobs against hand-calculated results."""

import pytest

from stockledger.analytics.periods import read_ledger_history, write_snapshots
from stockledger.plans.analytics import jobs
from stockledger.sources.folder import FolderSource
from stockledger.sources.warehouse import Warehouse
from tests.support import Shop, at, june_date, rows


@pytest.fixture
def shop(tmp_path):
    return Shop(tmp_path / "source")


def test_moving_average_cost_stays_accurate_over_long_history(spark, shop):
    on_hand_qty, avg_cost, expected = 0, 0.0, []
    for day in range(-1500, 1):
        cost = day % 7 + 1
        shop.purchase(day, "S", "P-A", 9, cpu=cost).sale(
            day, "S", "P-A", on_hand_qty + 8
        )
        avg_cost = (on_hand_qty * avg_cost + 9 * cost) / (on_hand_qty + 9)
        on_hand_qty = 1
        expected.append(avg_cost)
    actual = rows(jobs.moving_average_cost(spark, shop.write()), "txn_date", "avg_cost")
    assert [cost for _, cost in actual] == pytest.approx(expected, 1e-12)


def test_abc_class_boundaries_are_exact(spark, shop):
    for barcode, revenue in {"A": 80, "B": 15, "C": 2.5, "D": 2.5, "E": -1}.items():
        shop.sale(1, "S", barcode, 1, mrp=revenue)
    classes = rows(
        jobs.abc_classes(spark, shop.write()), "revenue_rank", "barcode", "abc_class"
    )
    assert classes == [(1, "A", "A"), (2, "B", "B"), (3, "C", "C"), (4, "D", "C")]


def test_rebalancing_fills_largest_shortfall_from_largest_surplus(spark, shop):
    for store, surplus in {"G1": 6, "G2": 4, "G3": 4}.items():
        shop.store(store, store).purchase(1, store, "P-A", surplus)
    for store, demand in {"T1": 10, "T2": 7}.items():
        shop.store(store, store).purchase(1, store, "P-A", demand).sale(
            20, store, "P-A", demand
        )
    shop.purchase(1, "unlisted", "P-A", 100)
    assert rows(jobs.rebalancing_plan(spark, shop.write()).drop("barcode")) == [
        ("G1", "T1", 6),
        ("G2", "T1", 4),
        ("G3", "T2", 4),
    ]


def test_next_day_restock_creates_no_stockout_period(spark, shop):
    shop.purchase(-30, "S", "P-A", 3).sale(-20, "S", "P-A", 1).sale(-19, "S", "P-A", 1)
    shop.sale(5, "S", "P-A", 1).purchase(6, "S", "P-B", 4).sale(8, "S", "P-B", 4)
    assert rows(jobs.stock_out_gaps(spark, shop.write())) == [
        ("S", "P", june_date(9), june_date(30), 22, False, 6)
    ]


def test_stock_without_matching_inflow_falls_in_oldest_age_bucket(spark, shop):
    shop.purchase(0, "S", "P-A", 2).purchase(-1, "S", "P-A", 3).sale(20, "S", "P-A", -4)
    assert rows(jobs.fifo_stock_ageing(spark, shop.write())) == [
        ("S", "P", "P-A", 9, 2, 3, 0, 4)
    ]


def test_snapshot_rewrite_overwrites_only_target_date(spark, shop, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    ledger = read_ledger_history(
        FolderSource(spark, shop.purchase(-5, "S", "P-A", 4).write())
    )
    assert (
        write_snapshots(warehouse, ledger, [june_date(0), june_date(30)]).count() == 2
    )
    sold_out_ledger = read_ledger_history(
        FolderSource(spark, shop.sale(-1, "S", "P-A", 4).write())
    )
    assert rows(write_snapshots(warehouse, sold_out_ledger, [june_date(30)])) == [
        (june_date(0), "S", "P", "P-A", 4)
    ]


def test_reused_snapshot_is_corrected_for_backdated_inserts_updates_and_deletes(
    spark, tmp_path
):
    def build_shop(dir_name, changed_at):
        shop = (
            Shop(tmp_path / dir_name)
            .purchase(-9, "S", "P-A", 10)
            .purchase(-9, "S", "Q-A", 10)
        )
        shop.sale(-8, "S", "Q-A", 5, removed_at=at(-7)).sale(
            -5, "S", "Q-A", 1, removed_at=changed_at
        )
        return shop.purchase(-5, "S", "R-A", 3, removed_at=changed_at)

    def compute_stock(shop):
        stock_df = jobs.rolled_forward_stock(
            spark, shop.write(), warehouse_dir=str(tmp_path / "w")
        )
        return rows(stock_df, "barcode", "stock_qty")

    assert compute_stock(build_shop("then", None)) == [("P", 10), ("Q", 9), ("R", 3)]
    updated_shop = build_shop("now", at(2)).sale(-1, "S", "P-A", 4, entered_at=at(2))
    updated_shop.sale(-5, "S", "Q-A", 2, entered_at=at(2)).sale(9, "S", "Q-A", 1)
    updated_shop.sale(-5, "S", "P-A", 7, entered_at=at(2), removed_at=at(3))
    assert compute_stock(updated_shop) == [("P", 6), ("Q", 7)]
    assert Warehouse(spark, tmp_path / "w").current().number == 1


def test_price_periods_respect_daily_cutoff_and_revalue_on_hand_stock(spark, shop):
    shop.price("P-A", 2, 5, entered_at=at(-60, 23), removed_at=at(10, 23))
    shop.price("P-A", 1, 4, entered_at=at(-50), removed_at=at(-40))
    shop.price("P-A", 9, 9, entered_at=at(-20, 8), removed_at=at(-20, 22))
    shop.price(
        "P-A", 3, None, entered_at=at(-10, 23).replace(minute=1), removed_at=at(20)
    )
    shop.price("P-A", 3, None, entered_at=at(40)).price("Q-A", 1, 1, barcode=None)
    shop.purchase(-45, "S", "P-A", 10).sale(15, "S", "P-A", 4)
    source_dir = shop.purchase(-45, "T", "P-A", 1).sale(-44, "T", "P-A", 1).write()
    assert rows(
        jobs.price_history(spark, source_dir), "valid_from", "valid_to", "cpu", "mrp"
    ) == [
        (june_date(-60), june_date(-10), 2, 5),
        (june_date(-9), june_date(9), 3, 5),
        (june_date(10), june_date(19), 3, None),
        (june_date(40), None, 3, None),
    ]
    april, may = june_date(-60), june_date(-30)
    assert rows(jobs.stock_revaluation(spark, source_dir)) == [
        ("S", april, 0, 20, 0, 20, 0),
        ("S", may, 20, 0, 10, 30, 0),
        ("S", june_date(1), 30, -12, -18, 0, 1),
        *(("T", month, 0, 0, 0, 0, 0) for month in (april, may, june_date(1))),
    ]
