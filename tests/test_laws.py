"""Test invariants: metrics computed in different ways must reconcile on any date."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockledger.operators import balances, cycles, reports
from stockledger.operators.ledger import STOCK_KEY, STORE_PRODUCT, stock_ledger
from stockledger.operators.timeline import daily_store_valuation
from stockledger.operators.valuation import MEASURES
from stockledger.plans.inputs import load_source_tables
from stockledger.sources.feeds import STORES
from tests.chains import generate_dirty_source
from tests.support import june_date, rows

DAY = june_date(-12)
OTHER_HUB = "100010012"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return load_source_tables(
        spark, generate_dirty_source(tmp_path_factory.mktemp("laws"), seed=13)
    )


@pytest.fixture(scope="module")
def store_rows(tables):
    return reports.store_report(tables, DAY, reports.Scope(hub=OTHER_HUB)).collect()


def test_opening_balance_equals_previous_day_closing_balance(tables):
    ledger_df = stock_ledger(tables)
    opening_df = balances.opening_onhand(ledger_df, DAY).filter("opening_qty <> 0")
    closing_df = balances.stock_qty(ledger_df, DAY - timedelta(1)).filter(
        "stock_qty <> 0"
    )
    assert rows(opening_df, *STOCK_KEY, "opening_qty") == rows(closing_df) != []


def test_lot_report_totals_match_store_report(tables, store_rows):
    lots_df = reports.lot_report(tables, DAY, reports.Scope(hub=OTHER_HUB))
    assert rows(lots_df.groupBy("store_name").sum(*MEASURES)) == store_rows != []


def test_daily_valuation_matches_store_report(tables, store_rows):
    daily_df = daily_store_valuation(
        tables, DAY - timedelta(3), DAY + timedelta(40), OTHER_HUB
    )
    measures = daily_df.columns[2:]
    report_day_df = daily_df.filter(col("report_date") == DAY).join(
        tables[STORES], "store_code"
    )
    expected = [
        (row.store_name, *(row[name] or 0 for name in measures)) for row in store_rows
    ]
    assert rows(report_day_df.groupBy("store_name").sum(*measures)) == expected


def test_product_age_is_between_max_and_sum_of_lot_ages(tables):
    ledger_df = stock_ledger(tables)
    grouped_lots = cycles.lot_stock_period(cycles.stock_cycles(ledger_df, DAY)).groupBy(
        *STORE_PRODUCT
    )
    bounds = rows(grouped_lots.agg(F.max("stock_age_days"), F.sum("stock_age_days")))
    ages = rows(cycles.product_stock_age(ledger_df, DAY))
    assert [row[:2] for row in ages] == [row[:2] for row in bounds] != []
    for (*_, age), (*_, max_lot_age, total_lot_age) in zip(ages, bounds, strict=True):
        assert max_lot_age <= age <= total_lot_age
