"""Test model accuracy on holdout periods and behaviour on sparse or unusual data."""

import numpy
import pytest
from pyspark.sql.functions import col

from stockledger.models import demand, stock_outs
from stockledger.operators.ledger import stock_ledger
from stockledger.plans.defaults import REPORT_DATE
from stockledger.plans.inputs import load_source_tables
from stockledger.plans.models import jobs
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import FACTS, PRODUCTS
from tests.chains import generate_dirty_source
from tests.support import Shop, june_date, rows

MODELS = [
    jobs.demand_forecast,
    jobs.stock_out_risk,
    jobs.transfer_lead_time_model,
    jobs.product_segments,
    jobs.shrinkage_anomalies,
]


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def log_transform(quantities):
    return numpy.log1p(quantities.astype(float).clip(lower=0))


def test_stock_out_model_fits_perfectly_separable_data(spark, tmp_path):
    shop = Shop(tmp_path)
    # Single units always sell out within a period; the large lot never does, regardless of age.
    for day in (-96, -68, -40, -12):
        shop.purchase(day, "S", f"GONE{day}", 1).sale(day + 20, "S", f"GONE{day}", 1)
    shop.purchase(-40, "S", "FULL-A", 500).purchase(18, "S", "LOW-A", 1).sale(
        58, "S", "LOW-A", 1
    )
    risk_df = jobs.stock_out_risk(spark, shop.sale(59, "S", "FULL-A", 500).write())
    high_stock, low_stock = rows(risk_df, "barcode", "ran_out", "risk")
    assert (high_stock[1], low_stock[1]) == (False, True)
    assert 0 <= high_stock[2] < 0.5 < low_stock[2] <= 1


def test_training_data_includes_outcomes_older_than_one_year(spark, tmp_path):
    shop = Shop(tmp_path).purchase(-400, "S", "P-A", 9).sale(-399, "S", "P-A", 1)
    shop.sale(-380, "S", "P-A", 3).sale(-320, "S", "P-A", 5)
    ledger_df = stock_ledger(load_source_tables(spark, shop.write()))
    demand_df = demand.demand_examples(ledger_df, REPORT_DATE)
    inverse_log_exprs = (
        f"round(expm1({name}))" for name in ("sold_last_quarter", "label")
    )
    assert rows(demand_df.selectExpr("period", *inverse_log_exprs)) == [
        (12, 8, 0),
        (14, 4, 0),
        (15, 1, 3),
    ]
    stock_out_df = stock_outs.stock_out_examples(ledger_df, REPORT_DATE)
    assert rows(stock_out_df, "period", "stock_qty", "label") == [
        (13, 5, 1),
        (14, 5, 0),
        (15, 8, 0),
    ]


def test_lead_time_model_falls_back_for_unseen_routes_and_ignores_future_receipts(
    spark, tmp_path
):
    shop = Shop(tmp_path)
    for doc in "abcde":
        for destination, received_on in (
            ("near", 2),
            ("mid", 3),
            ("far", 9),
            ("unheard", 25),
        ):
            shop.dispatch(1, "W", destination, "P-A", 1, doc=doc)
            shop.receipt(received_on, "W", destination, "P-A", 1, doc=doc)
    for origin, destination in (("W", "near"), ("X", "far"), ("X", "unheard")):
        shop.dispatch(20, origin, destination, "P-A", 1)
    predictions_df = jobs.transfer_lead_time_model(
        spark, shop.write(), trained_through=june_date(10)
    )
    assert rows(predictions_df, "delivery_to", "predicted_days") == [
        ("far", 8),
        ("near", 1),
        ("unheard", 2),
    ]


def test_shrinkage_anomalies_use_per_store_baselines(spark, tmp_path):
    shop = Shop(tmp_path).price("CUP-A", 2, 3).price("RING-A", 900, 1000)
    for i in range(300):
        shop.damage(1, "kiosk", "CUP-A", 1 + i % 2, doc=f"K{i}")
        shop.count(1, "kiosk", "CUP-A", i % 3 - 1, doc=f"C{i // 10}")
    for i in range(40):
        shop.damage(1, "depot", "CUP-A", 20 + i % 20, doc=f"D{i}")
    shop.damage(2, "kiosk", "CUP-A", 30, doc="crate").damage(
        2, "depot", "CUP-A", 30, doc="usual"
    )
    shop.damage(2, "kiosk", "RING-A", 1, doc="ring").damage(
        2, "kiosk", "X-A", 1, cpu=None
    )
    shop.count(2, "kiosk", "CUP-A", -20, doc=None).count(
        2, "kiosk", "CUP-A", 20, doc=None
    )
    shop.damage(55, "kiosk", "CUP-A", 30, doc="july")
    flagged_df = jobs.shrinkage_anomalies(spark, shop.write()).filter("flagged")
    assert [row[0] for row in rows(flagged_df, "doc_no")] == [
        None,
        "crate",
        "july",
        "ring",
    ]


@pytest.mark.parametrize(
    "predict",
    [
        lambda tables: demand.forecast_demand(
            stock_ledger(tables), tables[PRODUCTS], REPORT_DATE
        ),
        lambda tables: stock_outs.predict_stock_outs(stock_ledger(tables), REPORT_DATE),
    ],
    ids=["demand", "stock-outs"],
)
def test_future_data_does_not_leak_into_predictions(spark, tmp_path, predict):
    tables = load_source_tables(spark, generate_dirty_source(tmp_path, seed=5))
    as_of_filter = col("txn_date") <= REPORT_DATE
    as_of_tables = Tables(
        lambda feed: (
            tables[feed].filter(as_of_filter) if feed in FACTS else tables[feed]
        )
    )
    with_future = rows(predict(tables))
    without_future = rows(predict(as_of_tables))
    assert (
        [row[:-1] for row in with_future] == [row[:-1] for row in without_future] != []
    )
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future], 1e-6
    )


@pytest.mark.parametrize("job", MODELS, ids=lambda job: job.__name__)
def test_models_handle_empty_and_minimal_history(spark, tmp_path, job):
    shop = Shop(tmp_path)
    assert job(spark, shop.write()).collect() == []
    shop.purchase(28, "S", "P-A", 9).sale(29, "S", "P-A", 1).damage(29, "S", "P-A", 1)
    (row,) = (
        job(spark, shop.dispatch(29, "W", "S", "P-A", 1).write())
        .drop("reason")
        .collect()
    )
    assert None not in row
    assert numpy.isfinite([value for value in row if isinstance(value, float)]).all()
