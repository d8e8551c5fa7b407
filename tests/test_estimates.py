"""Test sketch-based estimates against exact results."""

from itertools import combinations

import pytest

from stockledger.analytics.estimates import estimate_assortment_overlap
from stockledger.plans.analytics import jobs
from stockledger.plans.definitions import sql_definition
from tests.chains import generate_dirty_source
from tests.support import Shop, connect_duckdb, rows


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def source_dir(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    path = tmp_path_factory.mktemp(request.param)
    return (
        generate_dirty_source(path, seed=3)
        if request.param == "messy"
        else Shop(path).write()
    )


def run_reference_query(source_dir, query, *definition_names):
    """Replace each ``{}`` with a named SQL definition and return the query's rows from DuckDB."""
    subqueries = (f"({sql_definition(name)})" for name in definition_names)
    return connect_duckdb(source_dir).sql(query.format(*subqueries)).fetchall()


def test_overlap_estimate_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    ledger_df = spark.range(90_000).selectExpr(
        "stack(3, 'A', id, 'B', 89999 - id, 'C', id + 45000) AS (store_code, barcode)",
        *("'L' sal_barcode", "DATE '2025-01-01' txn_date", "1 in_qty", "0 out_qty"),
        "'PURCHASE' source_type",
    )
    stores_df = spark.sql("SELECT explode(array('A', 'B', 'C')) AS store_code")
    full_overlap, *partial_overlaps = (
        row[-1]
        for row in rows(
            estimate_assortment_overlap(ledger_df, stores_df, jobs.REPORT_DATE)
        )
    )
    assert full_overlap == 1
    assert partial_overlaps == pytest.approx([1 / 3, 1 / 3], abs=0.02)
