"""Test the jobs' physical plans for shuffles, predicate pushdown and join strategies."""

import re

import pytest
from pyspark.sql.functions import expr

from stockledger.operators.matching import skew_safe_join
from stockledger.operators.reports import Scope
from stockledger.plans.catalog import ready_made_jobs
from tests.support import Shop

JOBS = ready_made_jobs()

# Shuffles per job with broadcast joins disabled, even for stores. At most four per report are at
# daily or document grain; the rest shuffle master data or aggregates per stock key.
EXPECTED_SHUFFLES = {
    "stock_ledger": 0,
    "stock_qty": 1,
    "stock_restatement": 1,
    "fifo_stock_ageing": 1,
    "running_balance": 2,
    "lot_stock_period": 2,
    "negative_stock_spells": 2,
    "moving_average_cost": 2,
    "sell_through": 2,
    "product_stock_age": 4,
    "margin_at_last_cost": 4,
    "stock_position": 6,
    "store_report": 16,
    "product_report": 20,
    "lot_report": 17,
}


@pytest.fixture(scope="module")
def plan_of(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    source_dir = Shop(tmp_path_factory.mktemp("source")).write()

    def get_physical_plan(name, **options):
        result_df = JOBS[name](session, source_dir, **options)
        return result_df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


def find_sale_scans(plan):
    return [
        line for line in plan.splitlines() if "FileScan" in line and "erp_sale" in line
    ]


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_jobs_scan_sales_once_and_stay_distributed(plan_of, name):
    plan = plan_of(name)
    assert len(find_sale_scans(plan)) == 1
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert plan.count("Exchange ") == EXPECTED_SHUFFLES[name]


def test_scan_pushes_down_date_and_store_filters_and_prunes_price_columns(plan_of):
    (scan,) = find_sale_scans(plan_of("stock_cycles", stores=["S1", "S2"]))
    pushed_filters, read_schema = scan.split("PushedFilters")[1].split("ReadSchema")
    assert (
        "LessThan(invoice_dt,2025-07-01" in pushed_filters
        and "In(store_code" in pushed_filters
    )
    assert "cpu" not in read_schema and "mrp" not in read_schema


@pytest.mark.parametrize("name", ["store_report", "product_report", "lot_report"])
def test_store_grant_filter_is_pushed_down(plan_of, name):
    (scan,) = find_sale_scans(plan_of(name, scope=Scope(allowed_stores=["S1", "S2"])))
    assert "In(store_code" in scan.split("PushedFilters")[1]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("store_report", {"scope": Scope(sub_categories=["Plush"])}),
        ("product_report", {"scope": Scope(allowed_categories=["Toys"])}),
        ("lot_report_search", {}),
    ],
)
def test_product_filters_apply_before_the_first_shuffle(spark, data_dir, name, options):
    result_df = JOBS[name](spark, str(data_dir / "sf0.001"), **options)
    plan = result_df._jdf.queryExecution().executedPlan().toString().splitlines()
    (scan_index,) = (
        i for i, line in enumerate(plan) if "FileScan" in line and "sqty" in line
    )
    matches_above_scan = (
        re.search("Exchange|BroadcastHashJoin.*LeftSemi", line)
        for line in plan[scan_index::-1]
    )
    assert "barcode" in next(match for match in matches_above_scan if match)[0]


@pytest.mark.parametrize("name", ["list_users", "abc_classes", "visible_stores"])
def test_global_ordering_and_wildcards_avoid_single_partitions_and_cross_joins(
    plan_of, name
):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan_of(name))


def test_skewed_partition_is_split_when_table_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = session.range(90_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS code"
    )
    counts_df = session.range(90_000).groupBy(expr("id DIV 2 AS code")).count()
    joined_df = skew_safe_join(
        skewed_df.withColumn("text", expr("md5(string(id))")),
        counts_df,
        ["code"],
        "left",
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
