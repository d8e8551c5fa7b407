"""Tests that shuffle partition counts for sorts and aggregations scale with input size."""

import re

import pytest

from stockledger.models.stock_outs import stock_out_examples
from stockledger.operators import itemsets, partitions
from stockledger.plans.catalog import ready_made_jobs
from stockledger.plans.inputs import load_ledger
from stockledger.sources.scratch import materialize
from stockledger.streaming.day_totals import explode_daily_totals
from tests.support import Shop, at, june_date, rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the target bytes per task so that a few rows simulate a large input."""
    monkeypatch.setattr(partitions, "TASK_BYTES", 10)


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    shop = (
        Shop(tmp_path_factory.mktemp("source"))
        .sale(1, "S", "P-A", 2)
        .sale(2, "S", "Q-A", 0)
    )
    return shop.dispatch(3, "T", "S", "P-A", 1).dispatch(3, "T", "S", "P-B", 4).write()


def get_shuffle_partition_counts(df):
    """Return the partition count of each explicitly sized shuffle, by partition key."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    matches = re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan)
    return {
        re.sub(r"#\d+L?", "", key): int(num_partitions)
        for key, num_partitions in matches
    }


def test_repartitioning_scales_with_file_size_and_skips_small_input(spark, tmp_path):
    folder, counts = str(tmp_path / "two words"), []
    for _ in range(2):
        spark.range(9, numPartitions=1).write.parquet(folder, mode="append")
        counts.append(
            get_shuffle_partition_counts(
                partitions.spread(spark.read.parquet(folder), "id")
            )["id"]
        )
    assert counts[1] in (2 * counts[0] - 1, 2 * counts[0])
    assert not get_shuffle_partition_counts(partitions.spread(spark.range(9), "id"))


def test_stock_out_examples_aggregate_and_sort_days_with_sized_shuffles(
    spark, source_dir
):
    examples = stock_out_examples(load_ledger(spark, source_dir), june_date(30))
    key = "store_code, barcode, sal_barcode"
    assert set(get_shuffle_partition_counts(examples)) == {key, f"{key}, txn_date"}


def test_stock_position_merges_lots_with_sized_shuffles(spark, source_dir, monkeypatch):
    assert (
        len(
            get_shuffle_partition_counts(
                ready_made_jobs()["stock_position"](spark, source_dir)
            )
        )
        == 5
    )
    monkeypatch.setattr(partitions, "TASK_BYTES", 1500)
    position = ready_made_jobs()["stock_position"](spark, source_dir).filter(
        "store_code = 'S'"
    )
    assert rows(
        position, "sal_barcode", "on_hand_qty", "pending_qty", "has_history"
    ) == [
        ("P-A", -2, 1, True),
        ("P-B", 0, 4, True),
        ("Q-A", 0, 0, False),
    ]


def test_daily_valuation_sorts_transfers_with_sized_shuffle(spark, source_dir):
    valuation = ready_made_jobs()["daily_store_valuation"](spark, source_dir)
    assert "challan_no, barcode, sal_barcode" in get_shuffle_partition_counts(valuation)


def test_unreported_stock_merges_lots_with_sized_shuffles(spark, source_dir):
    assert (
        len(
            get_shuffle_partition_counts(
                ready_made_jobs()["unreported_stock"](spark, source_dir)
            )
        )
        == 5
    )


def test_transfer_matching_and_aggregation_use_only_sized_shuffles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "TASK_BYTES", 50)
    shop = (
        Shop(tmp_path).dispatch(1, "T", "S", "P-A", 5).dispatch(1, "T", "S", "P-A", 5)
    )
    shop.dispatch(1, "T", "U", "P-A", 2).receipt(2, "T", "U", "P-A", 3)
    shop.dispatch(3, "T", "S", "P-A", 1, doc="D2")
    pending = ready_made_jobs()["pending_stock"](spark, shop.write())
    assert set(get_shuffle_partition_counts(pending)) == {
        "challan_no, store_code, barcode, sal_barcode",
        "challan_no, barcode, sal_barcode",
        "store_code, barcode, sal_barcode",
    }
    assert (
        "ENSURE_REQUIREMENTS"
        not in pending._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(pending) == [("S", "P", "P-A", 8), ("U", "P", "P-A", 0)]


def test_repartitioning_accepts_stream_without_size_estimate(spark):
    assert partitions.spread(
        spark.readStream.format("rate").load(), "value"
    ).isStreaming


def test_late_change_counts_use_only_sized_shuffles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_BYTES", 50)
    shop = (
        Shop(tmp_path)
        .sale(-60, "S", "P-A", 1)
        .sale(-60, "S", "P-A", 1, entered_at=at(9))
    )
    shop.count(-60, "S", "P-A", 1, doc=None, removed_at=at(9)).count(
        -60, "S", "P-A", 2, doc=None
    )
    shop.damage(-60, "S", "P-A", 1, removed_at=at(9))
    missed_df = ready_made_jobs()["late_changes_missed"](spark, shop.write())
    assert get_shuffle_partition_counts(missed_df)
    assert (
        "ENSURE_REQUIREMENTS"
        not in missed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(
        missed_df, "table_name", "doc_no", "qty", "source_lines", "warehouse_lines"
    ) == [
        ("inv_tracking_summary", None, 1, 0, 1),
        ("sale", "D1", 1, 2, 1),
        ("store_dml", "D1", 1, 0, 1),
    ]


def test_daily_totals_are_repartitioned_before_explode(spark):
    key_exprs = ("'S' AS store_code", "'P' AS barcode", "string(id) AS sal_barcode")
    days_expr = (
        "array(named_struct('txn_date', DATE '2025-06-01', 'net_qty', 1.0)) AS days"
    )
    states = materialize(spark.range(2).selectExpr(*key_exprs, days_expr), "states")
    assert set(get_shuffle_partition_counts(explode_daily_totals(states))) == {
        "store_code, barcode, sal_barcode"
    }


def test_association_rules_group_and_pair_items_with_sized_shuffles(spark, monkeypatch):
    shuffle_keys = set()

    def record_shuffle_keys(df, *key, **options):
        shuffle_keys.update(
            get_shuffle_partition_counts(partitions.spread(df, *key, **options))
        )
        return df.repartition(3, *key)

    monkeypatch.setattr(itemsets, "spread", record_shuffle_keys)
    lines = materialize(
        spark.range(8).selectExpr("id DIV 2 AS bill", "id % 2 AS code"), "lines"
    )
    rules = itemsets.association_rules(lines, ["bill"], "code", 2)
    assert rows(rules, "antecedent", "consequent", "basket_count") == [
        ([0], 1, 4),
        ([1], 0, 4),
    ]
    assert shuffle_keys == {"basket, item", "projection"}


def test_revaluation_aggregates_days_and_months_with_sized_shuffles(spark, source_dir):
    revaluation = ready_made_jobs()["stock_revaluation"](spark, source_dir)
    key = "store_code, barcode, sal_barcode"
    assert set(get_shuffle_partition_counts(revaluation)) == {key, f"{key}, txn_date"}
