"""Test per-task pre-aggregation of rows before they reach streaming state."""

from collections import Counter

import pyarrow
import pytest

from stockledger.streaming.day_totals import pre_aggregate_locally


@pytest.fixture
def add_up(spark, monkeypatch):
    """Return the ``mapInArrow`` function that each task applies to its Arrow batches."""
    lines_df = spark.range(0).selectExpr("id AS code", "nullif(id, 0) AS qty")
    monkeypatch.setattr(
        type(lines_df), "mapInArrow", lambda self, function, schema: function
    )
    return pre_aggregate_locally(lines_df, ["qty"])


def test_task_buffers_partial_sums_only_for_recurring_keys(add_up):
    emitted_rows = []

    def generate_batches():
        for k in range(20):
            assert 104 * k - sum(row["qty"] for row in emitted_rows) <= 2 * k + 2
            codes = [0, 0, -k - 1, -k - 1, *range(100 * k + 1, 100 * k + 101)]
            yield pyarrow.record_batch({"code": codes, "qty": [1] * len(codes)})

    for batch in add_up(generate_batches()):
        emitted_rows += batch.to_pylist()
    assert Counter(row["qty"] for row in emitted_rows) == {1: 2000, 2: 20, 40: 1}
