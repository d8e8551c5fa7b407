"""Test generic operators against brute-force implementations on generated input."""

import random
from itertools import accumulate, groupby, pairwise

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from stockledger.frames import create_small_dataframe
from stockledger.operators.cycles import product_stock_age
from stockledger.operators.graphs import connected_components, nearest_origins
from stockledger.operators.intervals import join_as_of, merge_intervals
from stockledger.operators.ranking import forward_fill, with_running_totals
from tests.support import sort_rows, june_date, rows

# Each example runs a Spark job, so use a few examples with many keys each.
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
keys = st.sampled_from("abcde")
days = st.integers(1, 40)


@few_examples
@given(st.lists(st.tuples(keys, days, st.integers(0, 6)), min_size=25, max_size=60))
@example([("nested", 1, 19), ("nested", 3, 1), ("nested", 10, 2)])
@example(
    [("touch", 1, 2), ("touch", 4, 2), ("gap", 1, 2), ("gap", 5, 1), ("gap", 5, 4)]
)
def test_merge_intervals_returns_contiguous_date_ranges(spark, spans):
    covered_days = sorted(
        {
            (key, start + n)
            for key, start, duration in spans
            for n in range(duration + 1)
        }
    )
    islands = groupby(
        enumerate(covered_days), lambda item: (item[1][0], item[1][1] - item[0])
    )
    expected = [
        (key, [june_date(day) for _, (_, day) in island])
        for (key, _), island in islands
    ]

    interval_rows = [
        (key, june_date(start), june_date(start + duration))
        for key, start, duration in spans
    ]
    intervals_df = create_small_dataframe(
        spark, interval_rows, "key string, first date, last date"
    )
    merged_df = merge_intervals(intervals_df, ["key"], "first", "last")
    assert rows(merged_df, "key", "island_start", "island_end") == [
        (key, island[0], island[-1]) for key, island in expected
    ]


@few_examples
@given(
    st.lists(
        st.tuples(keys, st.sampled_from("xyz"), days, st.integers(-3, 3)), min_size=60
    )
)
def test_product_age_matches_count_of_in_stock_days(spark, movements):
    def is_in_stock(product, lot, day):
        return (
            sum(
                qty
                for *key, txn_day, qty in movements
                if key == [product, lot] and txn_day <= day
            )
            > 0
        )

    expected_ages = {
        product: sum(
            any(
                is_in_stock(product, lot, day) or is_in_stock(product, lot, day - 1)
                for lot in "xyz"
            )
            for day in range(1, 31)
        )
        for product in "abcde"
    }
    ledger_df = create_small_dataframe(
        spark,
        [
            ("S", product, lot, june_date(day), qty, 0, "PURCHASE")
            for product, lot, day, qty in movements
        ],
        "store_code string, barcode string, sal_barcode string, txn_date date, in_qty int, "
        "out_qty int, source_type string",
    )
    actual = rows(
        product_stock_age(ledger_df, june_date(30)), "barcode", "stock_age_days"
    )
    assert actual == [(product, age) for product, age in expected_ages.items() if age]


@few_examples
@given(
    st.lists(st.tuples(keys, days), min_size=30),
    st.dictionaries(st.tuples(keys, days), st.integers(0, 99), min_size=15),
)
def test_as_of_join_matches_latest_change_on_or_before_date(spark, lookups, changes):
    def get_value_as_of(key, day):
        change_days = [
            change_day
            for change_key, change_day in changes
            if change_key == key and change_day <= day
        ]
        return changes[key, max(change_days)] if change_days else None

    schema = "key string, txn_date date"
    left_df = create_small_dataframe(
        spark, [(key, june_date(day)) for key, day in lookups], schema
    )
    change_rows = [
        (key, june_date(day), value) for (key, day), value in changes.items()
    ]
    joined_df = join_as_of(
        left_df,
        create_small_dataframe(spark, change_rows, f"{schema}, cost int"),
        ["key"],
        "cost",
    )
    assert rows(joined_df) == sort_rows(
        (key, june_date(day), get_value_as_of(key, day)) for key, day in lookups
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = with_running_totals(
        session.range(500), [desc("id")], {"total": col("id")}
    )
    descending_ids = range(499, -1, -1)
    expected = zip(
        descending_ids,
        accumulate(descending_ids),
        [sum(descending_ids)] * 500,
        strict=True,
    )
    assert rows(totals_df) == sorted(expected)


def test_connected_components_handles_long_paths_in_any_node_order(spark):
    ordered = list(range(100))
    shuffled = random.Random(1).sample(range(100, 200), 100)
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    edges = [
        *pairwise(ordered),
        *pairwise(shuffled),
        *star_edges,
        (7, 7),
        (8, 7),
        (400, 400),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    assert rows(components_df) == [
        (node, node // 100 * 100) for node in range(300) if node % 100
    ]


def test_graph_search_finds_nearest_origin_and_handles_cycles(spark):
    edges = [
        *pairwise("bcdefg"),
        ("a", "c"),
        ("g", "c"),
        ("z", "f"),
        ("x", "y"),
        ("y", "x"),
    ]
    origins = [(1, "a"), (1, "b"), (1, "z"), (2, "c")]
    nearest_df = nearest_origins(
        create_small_dataframe(spark, origins, "lot int, node string"),
        create_small_dataframe(
            spark,
            [(1, *edge) for edge in edges],
            "lot int, node string, next_node string",
        ),
        ["lot"],
    )
    assert rows(nearest_df.filter("hops > 0")) == [
        (1, "c", 1, "a"),
        (1, "d", 2, "a"),
        (1, "e", 3, "a"),
        (1, "f", 1, "z"),
        (1, "g", 2, "z"),
    ]


def test_forward_fill_spans_range_partitions_of_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events_df = session.range(400).selectExpr(
        "id",
        "nullif(id % 10 = 0, true) AS key",
        "if(id % 130 = 50, id, if(id = 7, 7, NULL)) AS value",
    )
    expected = [
        (
            (n, False, 7 if n >= 7 else None)
            if n % 10
            else (
                n,
                None,
                max(range(50, n + 1, 130), default=None),
            )
        )
        for n in range(400)
    ]
    assert rows(forward_fill(events_df, "key", ["id"], ["value"])) == expected
