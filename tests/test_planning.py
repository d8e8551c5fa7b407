"""Test replenishment against manual calculations and association rules against brute force."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from stockledger.frames import create_small_dataframe
from stockledger.operators.itemsets import association_rules
from stockledger.plans.analytics.jobs import basket_rules, replenishment_orders
from tests.support import Shop, sort_rows, rows


def test_demand_excludes_stock_out_days(spark, tmp_path):
    shop = Shop(tmp_path).store("S", "Shop").store("T", "New shop").product("P")
    shop.dispatch(-2, "W", "S", "P-A", 6).receipt(1, "W", "S", "P-A", 6)
    shop.sale(2, "S", "P-A", 4).sale(3, "S", "P-A", 0, returned=1).sale(
        4, "S", "P-A", 3
    )
    shop.sale(20, "S", "P-B", 2).dispatch(29, "W", "S", "P-A", 5, doc="D2")
    shop.dispatch(1, "W", "X", "Q-A", 1, doc="D3").receipt(
        10, "W", "X", "Q-A", 1, doc="D3"
    )
    shop.purchase(-200, "T", "P-A", 500).sale(-61, "T", "P-A", 9).sale(
        -60, "T", "P-A", 91
    )
    shop.sale(5, "X", "P-A", 1).sale(5, "S", "Q-A", 1)

    def build_expected_row(store, daily_demand, lead_days, position):
        mean = statistics.mean(daily_demand)
        stddev = statistics.pstdev(daily_demand)
        target = mean * (lead_days + 7) + 1.645 * stddev * math.sqrt(lead_days + 7)
        metrics = (
            len(daily_demand),
            mean,
            stddev,
            lead_days,
            target,
            position,
            max(target - position, 0),
        )
        return store, "P", *map(pytest.approx, metrics)

    assert rows(replenishment_orders(spark, shop.write())) == [
        build_expected_row("S", [0, 4, 0, 3, 2], lead_days=3, position=3),
        build_expected_row("T", [91] + [0] * 90, lead_days=6, position=400),
    ]


@pytest.mark.parametrize("min_count", [1, 4])
def test_association_rules_match_brute_force(spark, min_count):
    rng = random.Random(min_count)
    baskets = [rng.choices("abcdeéZ", range(7, 0, -1), k=n % 9 + 1) for n in range(60)]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 8)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = []
    for itemset, count in itemset_counts.items():
        for consequent in itemset if len(itemset) > 1 and count >= min_count else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = count / itemset_counts[antecedent]
            lift = confidence * len(baskets) / itemset_counts[(consequent,)]
            expected.append(
                (
                    list(antecedent),
                    consequent,
                    count,
                    itemset_counts[antecedent],
                    confidence,
                    lift,
                )
            )
    lines = [(n, item) for n, basket in enumerate(baskets) for item in [*basket, None]]
    lines_df = create_small_dataframe(spark, lines, "till int, code string")
    assert rows(association_rules(lines_df, ["till"], "code", min_count)) == sort_rows(
        expected
    )


def test_full_catalog_basket_counts_toward_support_without_generating_pairs(spark):
    lines_df = spark.range(100_000).selectExpr(
        "id AS code", "explode(array(-1, id DIV 2)) AS till"
    )
    rules_df = association_rules(lines_df, ["till"], "code", min_count=2)
    assert rows(rules_df.groupBy("basket_count", "confidence").count()) == [
        (2, 1.0, 100_000)
    ]


def test_baskets_are_keyed_by_invoice_store_and_date(spark, tmp_path):
    shop = Shop(tmp_path).sale(9, "S", "P-A", 1).sale(9, "S", "Q-A", 0, returned=1)
    for day, store in ((1, "S"), (1, "T"), (2, "S")):
        shop.sale(day, store, "P-A", 1).sale(day, store, "P-B", 2).sale(
            day, store, "Q-A", 1, 1
        )
    assert rows(basket_rules(spark, shop.write(), min_baskets=3)) == [
        (["P"], "Q", 3, 4, 0.75, 1.0),
        (["Q"], "P", 3, 3, 1.0, 1.0),
    ]
