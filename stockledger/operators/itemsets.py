"""Exact mining of frequent itemsets of any size and their association rules.

Uses pattern growth over projected baskets, implemented as iterative aggregations. For each frequent
itemset, a basket containing it keeps only the later items that form a frequent extension, and the
next iteration counts their pairs. Items are sorted by ascending frequency, so one that appears in
most baskets starts no itemset. Each iteration is materialized, and no item or basket is collected
to a single machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    col,
    collect_list,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from stockledger.frames import union_all
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.partitions import spread
from stockledger.sources.scratch import materialize, materialize_with_counts

_MASK_BITS = 63

# Exploding baskets into pairs yields far more rows per stored byte than reading a fact table.
_PAIRS_EXPANSION = 8


def association_rules(
    lines: DataFrame, basket_key: Sequence[str], item_column: str, min_count: int
) -> DataFrame:
    """Return one rule per item (the ``consequent``) of each frequent itemset of size two or more.

    A basket is the distinct non-null items of the lines sharing a ``basket_key``. An itemset is
    frequent if at least ``min_count`` baskets contain it. Each rule has the remaining items,
    sorted, as its ``antecedent``, along with ``basket_count``, ``antecedent_count``,
    ``confidence`` and ``lift``.
    """
    if min_count < 1:
        raise ValueError(
            f"a frequent set must be in at least one basket, not {min_count}"
        )
    line_items = lines.select(
        struct(*basket_key).alias("basket"), col(item_column).alias("item")
    )
    repartitioned = spread(line_items.filter("item IS NOT NULL"), "basket", "item")
    basket_items = materialize(repartitioned.distinct(), "basket-items")
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    sizes, [n_baskets] = materialize_with_counts(sizes, "basket-sizes", "size")
    itemsets = _mine_frequent_itemsets(
        _mark_largest_baskets(basket_items, sizes, min_count - 1), min_count
    )
    rules = itemsets.filter("size(members) > 1").selectExpr(
        "*", "explode(members) AS consequent"
    )
    rules = rules.withColumn("antecedent", array_remove("members", col("consequent")))
    item_counts = itemsets.filter("size(members) = 1").selectExpr(
        "members[0]", "basket_count"
    )
    rule_counts = skew_safe_join(
        rules, itemsets.toDF("antecedent", "antecedent_count"), ["antecedent"]
    )
    return skew_safe_join(
        rule_counts, item_counts.toDF("consequent", "alone"), ["consequent"]
    ).selectExpr(
        "antecedent",
        "consequent",
        "basket_count",
        "antecedent_count",
        "basket_count / antecedent_count AS confidence",
        f"confidence * {n_baskets} / alone AS lift",
    )


def _mark_largest_baskets(
    basket_items: DataFrame, sizes: DataFrame, count: int
) -> DataFrame:
    """Assign a unique ``bit`` to up to ``count`` of the largest baskets, and null to the rest.

    These baskets are too few to make an itemset frequent on their own, so candidate generation
    skips them. Their support is counted through a bitmask on their items, which avoids a pair
    explosion for a basket containing the whole catalog.
    """
    largest = sizes.orderBy(desc("size"), "basket").limit(min(count, _MASK_BITS))
    basket_ids = largest.agg(sort_array(collect_list("basket")).alias("baskets"))
    bits = basket_ids.selectExpr("posexplode(baskets) AS (place, basket)")
    bits = materialize(
        bits.selectExpr("basket", "shiftleft(1L, place) AS bit"), "largest-baskets"
    )
    return skew_safe_join(basket_items, bits, ["basket"], "left")


def _mine_frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted ``members`` and ``basket_count`` of each frequent itemset."""
    item_counts = basket_items.groupBy("item").agg(
        F.count("*").alias("basket_count"), zeroifnull(bit_or("bit")).alias("mask")
    )
    frequent_items = materialize(
        item_counts.filter(col("basket_count") >= min_count), "frequent-sets"
    )
    itemsets_by_size = [
        frequent_items.selectExpr("array(item) AS members", "basket_count")
    ]
    entry = struct("basket_count", "item", "mask")
    baskets = (
        skew_safe_join(basket_items.filter("bit IS NULL"), frequent_items, ["item"])
        .groupBy("basket")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr("slice(entries, 1, 0) AS prefix", "entries", "1L AS weight")
    )
    while True:
        projected = spread(
            _deduplicate_projections(baskets), "projection", expansion=_PAIRS_EXPANSION
        )
        pairs = (
            projected.selectExpr("*", "posexplode(entries) AS (place, head)")
            .selectExpr(
                "*", "explode(slice(entries, place + 2, size(entries))) AS entry"
            )
            .selectExpr(
                "projection", "weight", "array_append(prefix, head) AS prefix", "entry"
            )
        )
        mask_support = expr(
            "bit_count(aggregate(prefix, entry.mask, (mask, e) -> mask & e.mask))"
        )
        counts = pairs.groupBy("prefix", "entry").agg(
            F.sum("weight").alias("basket_count")
        )
        counts = counts.withColumn("basket_count", col("basket_count") + mask_support)
        frequent, [n_frequent] = materialize_with_counts(
            counts.filter(col("basket_count") >= min_count),
            "frequent-sets",
            "basket_count",
        )
        members = "sort_array(array_append(prefix.item, entry.item)) AS members"
        itemsets_by_size.append(frequent.selectExpr(members, "basket_count"))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if n_frequent <= len(itemsets_by_size):
            return union_all(itemsets_by_size)
        baskets = (
            skew_safe_join(pairs, frequent, ["prefix", "entry"], "left_semi")
            .groupBy("projection", "prefix", "weight")
            .agg(sort_array(collect_list("entry")).alias("entries"))
        )


def _deduplicate_projections(baskets: DataFrame) -> DataFrame:
    """Materialize distinct projections of two or more items, each with an ID and total weight."""
    grouped = baskets.filter("size(entries) > 1").groupBy("prefix", "entries")
    weighted = grouped.agg(F.sum("weight").alias("weight"))
    with_ids = weighted.withColumn("projection", monotonically_increasing_id())
    return materialize(with_ids, "projected-baskets")
