"""Referential integrity checks for stock that is missing from master data and from reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockledger.frames import union_all
from stockledger.functions.amounts import total_quantity
from stockledger.operators.ledger import STOCK_KEY, movements, stock_ledger
from stockledger.operators.matching import with_match_flag
from stockledger.operators.positions import HUB_STORE, stock_position
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PRICES, PRODUCTS, STORES

CODE_KINDS = {"store": STORES, "product": PRODUCTS, "lot": PRICES}


def orphan_codes(tables: Tables) -> DataFrame:
    """Summarize ledger activity for store, product and lot codes missing from the master tables.

    Lines are pre-aggregated by stock key, then counted under each of their three codes.
    """
    agg_exprs = (
        F.sum("line_count").alias("line_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        total_quantity("net_qty").alias("net_qty"),
    )
    lines_df = movements(stock_ledger(tables)).selectExpr(
        *STOCK_KEY,
        "1 AS line_count",
        "txn_date AS first_date",
        "txn_date AS last_date",
        "net_qty",
    )
    stack_args = ", ".join(
        f"'{kind}', {master.key}" for kind, master in CODE_KINDS.items()
    )
    master_codes_df = union_all(
        tables[master].selectExpr(f"'{kind}' AS code_kind", f"{master.key} AS code")
        for kind, master in CODE_KINDS.items()
    )
    return (
        lines_df.groupBy(*STOCK_KEY)
        .agg(*agg_exprs)
        .selectExpr("*", f"stack({len(CODE_KINDS)}, {stack_args}) AS (code_kind, code)")
        .groupBy("code_kind", "code")
        .agg(*agg_exprs)
        .join(master_codes_df, ["code_kind", "code"], "left_anti")
    )


def unreported_stock(tables: Tables, as_of: date, hub: str = HUB_STORE) -> DataFrame:
    """Return the stock keys that reports silently exclude, each with the first matching reason."""
    position_df = stock_position(tables, as_of, hub=hub)
    for flag, master in (("known_store", STORES), ("known_product", PRODUCTS)):
        position_df = with_match_flag(
            position_df, master.key, tables[master].select(master.key), flag
        )
    reason = (
        when(~col("known_store"), "unknown_store")
        .when(~col("known_product"), "unknown_product")
        .when(~col("passes_gate"), "no_history")
    )
    reasons_df = position_df.select(
        *STOCK_KEY, reason.alias("reason"), "on_hand_qty", "pending_qty"
    )
    return reasons_df.filter("reason IS NOT NULL")
