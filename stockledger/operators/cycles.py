"""In-stock intervals and total days in stock for lots and products.

All results derive from stock transitions, held in the ``turn`` column: +1 on a day when the closing
balance becomes positive, and -1 on a day when it stops being positive. The stock-out day counts as
a day in stock. Stock that arrives and sells out on the same day produces no transition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from stockledger.functions.dates import days_inclusive
from stockledger.functions.predicates import Codes
from stockledger.functions.windows import date_ordered_window, cumulative_frame
from stockledger.operators.balances import (
    daily_net,
    stock_key_window,
    with_running_balance,
)
from stockledger.operators.intervals import merge_intervals
from stockledger.operators.ledger import STOCK_KEY, STORE_PRODUCT


def stock_transition(balance: str, change: str) -> Column:
    """Return a day's transition (+1, -1 or 0) from its closing ``balance`` and net ``change``."""
    return expr(f"int({balance} > 0) - int({balance} > {change})")


def with_lot_transitions(daily_totals: DataFrame) -> DataFrame:
    """Add ``running_balance`` and ``turn`` to rows that are netted per stock key and day."""
    return with_running_balance(daily_totals).withColumn(
        "turn", stock_transition("running_balance", "net_qty")
    )


def product_transitions(lot_transitions: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll lot transitions up to a ``turn`` per store, product and day, with extra aggregates.

    A product is in stock while any of its lots is, so a negative lot never offsets a positive one.
    Transitions are summed per day first, so window size depends on the number of days, not lots.
    """
    daily_totals = lot_transitions.groupBy(*STORE_PRODUCT, "txn_date").agg(
        F.sum("turn").alias("lot_turns"), *aggregates
    )
    lots_in_stock = F.sum("lot_turns").over(
        cumulative_frame(date_ordered_window(STORE_PRODUCT))
    )
    return daily_totals.withColumn("lots_in_stock", lots_in_stock).withColumn(
        "turn", stock_transition("lots_in_stock", "lot_turns")
    )


def days_in_stock(as_of: date) -> Column:
    """Aggregate transitions into days in stock through ``as_of``, or null if there were none.

    A +1 transition adds that day and all remaining days; a -1 subtracts the remaining days.
    """
    days_after = f"datediff(DATE '{as_of}', txn_date)"
    return expr(
        f"sum(CASE turn WHEN 1 THEN {days_after} + 1 WHEN -1 THEN -{days_after} END)"
    )


def lot_transition_days(daily_totals: DataFrame) -> DataFrame:
    """Return the days on which a lot comes into stock or runs out, with ``next_turn_date``."""
    transitions = with_lot_transitions(daily_totals).filter("turn <> 0")
    return transitions.withColumn(
        "next_turn_date", lead("txn_date").over(stock_key_window())
    )


def stock_cycles(ledger: DataFrame, as_of: date, stores: Codes = None) -> DataFrame:
    """Return the in-stock intervals per store and lot. Open intervals end on ``as_of``."""
    starts = lot_transition_days(daily_net(ledger, as_of, stores)).filter("turn = 1")
    return starts.select(
        *STOCK_KEY,
        col("txn_date").alias("cycle_start"),
        coalesce("next_turn_date", lit(as_of)).alias("cycle_end"),
    )


def stock_outs(daily_totals: DataFrame) -> DataFrame:
    """Return each lot's stock-out events, with the closing balance and restock date."""
    ends = lot_transition_days(daily_totals).filter("turn = -1")
    return ends.selectExpr(
        *STOCK_KEY,
        "txn_date AS out_date",
        "running_balance AS closing_qty",
        "next_turn_date AS restocked_date",
    )


def lot_stock_period(cycles: DataFrame) -> DataFrame:
    """Return the first date, last date and total days in stock for each key that has a cycle."""
    return cycles.groupBy(*STOCK_KEY).agg(
        F.min("cycle_start").alias("first_stock_date"),
        F.max("cycle_end").alias("last_stock_date"),
        F.sum(days_inclusive("cycle_start", "cycle_end")).alias("stock_age_days"),
    )


def stock_islands(cycles: DataFrame) -> DataFrame:
    """Merge lot cycles into contiguous in-stock intervals per store and product."""
    islands = merge_intervals(cycles, STORE_PRODUCT, "cycle_start", "cycle_end")
    return islands.withColumnRenamed("interval_count", "cycle_count")


def product_stock_age(
    ledger: DataFrame, as_of: date, stores: Codes = None
) -> DataFrame:
    """Count the days in stock per store and product. Days on which lots overlap count once."""
    transitions = with_lot_transitions(daily_net(ledger, as_of, stores)).filter(
        "turn <> 0"
    )
    age = days_in_stock(as_of).alias("stock_age_days")
    return product_transitions(transitions).groupBy(*STORE_PRODUCT).agg(age)
