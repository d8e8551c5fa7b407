"""Store order quantities under a periodic-review, order-up-to policy with safety stock."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from stockledger.analytics.transit import compute_transfer_lead_times
from stockledger.functions.amounts import quantity, ratio, total_quantity
from stockledger.operators.cycles import (
    days_in_stock,
    product_transitions,
    with_lot_transitions,
)
from stockledger.operators.ledger import (
    STOCK_KEY,
    STORE_PRODUCT,
    movements,
    stock_ledger,
)
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.transfers import reconciled_transfers
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PRODUCTS, STORES


@dataclass(frozen=True)
class OrderPolicy:
    """Demand is measured over ``demand_days``, and orders are placed every ``review_days``.

    Safety stock is ``safety_factor`` standard deviations of demand over the review period plus lead
    time. The default gives a 95% cycle service level for normally distributed demand.
    """

    demand_days: int = 91
    review_days: int = 7
    safety_factor: float = 1.645


def compute_replenishment_orders(
    tables: Tables, as_of: date, policy: OrderPolicy = OrderPolicy()
) -> DataFrame:
    """Compute the unrounded ``order_qty`` for each store and product with recent demand.

    The order raises on-hand plus in-transit stock to ``target_qty``, which covers one review period
    plus the lead time. Only stores and products in the master tables are included.
    """
    incoming = (
        reconciled_transfers(tables, as_of)
        .filter("pending_qty > 0")
        .groupBy(*STORE_PRODUCT)
    )
    pending = incoming.agg(total_quantity("pending_qty").alias("pending_qty"))
    demand = compute_in_stock_demand(stock_ledger(tables), as_of, policy.demand_days)
    inventory = demand.join(pending, list(STORE_PRODUCT), "left")
    valid_inventory = skew_safe_join(
        inventory, tables[PRODUCTS].select("barcode"), ["barcode"], "left_semi"
    )
    horizon = col("lead_days") + policy.review_days
    safety_stock = policy.safety_factor * col("sd_demand") * sqrt(horizon)
    return (
        skew_safe_join(
            valid_inventory, compute_store_lead_days(tables, as_of), ["store_code"]
        )
        .select(
            *STORE_PRODUCT,
            "available_days",
            "mean_demand",
            "sd_demand",
            "lead_days",
            (col("mean_demand") * horizon + safety_stock).alias("target_qty"),
            quantity("greatest(on_hand_qty + zeroifnull(pending_qty), 0)").alias(
                "position_qty"
            ),
        )
        .withColumn("order_qty", expr("greatest(target_qty - position_qty, 0D)"))
    )


def compute_in_stock_demand(ledger: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Compute daily demand statistics and ``on_hand_qty`` per store and recently sold product.

    Demand is unobserved during a stockout, so only days with stock or positive net sales count as
    ``available_days``. To avoid a date spine, in-stock days are derived from stock transitions, and
    the mean and variance are adjusted to include available days without sales as zeros.
    """
    cutoff_date = as_of - timedelta(n_days)
    is_recent = col("txn_date") > cutoff_date
    daily_lot_totals = (
        movements(ledger, as_of)
        .groupBy(*STOCK_KEY, greatest("txn_date", lit(cutoff_date)).alias("txn_date"))
        .agg(*(total_quantity(name).alias(name) for name in ("net_qty", "sold_qty")))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("net_qty", "sold_qty"))
    has_sales = is_recent & (col("sold_qty") > 0)
    daily_demand = when(has_sales, col("sold_qty").cast("double"))
    has_opening_stock = ~is_recent & (col("turn") == 1)
    in_stock_days = zeroifnull(days_in_stock(as_of)) - count_if(has_opening_stock)
    stockout_sale_days = count_if(has_sales & expr("lots_in_stock = 0 AND turn = 0"))
    sale_day_ratio = col("selling_days") / col("available_days")
    variance = sale_day_ratio * (
        col("variance") + (1 - sale_day_ratio) * col("mean") ** 2
    )
    return (
        product_transitions(with_lot_transitions(daily_lot_totals), *sum_exprs)
        .groupBy(*STORE_PRODUCT)
        .agg(
            (in_stock_days + stockout_sale_days).alias("available_days"),
            count(daily_demand).alias("selling_days"),
            avg(daily_demand).alias("mean"),
            var_pop(daily_demand).alias("variance"),
            total_quantity("net_qty").alias("on_hand_qty"),
        )
        .filter("selling_days > 0")
        .select(
            *STORE_PRODUCT,
            "available_days",
            (sale_day_ratio * col("mean")).alias("mean_demand"),
            sqrt(variance).alias("sd_demand"),
            "on_hand_qty",
        )
    )


def compute_store_lead_days(tables: Tables, as_of: date) -> DataFrame:
    """Compute mean ``lead_days`` per known store, falling back to the chain-wide mean, then 0."""
    lead_time_totals = (
        compute_transfer_lead_times(tables, as_of)
        .groupBy(col("delivery_to").alias("store_code"))
        .agg(F.sum("lead_days").alias("days"), count("lead_days").alias("transfers"))
    )
    chain_mean = lead_time_totals.agg(ratio("sum(days)", "sum(transfers)")).scalar()
    lead_days = coalesce(ratio("days", "transfers"), chain_mean, lit(0.0))
    stores = skew_safe_join(tables[STORES], lead_time_totals, ["store_code"], "left")
    return stores.select("store_code", lead_days.alias("lead_days"))
