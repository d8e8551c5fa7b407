"""Predict which in-stock lots will run out within four weeks."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from stockledger.functions.amounts import quantity
from stockledger.models.history import (
    PERIOD_DAYS,
    History,
    days_before_sql,
    log_scale,
    next_period_movements,
    period_index,
    non_constant_columns,
)
from stockledger.operators.balances import with_running_balance
from stockledger.operators.ledger import STOCK_KEY, movements
from stockledger.operators.partitions import spread
from stockledger.sources.scratch import materialize

_HISTORY = History(STOCK_KEY)
_STOCK = _HISTORY.total("net_qty")
_DAYS_CARRIED = _HISTORY.days_since("max", "first_line")
_OUT_PER_PERIOD = (
    f"{_HISTORY.total('out_qty')} / ({_DAYS_CARRIED} / {PERIOD_DAYS} + 0.5)"
)

# All features are log-scaled. The "drain" features are ratios of outflow to stock on hand.
FEATURES = {
    "stock": _STOCK,
    "out_last_period": "out_qty",
    "out_last_quarter": _HISTORY.total("out_qty", 3),
    "out_ever": _HISTORY.total("out_qty"),
    "dispatched_ever": _HISTORY.total("dispatched_qty"),
    "arrived": "in_qty",
    "drain_last_period": f"try_divide(out_qty, {_STOCK})",
    "drain_last_quarter": f"try_divide({_HISTORY.total('out_qty', 3)}, {_STOCK})",
    "drain_per_period": f"try_divide({_OUT_PER_PERIOD}, {_STOCK})",
    "times_empty": _HISTORY.total("empty_days"),
    "days_carried": _DAYS_CARRIED,
    "days_since_out": f"coalesce({_HISTORY.days_since('min', 'last_out')}, {_DAYS_CARRIED})",
    "days_since_in": f"coalesce({_HISTORY.days_since('min', 'last_in')}, {_DAYS_CARRIED})",
}


def predict_stock_outs(ledger: DataFrame, as_of: date) -> DataFrame:
    """Predict each in-stock key's ``risk`` of closing a day at or below 0 in the next period.

    Trains a logistic regression on the keys in stock at the end of each earlier period, labelled
    by whether they then ran out. Lines after ``as_of`` are never read. If the training data is
    uninformative, for example with only one class, every key gets the same smoothed base rate.
    """
    examples = materialize(stock_out_examples(ledger, as_of), "stock-out-examples")
    training = examples.filter("period > 0")
    current = examples.filter("period = 0")
    non_constant = non_constant_columns(training, [*FEATURES, "label"])
    if "label" in non_constant and len(non_constant) > 1:
        risk = _fit_risk_model(
            training, [name for name in non_constant if name != "label"]
        )
    else:
        n_examples, n_stock_outs = training.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        risk = lit((n_stock_outs + 1) / (n_examples + 2))
    return current.select(*STOCK_KEY, "stock_qty", risk.alias("risk"))


def with_outcomes(predictions: DataFrame, ledger: DataFrame, as_of: date) -> DataFrame:
    """Add ``ran_out``, the actual outcome in the forecast period, to each key's prediction."""
    by_day = next_period_movements(ledger, as_of).groupBy(*STOCK_KEY, "txn_date")
    min_changes = (
        with_running_balance(by_day.agg(F.sum("net_qty").alias("net_qty")))
        .groupBy(*STOCK_KEY)
        .agg(F.min("running_balance").alias("lowest_change"))
    )
    return predictions.join(min_changes, list(STOCK_KEY), "left").selectExpr(
        *STOCK_KEY,
        "stock_qty",
        "stock_qty + zeroifnull(lowest_change) <= 0 AS ran_out",
        "risk",
    )


def _fit_risk_model(training: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    With so few features, iteratively reweighted least squares (IRLS) needs far fewer passes over
    the data than a gradient-based solver.
    """
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        training
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        vectors
    )
    weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    terms = (col(name) * weight for name, weight in weights)
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def stock_out_examples(ledger: DataFrame, as_of: date) -> DataFrame:
    """Build features per key and period ending in stock, labelled 1 for a next-period stock-out."""
    sums = [
        F.sum(name).alias(name)
        for name in ("net_qty", "in_qty", "out_qty", "dispatched_qty")
    ]
    daily_totals = (
        # Most key-days have one line, so map-side aggregation would hold them all in memory.
        spread(movements(ledger, as_of), *STOCK_KEY, "txn_date")
        # Only the balance must be exact, and sums of doubles are much cheaper.
        .withColumns({name: col(name).cast("double") for name in ("in_qty", "out_qty")})
        .selectExpr(
            "*",
            "if(source_type = 'DELIVERY_DISPATCH', out_qty, NULL) AS dispatched_qty",
        )
        .groupBy(*STOCK_KEY, "txn_date")
        .agg(*sums)
    )
    period_totals = (
        with_running_balance(daily_totals)
        .groupBy(*STOCK_KEY, period_index(as_of))
        .agg(
            *sums,
            F.expr("count_if(running_balance <= 0) AS empty_days"),
            F.expr(f"max({days_before_sql(as_of)}) AS first_line"),
            F.expr(f"min(if(out_qty > 0, {days_before_sql(as_of)}, NULL)) AS last_out"),
            F.expr(f"min(if(in_qty > 0, {days_before_sql(as_of)}, NULL)) AS last_in"),
        )
    )
    return (
        _HISTORY.with_quiet_periods(period_totals)
        .select(
            *STOCK_KEY,
            "period",
            quantity(_STOCK).alias("stock_qty"),
            F.expr(f"double({_HISTORY.outcome('empty_days')} > 0) AS label"),
            *(log_scale(expr).alias(name) for name, expr in FEATURES.items()),
        )
        .filter("stock_qty > 0")
    )
