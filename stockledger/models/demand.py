"""Forecast the next four weeks of sales for each store and active product."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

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
from stockledger.operators.ledger import STORE_PRODUCT, movements
from stockledger.sources.scratch import materialize

_HISTORY = History(STORE_PRODUCT)
_DAYS_CARRIED = _HISTORY.days_since("max", "first_line")

# All of these features are log-transformed, as is the label.
FEATURES = {
    "sold_last_period": "sold_qty",
    "sold_last_quarter": _HISTORY.total("sold_qty", 3),
    "sold_last_half_year": _HISTORY.total("sold_qty", 6),
    "sold_per_period": f"{_HISTORY.total('sold_qty')} / ({_DAYS_CARRIED} / {PERIOD_DAYS} + 0.5)",
    "sales": "sale_lines",
    "stock": _HISTORY.total("net_qty"),
    "sellable": f"least({_HISTORY.total('net_qty')}, {_HISTORY.total('sold_qty', 3)} / 3D)",
    "arrived": "in_qty",
    "days_unsold": _HISTORY.days_since("min", "last_sale"),
    "days_carried": _DAYS_CARRIED,
}


def forecast_demand(ledger: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Forecast the net sales of every store and product that had a sale line in the last period.

    A single chain-wide ridge regression is trained on all earlier periods to predict next-period
    sales from sales, stock and category. Ledger lines after ``as_of`` are never read. Without
    usable training data, the forecast falls back to the last period's sales.
    """
    categories = products.select("barcode", "category")
    examples = demand_examples(ledger, as_of).join(categories, "barcode", "left")
    examples = materialize(examples, "demand-examples")
    train_df = examples.filter("period > 0")
    current_df = examples.filter("period = 0")
    feature_cols = non_constant_columns(train_df, list(FEATURES))
    if not feature_cols:
        predictions = current_df.withColumn("prediction", col("sold_last_period"))
    else:
        stages = [
            FeatureHasher(
                inputCols=["category"], outputCol="category_flags", numFeatures=64
            ),
            VectorAssembler(
                inputCols=[*feature_cols, "category_flags"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=0.01),
        ]
        predictions = Pipeline(stages=stages).fit(train_df).transform(current_df)
    forecast_expr = "expm1(greatest(prediction, 0D)) AS forecast_qty"
    return predictions.selectExpr(*STORE_PRODUCT, "recent_qty", forecast_expr)


def with_actual_sales(forecast: DataFrame, ledger: DataFrame, as_of: date) -> DataFrame:
    """Join actual sales for the forecast period onto the forecast."""
    sales = next_period_movements(ledger, as_of).filter("source_type = 'SALE'")
    actuals = sales.groupBy(*STORE_PRODUCT).agg(F.sum("sold_qty").alias("actual_qty"))
    return forecast.join(actuals, list(STORE_PRODUCT), "left").select(
        *STORE_PRODUCT,
        "recent_qty",
        quantity("zeroifnull(actual_qty)").alias("actual_qty"),
        "forecast_qty",
    )


def demand_examples(ledger: DataFrame, as_of: date) -> DataFrame:
    """Build features and a next-period ``label`` for each store, product and period with a sale."""
    period_totals = (
        movements(ledger, as_of)
        .groupBy(*STORE_PRODUCT, period_index(as_of))
        .agg(
            *(F.sum(name).alias(name) for name in ("sold_qty", "net_qty", "in_qty")),
            count("sold_qty").alias("sale_lines"),
            F.expr(f"max({days_before_sql(as_of)}) AS first_line"),
            F.expr(
                f"min(if(source_type = 'SALE', {days_before_sql(as_of)}, NULL)) AS last_sale"
            ),
        )
    )
    return period_totals.select(
        *STORE_PRODUCT,
        "period",
        quantity("sold_qty").alias("recent_qty"),
        log_scale(_HISTORY.outcome("sold_qty")).alias("label"),
        *(log_scale(expr).alias(name) for name, expr in FEATURES.items()),
    ).filter("sales > 0")
