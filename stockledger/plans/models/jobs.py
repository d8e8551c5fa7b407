"""Model training and scoring jobs. Predictions include actuals where the source has them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockledger.models import demand, lead_times, losses, segments, stock_outs
from stockledger.plans.defaults import LAST_QUARTER_END, REPORT_DATE
from stockledger.plans.inputs import load_ledger, load_source_tables
from stockledger.sources.feeds import PRODUCTS, SALES


def demand_forecast(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast sales per store and active product for the next four weeks."""
    ledger = load_ledger(spark, source_dir)
    forecast = demand.forecast_demand(
        ledger, load_source_tables(spark, source_dir)[PRODUCTS], as_of
    )
    return demand.with_actual_sales(forecast, ledger, as_of)


def stock_out_risk(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict the probability of a stockout within four weeks for each lot in stock."""
    ledger = load_ledger(spark, source_dir)
    return stock_outs.with_outcomes(
        stock_outs.predict_stock_outs(ledger, as_of), ledger, as_of
    )


def transfer_lead_time_model(
    spark: SparkSession, source_dir: str, trained_through: date = LAST_QUARTER_END
) -> DataFrame:
    """Train a lead time model and score all transfers dispatched after ``trained_through``."""
    return lead_times.predict_lead_times(
        load_source_tables(spark, source_dir), trained_through
    )


def product_segments(
    spark: SparkSession, source_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster products by sales volume, store coverage and sales frequency."""
    return segments.product_segments(
        load_source_tables(spark, source_dir)[SALES], as_of
    )


def shrinkage_anomalies(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Flag anomalous stock count and damage documents for audit, across all dates by default."""
    return losses.shrinkage_anomalies(load_source_tables(spark, source_dir), as_of)
