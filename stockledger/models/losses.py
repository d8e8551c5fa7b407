"""Detect stock counts and damage documents with abnormally high losses for their store."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnull, when, zeroifnull

from stockledger.functions.amounts import (
    ratio,
    total_quantity,
    total_value,
    value_at_price,
)
from stockledger.operators.ledger import lines_as_of, stock_ledger
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.valuation import with_prices
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import ADJUSTMENTS, DAMAGE, PRICES
from stockledger.sources.scratch import materialize

# Line losses are capped at this quantile when fitting, so fraud does not inflate the baseline.
TRIM_QUANTILE = 0.99
# Weight of the chain-wide prior, as an equivalent number of a store's own lines.
CHAIN_PRIOR_WEIGHT = 30
# Floor on the standard deviation, as a fraction of the mean, for when past losses barely vary.
MIN_RELATIVE_SPREAD = 0.5

_BASELINE_KEY = ["store_code", "source_type"]
_LOSS_MEASURES = ("qty", "value")


def shrinkage_anomalies(
    tables: Tables, as_of: date | None = None, threshold: float = 5.0
) -> DataFrame:
    """Score each stock count and damage document against its store's baseline loss per line.

    Lost quantity and lost value each get a z-score relative to the expected loss for the
    document's line count. A document is ``flagged`` if either score reaches ``threshold``, and
    ``reason`` identifies the higher one. Surpluses in a count do not offset its shortages. Counts
    without a document number are grouped into one document per store and day.
    """
    lines = materialize(_loss_lines(tables, as_of), "loss-lines")
    fallback_date_key = when(isnull("challan_no"), col("txn_date"))
    documents = lines.groupBy(*_BASELINE_KEY, "challan_no", fallback_date_key).agg(
        F.min("txn_date").alias("txn_date"),
        count("*").alias("line_count"),
        total_quantity("lost_qty").alias("lost_qty"),
        total_value("lost_value").alias("lost_value"),
    )

    def z_score(loss: str) -> Column:
        excess = f"lost_{loss} - line_count * mean_{loss}"
        return zeroifnull(ratio(excess, f"sqrt(line_count) * spread_{loss}"))

    flagged = greatest("qty_score", "value_score") >= threshold
    reason = when(
        flagged, expr("if(qty_score >= value_score, 'many_units', 'high_value')")
    )
    return (
        skew_safe_join(documents, _store_baselines(lines), _BASELINE_KEY)
        .select(
            *_BASELINE_KEY,
            col("challan_no").alias("doc_no"),
            "txn_date",
            "line_count",
            *(f"lost_{loss}" for loss in _LOSS_MEASURES),
            *(
                expr(f"line_count * mean_{loss} AS expected_{loss}")
                for loss in _LOSS_MEASURES
            ),
            *(z_score(loss).alias(f"{loss}_score") for loss in _LOSS_MEASURES),
        )
        .withColumns({"flagged": flagged, "reason": reason})
    )


def _loss_lines(tables: Tables, as_of: date | None) -> DataFrame:
    """Return lost quantity and value per line. Lots not in the price list use the line's price."""
    ledger = stock_ledger(
        tables, [DAMAGE, ADJUSTMENTS], keep=["challan_no", "cpu AS line_cpu"]
    )
    lost_qty = "greatest(out_qty, 0)"
    return with_prices(lines_as_of(ledger, as_of), tables[PRICES]).select(
        *_BASELINE_KEY,
        "challan_no",
        "txn_date",
        expr(lost_qty).alias("lost_qty"),
        value_at_price(lost_qty, "coalesce(cpu, line_cpu, 0)").alias("lost_value"),
    )


def _store_baselines(lines: DataFrame) -> DataFrame:
    """Compute line loss mean and stddev per store and source type, smoothed by the chain prior."""
    caps = lines.groupBy("source_type").agg(
        *(
            expr(
                f"percentile_approx(nullifzero(double(lost_{loss})), {TRIM_QUANTILE}) AS {loss}"
            )
            for loss in _LOSS_MEASURES
        )
    )
    moments = {
        f"{moment}_{loss}": f"pow(least(double(lost_{loss}), {loss}), {power})"
        for loss in _LOSS_MEASURES
        for moment, power in (("mean", 1), ("square", 2))
    }
    store_totals = (
        skew_safe_join(lines, caps, ["source_type"])
        .groupBy(*_BASELINE_KEY)
        .agg(
            count("*").alias("lines"),
            *(expr(f"sum({x}) AS {m}") for m, x in moments.items()),
        )
    )
    chain_window = Window.partitionBy("source_type")

    def smooth(moment: str) -> Column:
        chain_average = F.sum(moment).over(chain_window) / F.sum("lines").over(
            chain_window
        )
        return (col(moment) + CHAIN_PRIOR_WEIGHT * chain_average) / (
            col("lines") + CHAIN_PRIOR_WEIGHT
        )

    def stddev(loss: str) -> Column:
        variance = f"square_{loss} - pow(mean_{loss}, 2)"
        return expr(
            f"sqrt(greatest({variance}, pow({MIN_RELATIVE_SPREAD} * mean_{loss}, 2)))"
        )

    return store_totals.withColumns(
        {moment: smooth(moment) for moment in moments}
    ).withColumns({f"spread_{loss}": stddev(loss) for loss in _LOSS_MEASURES})
