"""Build training examples from point-in-time snapshots of the ledger at the end of each period.

Dates are bucketed into four-week periods counted back from the forecast date, with period 0 the
latest. For period ``p``, features come from periods ``p`` and up, and the label comes from period
``p - 1``. Period 0 has no label yet and is used for scoring. Features are window sums over a key's
period totals, so the full history needs only one row per key and period.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stockledger.operators.ledger import movements

PERIOD_DAYS = 28


def days_before_sql(as_of: date) -> str:
    """Return a SQL expression for the number of days from ``txn_date`` to the forecast date."""
    return f"datediff(DATE '{as_of}', txn_date)"


def period_index(as_of: date) -> Column:
    """Return each line's period index, counted back from ``as_of``."""
    return expr(f"int({days_before_sql(as_of)} DIV {PERIOD_DAYS}) AS period")


@dataclass(frozen=True)
class History:
    """SQL window expressions over totals that have at most one row per ``key`` and period."""

    key: Sequence[str]

    def total(self, column: str, periods: int | None = None) -> str:
        """Return a rolling sum over ``periods``, including the current one; cumulative if None."""
        return f"zeroifnull(sum({column}) {self._past(periods)})"

    def days_since(self, aggregate: str, column: str) -> str:
        """Return the days to period end from the ``max`` or ``min`` past ``days_before_sql``."""
        return f"({aggregate}({column}) {self._past()} - period * {PERIOD_DAYS})"

    def outcome(self, column: str) -> str:
        """Return the next period's total, or 0 if it is missing."""
        is_consecutive = f"lead(period) {self._over()} = period - 1"
        return f"zeroifnull(if({is_consecutive}, lead({column}) {self._over()}, NULL))"

    def with_quiet_periods(self, totals: DataFrame) -> DataFrame:
        """Fill in missing periods after each key's first period with rows of nulls."""
        value_columns = [
            name for name in totals.columns if name not in (*self.key, "period")
        ]
        return (
            totals.selectExpr("*", f"lead(period, 1, -1) {self._over()} AS next_active")
            .selectExpr("*", "explode(sequence(period, next_active + 1, -1)) AS filled")
            .selectExpr(
                *self.key,
                *(
                    f"if(filled = period, {name}, NULL) AS {name}"
                    for name in value_columns
                ),
                "filled AS period",
            )
        )

    def _past(self, periods: int | None = None) -> str:
        lookback = "UNBOUNDED" if periods is None else periods - 1
        return self._over(f"RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW")

    def _over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self.key)} ORDER BY period DESC {frame})"


def log_scale(amount: str) -> Column:
    """Return ``ln(1 + amount)`` for a SQL expression, treating negatives and nulls as 0."""
    return expr(f"log1p(greatest(double({amount}), 0D))")


def non_constant_columns(examples: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that have more than one distinct value.

    A short history leaves some features constant. They carry no signal, but rounding errors would
    give them arbitrary weights that distort predictions as soon as the feature changes.
    """
    variation_checks = (f"max({name}) - min({name}) > 1e-9" for name in columns)
    return list(compress(columns, examples.selectExpr(*variation_checks).first()))


def next_period_movements(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return the movements in the four weeks after the forecast date, for backtesting."""
    return movements(ledger, as_of + timedelta(PERIOD_DAYS)).filter(
        col("txn_date") > as_of
    )
