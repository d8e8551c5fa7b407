"""Daily net movements per stock key, maintained in Spark's state store.

A streaming aggregation by key and day would emit only the days updated by a micro-batch, but
balances need every day for a key. The state is therefore one list per key, collected by a built-in
aggregate. Each micro-batch is pre-aggregated, so it adds only a few entries per affected day,
regardless of its row count.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct

from stockledger.functions.amounts import quantity
from stockledger.operators.balances import net_by_day
from stockledger.operators.ledger import STOCK_KEY
from stockledger.operators.partitions import spread

# A stored daily total takes far fewer bytes than a fact line.
_DAYS_EXPANSION = 4


def pre_aggregate_locally(df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Partially sum ``sum_columns`` in each task, grouped by all other columns, without a shuffle.

    A stream may aggregate only once. This runs before that step to reduce skew, so a hot key with
    a third of all lines contributes few rows. Column types must be wide enough to hold the sums.

    A partial sum stays buffered only while each Arrow batch adds to it, and is then emitted. A task
    therefore holds at most two batches of rows, and rows that are far apart may not be combined.
    """
    group_columns = [name for name in df.columns if name not in sum_columns]
    output_columns = [
        name if name in group_columns else f"{name}_sum" for name in df.columns
    ]
    aggregations = [*((name, "sum") for name in sum_columns), ([], "count_all")]

    def aggregate_batches(
        batches: Iterable[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pyarrow.Table.from_batches([*buffered, batch])
            groups = table.group_by(group_columns, use_threads=False).aggregate(
                aggregations
            )
            partial_sums = (
                groups.select(output_columns)
                .rename_columns(table.schema.names)
                .cast(table.schema)
            )
            has_multiple_rows = pyarrow.compute.greater(groups["count_all"], 1)
            yield from partial_sums.filter(
                pyarrow.compute.invert(has_multiple_rows)
            ).to_batches()
            buffered = partial_sums.filter(has_multiple_rows).to_batches()
        yield from buffered

    return df.mapInArrow(aggregate_batches, df.schema)


def track_daily_totals(movements_df: DataFrame) -> DataFrame:
    """Aggregate a stream of movements into the full ``days`` array for each updated stock key."""
    lines_df = movements_df.select(
        *STOCK_KEY, "txn_date", quantity("net_qty").alias("net_qty")
    )
    task_totals_df = pre_aggregate_locally(lines_df, ["net_qty"])
    batch_totals_df = pre_aggregate_locally(
        task_totals_df.repartition(*STOCK_KEY, "txn_date"), ["net_qty"]
    )
    daily_totals = collect_list(struct("txn_date", "net_qty")).alias("days")
    return batch_totals_df.groupBy(*STOCK_KEY).agg(daily_totals)


def explode_daily_totals(state_df: DataFrame) -> DataFrame:
    """Flatten a :func:`track_daily_totals` batch to ``net_qty`` per stock key and ``txn_date``."""
    partitioned_df = spread(state_df, *STOCK_KEY, expansion=_DAYS_EXPANSION)
    return net_by_day(partitioned_df.select(*STOCK_KEY, inline("days")))
