"""Global row numbers, running totals and forward fill without a single-partition window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from stockledger.frames import union_all
from stockledger.functions.windows import (
    preceding_frame,
    cumulative_frame,
    full_partition_frame,
)
from stockledger.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a running total ``<name>`` and a grand total ``<name>_overall`` for each expression.

    ``order_by`` must have no ties. Rows are range-partitioned and materialized so that range IDs
    stay stable across task retries. Each range is then summed independently, starting from an
    offset row that holds the total of the preceding ranges.
    """
    partitioned = materialize(
        df.withColumns(dict(value_exprs))
        .repartitionByRange(*order_by)
        .withColumn("range_id", spark_partition_id()),
        "ranges",
    )
    # Both frames over this window process one row per range, not the whole table.
    offset_window = Window.partitionBy("is_row").orderBy("range_id")
    offsets = (
        partitioned.groupBy("range_id")
        .agg(
            *(F.sum(name).alias(name) for name in value_exprs),
            F.min(lit(False)).alias("is_row"),
        )
        .select(
            "range_id",
            "is_row",
            *(
                F.sum(name).over(preceding_frame(offset_window)).alias(name)
                for name in value_exprs
            ),
            *(
                F.sum(name)
                .over(full_partition_frame(offset_window))
                .alias(f"{name}_overall")
                for name in value_exprs
            ),
        )
    )
    running_window = cumulative_frame(
        Window.partitionBy("range_id").orderBy("is_row", *order_by)
    )
    total_cols = [*value_exprs, *(f"{name}_overall" for name in value_exprs)]
    return (
        union_all([partitioned.withColumn("is_row", lit(True)), offsets])
        .withColumns({name: F.sum(name).over(running_window) for name in total_cols})
        .filter("is_row")
        .drop("range_id", "is_row")
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties."""
    return with_running_totals(df, order_by, {output_col: lit(1)}).drop(
        f"{output_col}_overall"
    )


def forward_fill(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value for the same ``key``.

    ``order_by`` must have no ties. As in :func:`with_running_totals`, rows are range-partitioned,
    which splits hot keys. Within each range, a key starts from a seed row that holds its last
    non-null values from the preceding ranges.
    """
    partitioned = df.repartitionByRange(key, *order_by).withColumn(
        "range_id", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    latest_aggs = (
        max_by(c, when(isnotnull(c), struct(*order_by))).alias(c) for c in columns
    )
    seed_window = preceding_frame(Window.partitionBy(key).orderBy("range_id"))
    seed_rows = (
        partitioned.groupBy(key, "range_id")
        .agg(*latest_aggs)
        .withColumns(
            {name: last(name, ignorenulls=True).over(seed_window) for name in columns}
        )
    )
    fill_window = cumulative_frame(
        Window.partitionBy(key, "range_id").orderBy("is_row", *order_by)
    )
    return (
        union_all([partitioned.withColumn("is_row", lit(True)), seed_rows])
        .withColumns(
            {name: last(name, ignorenulls=True).over(fill_window) for name in columns}
        )
        .filter("is_row")
        .drop("range_id", "is_row")
    )
