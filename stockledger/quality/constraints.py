"""Not-null and primary key constraints, which neither the source nor Parquet enforces.

Each check returns its results as a DataFrame and has a ``require_`` variant that raises instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, inline, isnotnull, lit, row_number

from stockledger.frames import union_all
from stockledger.session import run_concurrently
from stockledger.sources.extract import (
    GroupingSource,
    Source,
    Tables,
    conform_to_schema,
    extract_fact,
    extract_master,
)
from stockledger.sources.feeds import FACTS, MASTERS, Fact, Feed, Master

_UNIQUE_MASTERS = [master for master in MASTERS if not master.may_repeat]


class DataQualityError(ValueError):
    """Raised when data violates a constraint. The message names the table and the constraint."""


def unchecked_masters(source: Source) -> Tables:
    """Return the raw master tables with warehouse column names, without deduplication."""
    return Tables(lambda master: conform_to_schema(source.rows(master), master))


def duplicate_keys(df: DataFrame, master: Master) -> DataFrame:
    """Return duplicate non-null keys with their row counts."""
    return (
        df.filter(isnotnull(master.key))
        .groupBy(
            lit(master.table).alias("table_name"), col(master.key).alias("key_value")
        )
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def source_duplicate_keys(source: Source) -> DataFrame:
    """Return duplicate store codes and product barcodes, which would inflate report quantities."""
    return union_all(
        _find_source_duplicates(source, master) for master in _UNIQUE_MASTERS
    )


def _find_source_duplicates(source: Source, master: Master) -> DataFrame:
    if isinstance(source, GroupingSource):
        return source.repeated_keys(master).selectExpr(
            f"'{master.table}' AS table_name", "*"
        )
    return duplicate_keys(unchecked_masters(source)[master], master)


def require_no_duplicates(duplicates: DataFrame) -> None:
    """Raise ``DataQualityError`` identifying the first duplicate key, if any."""
    duplicate = duplicates.orderBy("table_name", "key_value").first()
    if duplicate:
        raise DataQualityError(
            f"{duplicate.table_name} breaks primary_key: {duplicate.key_value!r} has {duplicate.row_count} rows"
        )


def require_unique_source_keys(source: Source) -> None:
    """Raise ``DataQualityError`` if the source has duplicate store codes or product barcodes."""
    run_concurrently(
        source.spark,
        lambda master: require_no_duplicates(_find_source_duplicates(source, master)),
        sorted(_UNIQUE_MASTERS, key=lambda master: master.table),
        source.tables_at_once,
    )


def master_integrity(masters: Tables) -> DataFrame:
    """Count duplicate keys and surplus rows per master table, and flag the first that fails."""
    checks = union_all(
        duplicate_keys(masters[master], master).selectExpr(
            f"'{master.table}' AS table_name",
            f"{check_order}L AS check_order",
            "count(*) AS duplicate_keys",
            "zeroifnull(sum(row_count - 1)) AS surplus_rows",
        )
        for check_order, master in enumerate(MASTERS, start=1)
    )
    has_duplicates = col("duplicate_keys") > 0
    check_rank = row_number().over(
        Window.partitionBy(has_duplicates).orderBy("check_order")
    )
    return checks.withColumn("first_failure", has_duplicates & (check_rank == 1))


def require_master_integrity(masters: Tables) -> None:
    """Raise ``DataQualityError`` for the first master table with duplicate keys, if any."""
    failure = master_integrity(masters).filter("first_failure").first()
    if failure:
        raise DataQualityError(
            f"{failure.table_name} breaks primary_key: {failure.duplicate_keys} keys repeat"
        )


def null_counts(feed: Feed) -> list[Column]:
    """Return a null-count aggregate for each required column, aliased to the column name."""
    return [expr(f"count_if({name} IS NULL) AS {name}") for name in feed.required]


def constraint_violations(source: Source) -> DataFrame:
    """Count the rows that would fail a full load, per not-null and primary key constraint."""
    master_checks = (
        _master_violations(extract_master(source, master), master) for master in MASTERS
    )
    fact_checks = (_fact_violations(extract_fact(source, fact), fact) for fact in FACTS)
    return union_all([*master_checks, *fact_checks])


def require_no_violations(source: Source) -> None:
    """Raise ``DataQualityError`` if a full load of the source would violate any constraint."""
    violations = (
        constraint_violations(source).filter("violations > 0").collect()
    )  # one row per rule
    if violations:
        raise DataQualityError(
            "; ".join(describe_violation(*row) for row in violations)
        )


def describe_violation(table: str, column: str, rule: str, row_count: int) -> str:
    return f"{table}.{column} breaks {rule} in {row_count} rows"


def _fact_violations(df: DataFrame, fact: Fact) -> DataFrame:
    rules = [(name, "not_null", f"count_if({name} IS NULL)") for name in fact.required]
    return _count_rule_violations(df, fact, rules)


def _master_violations(df: DataFrame, master: Master) -> DataFrame:
    null_aggs = (
        expr(f"count_if({name} IS NULL) AS null_{name}") for name in master.required
    )
    key_counts = df.groupBy(master.key).agg(count("*").alias("row_count"), *null_aggs)
    duplicate_count_expr = (
        f"sum(row_count) FILTER (WHERE row_count > 1 AND {master.key} IS NOT NULL)"
    )
    rules = [(name, "not_null", f"sum(null_{name})") for name in master.required]
    return _count_rule_violations(
        key_counts, master, [*rules, (master.key, "primary_key", duplicate_count_expr)]
    )


def _count_rule_violations(
    df: DataFrame, feed: Feed, rules: list[tuple[str, str, str]]
) -> DataFrame:
    """Evaluate (column, rule, count expression) tuples in a single pass over a table."""
    struct_exprs = ", ".join(
        f"struct('{feed.table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, "
        f"coalesce({count_expr}, 0) AS violations)"
        for column, rule, count_expr in rules
    )
    return df.selectExpr(f"array({struct_exprs}) AS findings").select(
        inline("findings")
    )
