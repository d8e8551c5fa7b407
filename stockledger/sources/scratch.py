"""Intermediate tables materialized on shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stockledger.sources.files import ClusterStorageFolder

_active_scratch_dir: ContextVar[str | None] = ContextVar("scratch_space", default=None)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Consume results inside it.

    Scratch tables created outside such a context are kept, since a result may read them later.
    """
    scratch_dir = ClusterStorageFolder(spark, _get_scratch_root(spark)).new_subfolder(
        "stockledger-"
    )
    token = _active_scratch_dir.set(scratch_dir.location)
    try:
        yield
    finally:
        _active_scratch_dir.reset(token)
        scratch_dir.remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under the folder that the cluster names in ``spark.checkpoint.dir``."""
    root = _active_scratch_dir.get() or _get_scratch_root(spark).rstrip("/")
    return f"{root}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_counts(
    df: DataFrame, prefix: str, *columns: str
) -> tuple[DataFrame, list[int]]:
    """Like :func:`materialize`, but also count non-null values in ``columns`` during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(count(c).alias(c) for c in columns)), prefix
    )
    return materialized_df, [observation.get[column] for column in columns]


def materialize_result(
    spark: SparkSession, prefix: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Write a job's result to a scratch table and delete its intermediate tables."""
    path = new_scratch_path(spark, prefix)
    with scratch_space(spark):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a folder in the Spark SQL warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/scratch"
