"""Corpus table schemas and DataFrame helpers shared across operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    xxhash64,
)

from stockledger.operators.matching import skew_safe_join
from stockledger.sources.files import ClusterStorageFolder
from stockledger.sources.scratch import materialize, materialize_result

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

OTHER_WHITE_SPACE = r"[\x09-\x0D]"

# Row limit for broadcasting a narrow table, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_TASK_BYTES = 2_000_000
_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table defined in :data:`SCHEMAS` from ``<folder>/<name>.parquet``.

    A single file no larger than a row group would be read by one task. Text processing is expensive
    enough to justify repartitioning such a table first.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    if len(df.inputFiles()) != 1:
        return df
    size = ClusterStorageFolder(spark, folder).size(f"{name}.parquet")
    n_partitions = size // _TASK_BYTES
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size <= _ROW_GROUP_BYTES
        else df
    )


def or_empty(column: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return coalesce(column, lit(""))


def split_words(text: Column, separators: str = OTHER_WHITE_SPACE) -> Column:
    """Split text on spaces and the ``separators`` regex, dropping empty tokens.

    Splitting on a single literal character is several times faster than splitting on a regex.
    """
    return array_remove(split(regexp_replace(text, separators, " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``.

    Spark would otherwise re-evaluate an expression inside a lambda for every element.
    """
    return transform(array(value), body)[0]


def text_hash() -> Column:
    """Return a 64-bit hash of the ``text`` column, identical for exact duplicates."""
    return xxhash64(or_empty("text"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def drop_rejected(
    df: DataFrame, rejected_df: DataFrame, hash_col: Column | None = None
) -> DataFrame:
    """Anti-join ``df`` against ``rejected_df`` on ``doc_id`` and ``text_hash``.

    The rejected keys are materialized and counted first, so a small set can be broadcast to avoid
    shuffling text. Pass ``hash_col`` if their hashes were not computed with :func:`text_hash`.
    """
    join_keys = ["doc_id", "text_hash"]
    rejected_keys_df = broadcast_if_small(
        store(rejected_df.select(*join_keys), "rejected")
    )
    doc_hash = text_hash() if hash_col is None else hash_col
    keyed_df = df.select(
        "doc_id", doc_hash.alias("text_hash"), struct("*").alias("doc")
    )
    return skew_safe_join(keyed_df, rejected_keys_df, join_keys, "left_anti").select(
        "doc.*"
    )


def sample_labels(labels_df: DataFrame, per_class: int) -> DataFrame:
    """Materialize the ``doc_id`` and 0/1 ``label`` of up to ``per_class`` documents per class.

    Documents are sampled by id hash, so the result does not depend on partitioning. Null ids, null
    labels and ids with conflicting labels are excluded.
    """
    valid_df = (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label")
    )
    negative_df, positive_df = (
        valid_df.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    return store(negative_df.unionByName(positive_df), "label-sample")


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files.

    This truncates lineage, so losing an executor never triggers recomputation of earlier stages.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, name)


def store_result(
    spark: SparkSession, name: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a job's final result as in :func:`store`, and delete its intermediate tables."""
    with _shuffle_cleanup_enabled(spark):
        return materialize_result(spark, name, job)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized narrow table and, if small, add a broadcast hint to avoid a shuffle."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
