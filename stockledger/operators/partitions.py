"""Repartitioning helpers that scale the partition count with input size.

Spark sizes tasks by compressed bytes. Rows of short codes take many times more memory once sorted
or grouped, and each sort and aggregation in a stage holds its own copy. Stages that chain several
of them therefore use more, smaller partitions, keeping per-task memory constant as the input grows.
"""

from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame

from stockledger.sources.files import ClusterStorageFolder

# Target on-disk input size per task: about 300,000 fact lines.
TASK_BYTES = 4 * 2**20


def spread(rows: DataFrame, *key: str, expansion: int = 1) -> DataFrame:
    """Repartition rows by key, with one partition per ``TASK_BYTES`` of input files.

    ``expansion`` multiplies the partition count for stages that hold far more than one copy of the
    fact lines. Inputs too small to occupy all cores are left to adaptive query execution (AQE).
    """
    return co_partition([rows], *key, expansion=expansion)[0]


def co_partition(
    dfs: list[DataFrame], *key: str, expansion: int = 1
) -> list[DataFrame]:
    """Co-partition join inputs, sized as in :func:`spread`, so the join needs no extra shuffle."""
    n_partitions = ceil(sum(map(_stored_bytes, dfs)) * expansion / TASK_BYTES)
    if n_partitions <= dfs[0].sparkSession.sparkContext.defaultParallelism:
        return [df.repartition(*key) for df in dfs]
    return [df.repartition(n_partitions, *key) for df in dfs]


def _stored_bytes(rows: DataFrame) -> int:
    if rows.isStreaming:
        return 0
    paths = [unquote(path).rpartition("/") for path in rows.inputFiles()]
    folders = {
        name: ClusterStorageFolder(rows.sparkSession, name)
        for name in {path[0] for path in paths}
    }
    return sum(folders[folder].size(name) for folder, _, name in paths)
