"""A Parquet warehouse with atomic multi-table commits.

A job writes to its own folder under ``runs/``, validates the output, and then publishes a small
manifest under ``releases/`` listing the folders of every table. Readers use the latest manifest,
so they never see partial writes. Published files are immutable.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockledger.frames import create_small_dataframe
from stockledger.sources.files import ClusterStorageFolder

# The column holding each row's partition value, such as its month.
PARTITION_COLUMN = "part"
SALTS_PER_PARTITION = 4
MAX_SALTS_PER_PARTITION = 16  # each salt value may produce a separate file

# Holds rows with a null partition value. It sorts before every month, so no date range includes it.
UNDATED_PARTITION = "0-undated"
_HIVE_NULL_PARTITION = (
    "__HIVE_DEFAULT_PARTITION__"  # Spark's placeholder for null in partition paths
)

PartitionFilter = Callable[[str], bool]


class PublishConflict(RuntimeError):
    """Raised when another job published a release while this one was running."""


def rebalance_by_partition(
    df: DataFrame, partition_expr: Column, sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the partition column for :meth:`Draft.replace_parts` and rebalance for good file sizes.

    Rebalancing coalesces small partitions into one task and splits large ones across many.
    Medium-sized partitions are too few to distribute evenly across tasks, so each partition is also
    salted, with a salt count that scales with the number of cores. Files are sorted by
    ``sort_columns`` so that filters on those columns can skip most Parquet pages.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_salts = min(max(num_cores, SALTS_PER_PARTITION), MAX_SALTS_PER_PARTITION)
    salted_df = df.withColumns(
        {PARTITION_COLUMN: partition_expr, "salt": expr(f"pmod(hash(*), {num_salts})")}
    )
    return (
        salted_df.hint("rebalance", PARTITION_COLUMN, "salt")
        .drop("salt")
        .sortWithinPartitions(PARTITION_COLUMN, *sort_columns)
    )


@dataclass(frozen=True)
class Release:
    """A version of the warehouse published by one job. Release 0 is the empty warehouse."""

    warehouse: "Warehouse"
    number: int
    schemas: Mapping[str, str]
    folders: Mapping[str, Mapping[str, str]]  # table -> partition -> folder
    note: Mapping[str, Any]  # progress metadata recorded by publishing jobs

    def parts(self, table: str) -> list[str]:
        """Return a table's partitions, or an empty list if it was never published."""
        return list(self.folders.get(table, ()))

    def read(
        self,
        table: str,
        schema: str | None = None,
        parts: PartitionFilter = lambda partition: True,
    ) -> DataFrame:
        """Read a table or selected partitions. Given a schema, an unpublished table is empty."""
        spark = self.warehouse.spark
        storage = self.warehouse.files
        schema = schema or self.schemas.get(table)
        if schema is None:
            raise LookupError(
                f"no table {table} has been published in {storage.folder}"
            )
        partition_folders = self.folders.get(table, {})
        paths = [
            storage.location(folder)
            for partition, folder in partition_folders.items()
            if parts(partition)
        ]
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)


class Warehouse:
    """A folder of published tables, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.files = ClusterStorageFolder(spark, folder)

    def current(self) -> Release:
        """Return the latest release. Reuse it for consistent reads across tables."""
        manifest_path = self.files.last_matching("releases/*.json")
        if manifest_path is None:
            return Release(self, 0, {}, {}, {})
        return Release(self, **json.loads(self.files.read_text(manifest_path)))

    def draft(self) -> "Draft":
        """Start a draft of the next release."""
        return Draft(self.current())

    def unused_folders(self) -> list[str]:
        """List folders the latest release does not reference: replaced data and abandoned drafts.

        They are safe to delete once no reader is using an older release. Drafts that can still be
        published are excluded.
        """
        release = self.current()
        referenced = {
            folder
            for partitions in release.folders.values()
            for folder in partitions.values()
        }

        def find_unreferenced(folder: str) -> list[str]:
            if folder in referenced:
                return []
            if not any(path.startswith(f"{folder}/") for path in referenced):
                return [self.files.location(folder)]
            children = self.files.matching(f"{folder}/[a-z]*")
            return [path for child in children for path in find_unreferenced(child)]

        runs = (
            run for run in self.files.matching("runs/*") if run < _run_prefix(release)
        )
        return [path for run in runs for path in find_unreferenced(run)]


class Draft:
    """Staged changes for the next release. Unmodified tables carry over from the base release.

    When used as a context manager, it deletes its staged files on exit unless it was published.
    """

    def __init__(self, base: Release):
        self.base = base
        self._files = base.warehouse.files
        self._run = self._files.new_subfolder(_run_prefix(base))
        self._schemas = dict(base.schemas)
        self._folders = dict(base.folders)
        self._may_be_published = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if not self._may_be_published:
            self._run.remove()

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite an entire table, even if ``df`` is empty."""
        self._folders[table] = {"all": self._write(table, df)}

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table as a new partition."""
        partition = f"added_{self.base.number + 1}"
        folder = self._write(table, df, subfolder=f"{table}_added")
        self._folders[table] = {**self._folders.get(table, {}), partition: folder}

    def replace_parts(
        self, table: str, df: DataFrame, should_replace: PartitionFilter
    ) -> None:
        """Overwrite selected partitions with rows prepared by :func:`rebalance_by_partition`.

        Unlike dynamic partition overwrite, this also clears selected partitions with no new rows.
        """
        folder = self._write(table, df, partition_by=PARTITION_COLUMN)
        new_folders = self._files.matching(f"{folder}/{PARTITION_COLUMN}=*")
        existing_folders = self._folders.get(table, {})
        self._folders[table] = {
            **{
                partition: path
                for partition, path in existing_folders.items()
                if not should_replace(partition)
            },
            **{_parse_partition_value(path): path for path in new_folders},
        }

    def preview(self) -> Release:
        """Return the release that readers would see if the draft were published now."""
        return replace(
            self.base,
            number=self.base.number + 1,
            schemas=dict(self._schemas),
            folders=dict(self._folders),
        )

    def publish(self, **note: Any) -> Release:
        """Commit all changes atomically. Fails if another job published since the draft began."""
        release = replace(self.preview(), note={**self.base.note, **note})
        manifest = {
            name: value for name, value in vars(release).items() if name != "warehouse"
        }
        # If storage fails mid-call, the release may already exist, so its files must be kept.
        self._may_be_published = True
        if not self._files.create_text(
            f"releases/{release.number:010d}.json", json.dumps(manifest)
        ):
            self._may_be_published = False
            raise PublishConflict(
                f"{self._files.folder} already has a release {release.number}"
            )
        return release

    def _write(
        self,
        table: str,
        df: DataFrame,
        subfolder: str = "",
        partition_by: str | None = None,
    ) -> str:
        folder = f"{self._run.name}/{subfolder or table}"
        df.write.parquet(self._files.location(folder), partitionBy=partition_by)
        self._schemas[table] = ", ".join(
            f"{name} {data_type}"
            for name, data_type in df.dtypes
            if name != partition_by
        )
        return folder


def _parse_partition_value(folder: str) -> str:
    value = folder.rpartition("=")[2]
    return UNDATED_PARTITION if value == _HIVE_NULL_PARTITION else value


def _run_prefix(base: Release) -> str:
    return f"runs/{base.number + 1:010d}-"
