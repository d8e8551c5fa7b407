"""Start streaming queries and apply their micro-batches to stored tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockledger.frames import union_all
from stockledger.sources.scratch import materialize, scratch_space
from stockledger.sources.warehouse import Draft, Release, Warehouse

# Each batch appends only its changes. A table is compacted after this many batches to bound the
# merge-on-read cost.
MAX_APPENDED_BATCHES = 50

BatchHandler = Callable[[Draft, DataFrame], None]
Reducer = Callable[[DataFrame], DataFrame]


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a query checkpointed in ``folder``, with an available-now or processing-time trigger."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def publish_batches(
    stream_df: DataFrame, folder: str, handler: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Start a stream that applies each batch of new or updated rows to the warehouse in ``folder``.

    The batch ID is committed together with its changes, so a batch that Spark replays after a
    crash is detected and changes nothing. Batch IDs are scoped to a single checkpoint, so the
    stream rejects tables that were built under a different one.
    """
    warehouse = Warehouse(stream_df.sparkSession, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.draft() as draft:
            last_batch_id = draft.base.note.get("batch_id", -1)
            if (
                batch_id < last_batch_id
                or draft.base.note.get("stream_id", stream_id) != stream_id
            ):
                raise RuntimeError(
                    f"the checkpoint in {folder} does not match the tables there"
                )
            if batch_id == last_batch_id:
                # A replayed batch must still be computed so that the state store advances.
                batch_df.write.format("noop").mode("append").save()
                return
            handler(draft, batch_df)
            draft.publish(stream_id=stream_id, batch_id=batch_id)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(publish_batch),
        folder,
        every,
    )


@dataclass(frozen=True)
class AggregateTable:
    """A table of per-batch partial aggregates, such as sums, merged by ``combine``."""

    name: str
    combine: Reducer

    def add(self, draft: Draft, df: DataFrame) -> None:
        """Aggregate a batch and append the partial result."""
        _append(draft, self.name, self.combine(df), self.combine)

    def read(self, release: Release) -> DataFrame:
        """Return the merged aggregates."""
        return self.combine(release.read(self.name))


@dataclass(frozen=True)
class KeyedTable:
    """A table in which each batch replaces all rows for the keys it affects."""

    name: str
    key: tuple[str, ...]

    def upsert(
        self, draft: Draft, df: DataFrame, touched: DataFrame | None = None
    ) -> None:
        """Replace the rows for keys in ``df``, and delete keys that appear only in ``touched``."""
        changes = df.withColumn("is_row", lit(True))
        if touched is not None:
            changes = union_all([changes, touched.withColumn("is_row", lit(False))])
        versioned_df = changes.withColumn(
            "change_no", lit(draft.base.number).cast("bigint")
        )
        _append(draft, self.name, versioned_df, self._latest)

    def read(self, release: Release) -> DataFrame:
        """Return the table's current rows."""
        return self._latest(release.read(self.name)).drop("is_row", "change_no")

    def _latest(self, changes: DataFrame) -> DataFrame:
        max_change_no = F.max("change_no").over(Window.partitionBy(*self.key))
        latest_df = changes.withColumn("newest", max_change_no).filter(
            "is_row AND change_no = newest"
        )
        return latest_df.drop("newest")


def make_upsert_handler(target: KeyedTable, transform: Reducer) -> BatchHandler:
    """Build a batch handler for a stream that emits one full-state row per updated key.

    The rows for those keys in ``target`` are recomputed without reading earlier batches, so the
    cost scales with the batch size rather than the history.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Materialize the batch: it is used twice, and each use would rerun the stateful operator.
        with scratch_space(batch_df.sparkSession):
            states = materialize(batch_df, "touched-states")
            target.upsert(draft, transform(states), touched=states.select(*target.key))

    return upsert_batch


def _append(draft: Draft, table: str, df: DataFrame, reducer: Reducer) -> None:
    if len(draft.base.parts(table)) >= MAX_APPENDED_BATCHES:
        draft.replace(table, reducer(draft.base.read(table)))
    draft.append(table, df)
