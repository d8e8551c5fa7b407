"""Exact substring deduplication using fixed-block anchors.

Each text is split into anchors: non-overlapping blocks of half a window. Any full window contains
at least one anchor, so it is enough to index the anchors and probe the index with the block
starting at each word:

1. Texts are materialized in size-bounded shards. Each shard sends four bytes per distinct block to
   the bucket that holds that partition of the anchor index, and receives its hits.
2. Each hit is extended left and right to every window that contains it. Joining hits to all their
   matching anchors would be quadratic for frequent passages. Instead, anchors are extended too,
   equal extensions are grouped, and the earliest becomes the source of the others.
3. Consecutive extensions with consecutive sources are merged into maximal repeats and removed.

Words and extensions are identified by 64-bit hashes. Extension hashes are only compared within a
bucket or shard. See :mod:`.anchors` for the executor-side logic.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockledger.llm.anchors import (
    AnchorConfig,
    Shard,
    probe_anchors,
    settle_extensions,
)
from stockledger.llm.batches import rebatch_by_bytes
from stockledger.llm.corpus import or_empty, store

WINDOW_WORDS = 20
# Bytes of text a task holds in memory at a time. Affects performance only, not results.
SHARD_BYTES = 4 << 20

_OCCURRENCES_SCHEMA = "keys array<bigint>, ids array<bigint>, starts array<int>"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, length: bigint, source_id: bigint, source_start: bigint>>"
)


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a span of ``window`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by starting word offset. Words are split on ASCII
    whitespace and compared without normalization. Matching uses the original input, not the text
    left after removals.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with whitespace preserved,
    ``n_words``, ``n_removed`` and ``repeats``. Each repeat has a ``start`` and ``length`` in words,
    plus the ``source_id`` and ``source_start`` of its first occurrence. A repeat ends when its next
    window has a different earliest source or none, so repeats may overlap.

    Null texts are treated as empty, and long texts are never truncated. Null ids sort last. Rows
    that tie on id and offset are not deduplicated against each other, so duplicate rows get the
    same result. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    shards = _assign_shards(docs, shard_bytes)
    config = AnchorConfig(
        window, n_buckets=max(shards.select("shard").distinct().count(), 1)
    )
    texts_by_shard = shards.groupBy("shard")
    hits = _find_repeated_anchors(shards, config, shard_bytes)
    extensions = texts_by_shard.cogroup(hits.groupBy("shard")).applyInArrow(
        lambda rows, shard_hits: Shard(rows, config).extensions(shard_hits),
        f"bucket bigint, {_OCCURRENCES_SCHEMA}, is_repeated array<boolean>, shard bigint",
    )
    sources = extensions.groupBy("bucket").applyInArrow(
        settle_extensions, f"shard bigint, {_OCCURRENCES_SCHEMA}"
    )
    return texts_by_shard.cogroup(sources.groupBy("shard")).applyInArrow(
        lambda rows, matches: Shard(rows, config).without_repeats(matches),
        _RESULT_SCHEMA,
    )


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Materialize the texts with a ``shard`` id, assigned in input order to avoid key skew."""

    def add_shard_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for shard_id, batch in enumerate(
            rebatch_by_bytes(batches, "text", shard_bytes), base_id
        ):
            yield batch.append_column("shard", pa.repeat(shard_id, len(batch)))

    df = docs.select(col("doc_id").cast("bigint"), or_empty("text").alias("text"))
    return store(
        df.mapInArrow(add_shard_ids, "doc_id bigint, text string, shard bigint"),
        "shards",
    )


def _find_repeated_anchors(
    shards: DataFrame, config: AnchorConfig, shard_bytes: int
) -> DataFrame:
    """Materialize, per shard, the ``addresses`` of duplicated blocks that match an anchor.

    Texts are read without a shuffle, so a shard split across batches emits probes for each part.
    """

    def emit_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, rebatch_by_bytes(batches, "text", shard_bytes)):
            for shard_id in table["shard"].unique():
                rows = table.filter(pc.equal(table["shard"], shard_id))
                yield from Shard(rows, config).probes().to_batches()

    probes = shards.mapInArrow(
        emit_probes, "bucket bigint, probes array<int>, shard bigint"
    )
    schema = "shard bigint, addresses array<bigint>"
    return store(
        probes.groupBy("bucket").applyInArrow(probe_anchors, schema), "anchor-hits"
    )
