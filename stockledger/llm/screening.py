"""Similarity join prefilter that prunes most texts by counting their exclusive shingles.

Only one range of the hash space is sampled. Each task packs the shingles of many texts into one
row per bucket, as a 32-bit fingerprint plus the owning text's hash. Shingles are deduplicated
map-side, so a frequent shingle adds only one entry per batch of texts. Per-bucket counts are
packed the same way, then shuffled by text hash and summed.

Every count is a lower bound: a fingerprint collision only makes a shingle look shared, so at worst
its text gets a full comparison. Bounded bucket sizes keep collisions rare at any corpus size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.batches import byte_lengths, flat_bytes, rebatch_by_bytes

# Sampling rate as a multiple of the exclusive-shingle fraction a matching text may have. Only
# affects how many texts are pruned from the join early; the rest are compared in full.
SCREENING_MARGIN = 2.2
# Number of shingles a task packs or counts at a time. Affects performance only, not matches.
BUCKET_SHINGLES = 1_000_000

# Sentinel owner for shared shingles. A text that hashes to this value gets no exclusive shingles.
_SHARED_OWNER = 0
_HASH_BYTES = 8


def sample_shingles(shingles: np.ndarray, threshold_pct: int) -> bytes:
    """Return the packed hashes in the range sampled for a minimum overlap of ``threshold_pct``."""
    max_hash = min(int(_sample_fraction(threshold_pct) * 2**64), 2**64 - 1) - 2**63
    return shingles[shingles <= max_hash].tobytes()


def count_exclusive_shingles(
    profiles: DataFrame, threshold_pct: int, bucket_size: int = BUCKET_SHINGLES
) -> DataFrame:
    """Return ``n_own`` per ``text_hash``: a lower bound on its shingles found in no other text.

    ``profiles`` is a materialized table of ``text_hash``, ``n_shingles`` and ``screened`` (from
    :func:`sample_shingles`). Exact duplicates count as one text, and zero counts are omitted.
    """
    [n_shingles] = profiles.agg(F.sum("n_shingles")).first()
    n_buckets = (
        int((n_shingles or 0) * _sample_fraction(threshold_pct)) // bucket_size + 1
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "screened", _HASH_BYTES * bucket_size):
            yield _partition_by_bucket(batch, n_buckets)

    def count_bucket(received: pa.Table) -> pa.Table:
        return pa.table(_count_exclusive_fingerprints(received, n_buckets))

    return (
        profiles.select("text_hash", "screened")
        .mapInArrow(pack_batches, "bucket bigint, prints binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(count_bucket, "bucket bigint, owners binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(_sum_counts, "text_hash bigint, n_own bigint")
    )


def _sample_fraction(threshold_pct: int) -> float:
    return min(SCREENING_MARGIN * (100 - threshold_pct) / 100, 1)


def _partition_by_bucket(batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Pack shingles into one row per bucket, sorted by owner so that column compresses well."""
    shingles = flat_bytes(batch["screened"]).view(np.int64)
    counts = byte_lengths(batch["screened"]) // _HASH_BYTES
    keys = (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF
    keys, owners = _resolve_key_owners(
        keys, batch["text_hash"].to_numpy().repeat(counts)
    )
    buckets = keys >> 32
    order = np.lexsort((owners, buckets))
    return _pack_buckets(
        buckets, prints=keys[order].astype(np.uint32), owners=owners[order]
    )


def _count_exclusive_fingerprints(received: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Count each text's exclusive fingerprints in a bucket and rebucket the counts by text hash."""
    fingerprints = _unpack_column(received, "prints", np.uint32)
    _, owners = _resolve_key_owners(fingerprints, _unpack_column(received, "owners"))
    owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
    order = np.argsort(owners % n_buckets)
    owners = owners[order]
    counts = counts[order].astype(np.uint32)
    return _pack_buckets(owners % n_buckets, owners=owners, counts=counts)


def _sum_counts(received: pa.Table) -> pa.Table:
    owners, owner_indices = np.unique(
        _unpack_column(received, "owners"), return_inverse=True
    )
    totals = np.bincount(owner_indices, _unpack_column(received, "counts", np.uint32))
    return pa.table({"text_hash": owners, "n_own": totals.astype(np.int64)})


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's sole owner, or ``_SHARED_OWNER`` if shared."""
    order = keys.argsort()
    keys, owners = keys[order], owners[order]
    starts = _run_start_indices(keys)
    mins = np.minimum.reduceat(owners, starts)
    maxes = np.maximum.reduceat(owners, starts)
    return keys[starts], np.where(mins == maxes, mins, _SHARED_OWNER)


def _run_start_indices(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Build one row per run of equal bucket ids, packing each column's slice as binary."""
    starts = _run_start_indices(buckets)

    def pack(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return pa.record_batch(
        [buckets[starts], *map(pack, columns.values())], ["bucket", *columns]
    )


def _unpack_column(table: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    return flat_bytes(table[column].combine_chunks()).view(dtype)
