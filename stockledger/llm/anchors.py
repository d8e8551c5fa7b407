"""Task-level logic for substring deduplication: the per-shard and per-bucket stages.

A shard is a few megabytes of complete texts, and a bucket is one partition of the hash space. They
exchange packed lists, one row per (shard, bucket) pair. Each shard deduplicates its hashes before
the shuffle, so even the most frequent passage adds only one entry per shard to its bucket.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockledger.llm.batches import (
    byte_lengths,
    flat_bytes,
    list_parent_indices,
    list_values,
    lengths_to_offsets,
)
from stockledger.llm.shingles import hash_ngrams, word_hashes

# The low 2 bits of a probe are flags; the other 30 are its fingerprint within the bucket.
_IS_ANCHOR, _IS_REPEATED = 1, 2
_FINGERPRINT_MASK = 0xFFFFFFFC
_NO_ID = np.iinfo(np.int64).max


class AnchorConfig(NamedTuple):
    """The minimum duplicate length in words, and the number of hash buckets in the index."""

    window: int
    n_buckets: int

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a complete aligned block."""
        return (self.window + 1) // 2

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) % self.n_buckets


class Shard:
    """A batch of texts with shard-wide word indices and a rolling block hash at each word."""

    def __init__(self, docs: pa.Table, config: AnchorConfig):
        self._anchoring = config
        self._number = docs["shard"][0]
        self._doc_ids = docs["doc_id"]
        self._texts = docs["text"].combine_chunks()
        hashes, self._bounds = word_hashes(self._texts)
        self._blocks = hash_ngrams(hashes, config.block)
        self._n_words = np.diff(self._bounds)
        self._text_of = np.repeat(np.arange(len(docs)), self._n_words)
        self._place = np.arange(len(hashes)) - self._bounds[self._text_of]
        self._words_left = self._n_words[self._text_of] - self._place

    def probes(self) -> pa.Table:
        """Return a probe for each distinct rolling block, flagging aligned blocks as anchors."""
        starts = self._starts(self._anchoring.block)
        is_anchor = self._place[starts] % self._anchoring.block == 0
        entries = np.sort(self._addresses(starts) | is_anchor * _IS_ANCHOR)
        run_offsets = _run_bounds(entries >> 2)
        probes = (
            entries[run_offsets[1:] - 1] | (np.diff(run_offsets) > 1) * _IS_REPEATED
        )
        return self._sent(probes >> 32, probes=probes.astype(np.int32))

    def extensions(self, hits: pa.Table) -> pa.Table:
        """Extend each anchor hit to every full window that contains it.

        Extensions are deduplicated by hash, keeping the first occurrence in the shard.
        """
        window = self._anchoring.window
        block_size = self._anchoring.block
        blocks = self._starts(block_size)
        is_hit = np.zeros(len(self._place), bool)
        is_hit[blocks] = (
            _lookup_positions(self._addresses(blocks), list_values(hits, "addresses"))
            >= 0
        )
        hits_before = lengths_to_offsets(is_hit)
        starts = self._starts(window)
        starts = starts[
            hits_before[starts + window - block_size + 1] > hits_before[starts]
        ]
        keys, (ids, positions) = self._keys(starts), self._positions(starts)
        counts = np.bincount(_find_first_occurrences(keys, ids, positions))
        first_indices = np.flatnonzero(counts)
        # Bucket and key use different hash bits, so combined they are wide enough for any corpus.
        buckets = self._anchoring.bucket_of(self._blocks[starts] + keys)
        order = first_indices[buckets[first_indices].argsort(kind="stable")]
        lists = {
            "keys": keys,
            "ids": ids,
            "starts": positions,
            "is_repeated": counts > 1,
        }
        return self._sent(
            buckets[order], **{name: values[order] for name, values in lists.items()}
        )

    def without_repeats(self, sources: pa.Table) -> pa.Table:
        """Remove windows that occur earlier in the corpus, and report them in ``repeats``."""
        window = self._anchoring.window
        starts = self._starts(window)
        matches = _lookup_positions(self._keys(starts), list_values(sources, "keys"))
        starts, matches = starts[matches >= 0], matches[matches >= 0]
        source_ids, source_starts = (
            list_values(sources, c)[matches] for c in ("ids", "starts")
        )
        ids, positions = self._positions(starts)
        is_repeat = (ids != source_ids) | (positions != source_starts)
        starts = starts[is_repeat]
        coverage_deltas = np.zeros(len(self._place) + 1, np.int64)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "text": _remove_words(self._texts, is_removed),
                "n_words": self._n_words,
                "n_removed": np.diff(lengths_to_offsets(is_removed)[self._bounds]),
                "repeats": self._repeats(
                    starts, source_ids[is_repeat], source_starts[is_repeat]
                ),
            }
        )

    def _repeats(
        self, starts: np.ndarray, ids: np.ndarray, source_starts: np.ndarray
    ) -> pa.Array:
        """Merge consecutive windows into one span while their sources are also consecutive."""
        indices = np.arange(len(starts))
        offsets = _run_bounds(
            self._text_of[starts], ids, starts - indices, source_starts - indices
        )
        run_starts = offsets[:-1]
        fields = {
            "start": self._place[starts[run_starts]],
            "length": np.diff(offsets) + self._anchoring.window - 1,
            "source_id": pa.array(ids[run_starts], mask=ids[run_starts] == _NO_ID),
            "source_start": source_starts[run_starts].astype(np.int64),
        }
        repeats = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            starts[run_starts].searchsorted(self._bounds), repeats
        )

    def _starts(self, width: int) -> np.ndarray:
        return np.flatnonzero(self._words_left >= width)

    def _addresses(self, starts: np.ndarray) -> np.ndarray:
        """Pack each block's bucket and fingerprint into a single integer."""
        hashes = self._blocks[starts]
        return self._anchoring.bucket_of(hashes) << 32 | hashes & _FINGERPRINT_MASK

    def _keys(self, starts: np.ndarray) -> np.ndarray:
        """Hash each window by combining the hashes of the two blocks that cover it."""
        last_block_starts = starts + self._anchoring.window - self._anchoring.block
        hash_pairs = np.stack(
            (self._blocks[starts], self._blocks[last_block_starts]), axis=1
        )
        return hash_ngrams(hash_pairs.ravel().view(np.uint64), 2)[::2]

    def _positions(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = self._doc_ids.fill_null(_NO_ID).to_numpy()
        return ids[self._text_of[starts]], self._place[starts].astype(np.int32)

    def _sent(self, buckets: np.ndarray, **lists: np.ndarray) -> pa.Table:
        packed = _pack_by_receiver("bucket", buckets, lists)
        return packed.append_column("shard", pa.repeat(self._number, len(packed)))


def probe_anchors(received: pa.Table) -> pa.Table:
    """Index a bucket's anchors and return the matching probes for each shard.

    Self-matches are excluded. A fingerprint collision counts as a hit and costs an unnecessary
    extension. Bucket size is bounded, so collisions stay rare regardless of corpus size.
    """
    probes = list_values(received, "probes").astype(np.int64)
    fingerprints = probes & _FINGERPRINT_MASK
    anchor_indices = _lookup_positions(
        fingerprints, fingerprints[probes & _IS_ANCHOR > 0]
    )
    hits = np.flatnonzero(anchor_indices >= 0)
    match_counts = np.bincount(anchor_indices[hits], 1 + (probes[hits] & _IS_REPEATED))
    hits = hits[match_counts[anchor_indices[hits]] > 1]
    addresses = received["bucket"][0].as_py() << 32 | fingerprints[hits]
    return _pack_by_receiver(
        "shard", _get_source_shards(received, "probes")[hits], {"addresses": addresses}
    )


def settle_extensions(received: pa.Table) -> pa.Table:
    """Return the corpus-wide first occurrence of each shard's duplicate extensions."""
    keys, ids, starts = (
        list_values(received, name) for name in ("keys", "ids", "starts")
    )
    first = _find_first_occurrences(keys, ids, starts)
    is_dup = (first != np.arange(len(keys))) | list_values(received, "is_repeated")
    lists = {
        "keys": keys[is_dup],
        "ids": ids[first[is_dup]],
        "starts": starts[first[is_dup]],
    }
    return _pack_by_receiver(
        "shard", _get_source_shards(received, "keys")[is_dup], lists
    )


def _get_source_shards(received: pa.Table, column: str) -> np.ndarray:
    return received["shard"].to_numpy()[list_parent_indices(received, column)]


def _pack_by_receiver(
    name: str, receivers: np.ndarray, lists: dict[str, np.ndarray]
) -> pa.Table:
    """Pack values into list columns, with one row per consecutive run of the same receiver."""
    bounds = _run_bounds(receivers)
    columns = {
        column: pa.ListArray.from_arrays(bounds, values)
        for column, values in lists.items()
    }
    return pa.table({name: receivers[bounds[:-1]], **columns})


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def _find_first_occurrences(
    keys: np.ndarray, ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each entry, return the index of its key's first occurrence, ordered by (id, start)."""
    order = np.lexsort((starts, ids))
    return order[_lookup_positions(keys, keys[order])]


def _lookup_positions(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Return the first position of each value in ``index``, or -1 if it is missing."""
    return pc.index_in(values, pa.array(index)).fill_null(-1).to_numpy()


def _remove_words(texts: pa.Array, is_removed: np.ndarray) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from the texts."""
    data = flat_bytes(texts)
    offsets = lengths_to_offsets(byte_lengths(texts))
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = ~is_space & (is_text_start[:-1] | np.roll(is_space, 1))
    bounds = np.flatnonzero(np.append(is_word_start, False) | is_text_start)
    keep_mask = np.ones(len(bounds) - 1, bool)
    keep_mask[is_word_start[bounds[:-1]]] = ~is_removed
    output_data = data[np.repeat(keep_mask, np.diff(bounds))]
    output_offsets = lengths_to_offsets(np.diff(bounds) * keep_mask)[
        bounds.searchsorted(offsets)
    ]
    buffers = pa.py_buffer(output_offsets), pa.py_buffer(output_data)
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(texts.type)
