"""Vectorized byte-level BPE encoding and decoding.

A conventional encoder processes one word at a time, repeatedly searching for its best pair. Here,
each task collects the distinct words in a large batch of documents, indexes the positions of every
mergeable token pair, and applies the merges in a single pass in rank order. Each merge takes a few
array operations over all its occurrences, and only the new pairs formed with its left and right
neighbours are added to the index. Each word is tokenized independently, so batches are independent
too: there is no shuffle, and memory is bounded by the batch size.
"""

import base64
import hashlib
import heapq
import itertools
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.types import BinaryType, StructField, StructType

from stockledger.llm.batches import (
    byte_lengths,
    flat_bytes,
    map_texts,
    lengths_to_offsets,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by the published byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches amortize the fixed cost of each merge and have fewer distinct words per byte.
# A task needs about twenty times this much memory.
REPLAY_BYTES = 4 << 20

_NO_TOKEN = -1


class BytePairCodec:
    """Encoder and decoder for a trained BPE vocabulary. Token ids are ranks, contiguous from 0."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[token] for token in tokens] != list(range(len(tokens))):
            raise ValueError("ranks must run from 0 without gaps or repeats")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must have a rank")
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for rank, token in enumerate(tokens)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        # Append a sentinel that matches no pair, so binary search results stay in bounds.
        table = np.array([*merges, (np.iinfo(np.int64).max, _NO_TOKEN)], np.int64)
        self._pair_keys = table[:, 0].copy()
        self._pair_ranks = table[:, 1].astype(np.int32)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a file with a base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        ranks_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = (
            line.split() for line in ranks_path.read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Special tokens are treated as plain text."""
        chunks, text_offsets = _split_at_spaces(texts)
        chunks = chunks.dictionary_encode()
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        word_to_index = defaultdict(itertools.count().__next__)
        word_indices = array("i")
        chunk_offsets = array("i", [0])
        for chunk in chunks.dictionary.to_numpy(zero_copy_only=False):
            word_indices.extend(map(word_to_index.__getitem__, pretokenize(chunk)))
            chunk_offsets.append(len(word_indices))
        word_tokens = self._replay([word.encode() for word in word_to_index])
        chunk_tokens = _concatenate(
            word_tokens, np.asarray(word_indices), np.asarray(chunk_offsets)
        )
        return _concatenate(chunk_tokens, chunks.indices, text_offsets)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Out-of-vocabulary ids raise ``IndexError``."""
        offsets = lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._tokens.take(token_ids.flatten())
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))

    def _replay(self, words: list[bytes]) -> pa.Array:
        """Apply the merges in rank order and return the token ids of each word.

        All words share one array-backed doubly linked list, separated by empty slots. A merge
        writes its token to the left position and unlinks the right one.
        """
        separators = lengths_to_offsets([len(word) + 1 for word in words])
        tokens = self._byte_ids[np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)]
        tokens[separators] = _NO_TOKEN
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        # Rank of the pending merge at each position. Index entries with another rank are stale.
        pending_ranks = np.full(len(tokens), _NO_TOKEN, np.int32)
        index = _PairIndex()

        def index_pairs(left: np.ndarray) -> None:
            pending_ranks[left] = ranks = self._merge_ranks(
                tokens[left], tokens[next_pos[left]]
            )
            index.add(ranks, left)

        index_pairs(positions[:-1])
        for rank, left in index.in_rank_order():
            left = left[pending_ranks[left] == rank]
            if not len(left):
                continue
            left = _drop_overlaps(np.sort(left), next_pos)
            right = next_pos[left]
            tokens[left] = rank
            tokens[right] = pending_ranks[right] = _NO_TOKEN
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors] = left
            predecessors = prev_pos[left]
            is_unmerged = np.concatenate(([True], predecessors[1:] != left[:-1]))
            index_pairs(np.concatenate((predecessors[is_unmerged], left)))
        valid = tokens != _NO_TOKEN
        return pa.ListArray.from_arrays(
            np.cumsum(valid, dtype=np.int32)[separators], tokens[valid]
        )

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_TOKEN
        )


class _PairIndex:
    """Inverted index from a token pair's merge rank to the positions where the pair occurs."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != _NO_TOKEN)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:stop])

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest-ranked entry until empty, including entries added during iteration."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            yield rank, np.concatenate(self._positions.pop(rank))


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at spaces, returning the chunks and each text's offset into them.

    The split pattern always starts a word at a space adjacent to a visible character. Most chunks
    between such spaces are duplicates, so the slow regex only has to run once per distinct chunk.
    """
    data = flat_bytes(texts)
    text_offsets = lengths_to_offsets(byte_lengths(texts))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    chunks = pa.LargeStringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
    return chunks, chunk_offsets.searchsorted(text_offsets)


def _concatenate(
    lists: pa.Array, indices: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.Array:
    """Take the lists at ``indices`` and concatenate each group delimited by ``bounds``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(bounds), selected.values)


def _drop_overlaps(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
    overlaps = next_pos[left[:-1]] == left[1:]
    if not overlaps.any():
        return left
    indices = np.arange(len(left))
    run_starts = np.maximum.accumulate(
        np.where(np.concatenate(([False], overlaps)), 0, indices)
    )
    return left[(indices - run_starts) % 2 == 0]


def encode(
    df: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns plus ``token_ids``.

    Null or empty text produces no tokens. Duplicate rows are preserved, other columns are not read,
    and empty input returns an empty result.
    """
    return map_texts(
        df,
        lambda texts: [codec.encode(texts)],
        "token_ids array<int>",
        keep,
        block_bytes=REPLAY_BYTES,
    )


def decode(
    encoded_df: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` and return the ``keep`` columns plus ``decoded``.

    The output is binary because a truncated list may end mid-character. A null list is treated as
    empty, a list containing a null id decodes to null, and an out-of-vocabulary id fails the job.
    """
    schema = StructType(
        [*encoded_df.select(*keep).schema, StructField("decoded", BinaryType())]
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_columns, token_ids = batch.columns
            decoded = codec.decode(token_ids).cast(pa.binary())
            yield pa.record_batch([*passthrough_columns, decoded], names=schema.names)

    token_ids = coalesce("token_ids", F.array()).alias("decoded")
    return encoded_df.select(*keep, token_ids).mapInArrow(decode_batches, schema)


def encode_and_verify(
    df: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode as in :func:`encode`, then decode in the same pass for round-trip verification.

    Adds ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers), and
    ``decoded_sha256``, which must equal the digest of the original text.
    """

    def round_trip(texts: pa.Array) -> list:
        token_ids = codec.encode(texts)
        flat_ids = token_ids.values.to_numpy().astype("<u4")
        offsets = token_ids.offsets.to_numpy()
        return [
            token_ids,
            np.diff(offsets),
            [
                hashlib.sha256(flat_ids[a:b]).hexdigest()
                for a, b in itertools.pairwise(offsets)
            ],
            [
                hashlib.sha256(text.as_py()).hexdigest()
                for text in codec.decode(token_ids)
            ],
        ]

    return_ddl = (
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return map_texts(df, round_trip, return_ddl, keep, block_bytes=REPLAY_BYTES)
