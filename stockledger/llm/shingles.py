"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockledger.llm.batches import byte_lengths, lengths_to_offsets

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's shingles of ``ngram_size`` words.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    ``ngram_size`` words yields a single shingle, and a text with no words yields none.
    """
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    return [
        (
            _sorted_unique(ngram_hashes[start : stop - ngram_size + 1])
            if stop - start >= ngram_size
            else hash_ngrams(hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in itertools.pairwise(offsets.tolist())
    ]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened word hashes and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = byte_lengths(tokens.values) > 0
    words = tokens.values.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices
    ]
    return hashes, lengths_to_offsets(is_word)[tokens.offsets]


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Convert a non-empty list of NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(a) for a in arrays]), np.concatenate(arrays)
    )


def hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` words."""
    count = max(len(words) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes = (hashes + words[offset : offset + count]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    ]
