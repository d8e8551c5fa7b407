"""LSH signatures that always collide at least once for similar sets, and rarely for other sets.

Two similar sets differ in few tokens. If the tokens are hash-partitioned into enough parts, then by
the pigeonhole principle one part has fewer than ``dimension`` differences. Within a part, each
token is assigned a ``dimension``-bit vector, and each non-zero mask selects the tokens whose masked
vector has odd parity. With fewer differing vectors than dimensions, some mask selects none of them,
so the two sets are identical under that mask. This is Pagh's "CoveringLSH" (2016). Unlike MinHash
it has no false negatives, and unlike prefix filtering it does not rely on rare tokens.
"""

from dataclasses import dataclass

import numpy as np

from stockledger.llm.shingles import hash_ngrams


@dataclass(frozen=True)
class Covering:
    """CoveringLSH signature generator for a Jaccard similarity threshold of ``percent``.

    Each increment of ``dimension`` doubles the signature count and reduces false positives
    severalfold.
    """

    percent: int
    dimension: int

    @classmethod
    def for_crowd(cls, percent: int, n_sets: int) -> "Covering":
        """Create a covering whose mask count scales with the square root of ``n_sets``."""
        return cls(percent, min(max(n_sets.bit_length() // 2 + 3, 6), 11))

    def signatures(
        self, shared_tokens: np.ndarray, size: int, set_id: int
    ) -> np.ndarray:
        """Compute signatures for a set of ``size`` tokens; only ``shared_tokens`` occur elsewhere.

        The larger set in a pair determines the part count, so signatures are also generated for the
        part counts of larger candidate matches. Signatures for the set's own size come first.
        """
        placeholder_tokens = _hash_with_seed(
            np.arange(size - len(shared_tokens)), set_id
        )
        tokens = np.concatenate((shared_tokens.view(np.uint64), placeholder_tokens))
        part_counts = [self._n_parts(size)]
        max_parts = self._n_parts(100 * size // self.percent)
        while part_counts[-1] < max_parts:
            part_counts.append(_next_part_count(part_counts[-1]))
        return np.concatenate([self._sign(tokens, n_parts) for n_parts in part_counts])

    def sample(
        self, shared_tokens: np.ndarray, size: int, set_id: int, count: int
    ) -> np.ndarray:
        """Sample ``count`` of the :meth:`signatures` for the set's own size.

        Sets of similar size are sampled at the same indices.
        """
        n_signatures = self._n_parts(size) * (2**self.dimension - 1)
        return self.signatures(shared_tokens, size, set_id)[
            np.arange(count) * n_signatures // count
        ]

    def _n_parts(self, larger_size: int) -> int:
        max_differences = 2 * larger_size * (100 - self.percent) // (100 + self.percent)
        n_parts = 1
        while n_parts * self.dimension <= max_differences:
            n_parts = _next_part_count(n_parts)
        return n_parts

    def _sign(self, tokens: np.ndarray, n_parts: int) -> np.ndarray:
        """Sum the selected tokens for all masks at once with a fast Walsh-Hadamard transform."""
        hashes = _hash_with_seed(tokens, n_parts)
        n_masks = 2**self.dimension - 1
        sums = np.zeros((n_parts, n_masks + 1), np.uint64)
        np.add.at(
            sums,
            ((hashes >> 32) % n_parts, (hashes & 0xFFFFFFFF) % n_masks + 1),
            tokens,
        )
        for bit in range(self.dimension):
            even, odd = np.moveaxis(sums.reshape(-1, 2, 1 << bit), 1, 0)
            even[...], odd[...] = even + odd, even - odd
        mask_sums = (sums[:, :1] - sums[:, 1:]).ravel()
        return (mask_sums + _hash_with_seed(np.arange(len(mask_sums)), n_parts)).view(
            np.int64
        )


def _next_part_count(n_parts: int) -> int:
    """Increase the part count by about 25%, so each set needs signatures for only a few counts."""
    return n_parts + max(n_parts // 4, 1)


def _hash_with_seed(values: np.ndarray, seed: int) -> np.ndarray:
    seeded = np.stack(
        (np.full(len(values), seed, np.uint64), values.astype(np.uint64)), axis=1
    )
    return hash_ngrams(seeded.ravel() + np.uint64(1), 2)[::2].view(np.uint64)
