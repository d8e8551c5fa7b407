"""Executor-side logic for the Jaccard join: building and comparing groups of token sets.

A group stores the union of its members' tokens once, plus one bitmap per member. Group size is
capped, so a comparison uses bounded time and memory however many near-duplicates a text has.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

MAX_MEMBERS = 256
# Maximum bit matrix size (members x union tokens). A set that exceeds it gets its own group.
MAX_CELLS = 2_000_000


class Member(NamedTuple):
    """A token set to be grouped. ``shared`` lists its tokens found in other sets, rarest first.

    It is added to the current group if that already contains ``tightness`` percent of those tokens.
    """

    set_id: int
    doc_id: int
    hub: int | None
    size: int
    shared: np.ndarray
    n_indexed: int
    n_probes: int
    tightness: int
    is_signed: bool = False


def build_groups(members: Iterable[Member]) -> Iterator[dict]:
    """Split a stream of token sets into groups. Similar sets are expected to be adjacent."""
    group, union = [], None
    for member in members:
        tokens = np.sort(member.shared)
        if group:
            new_tokens = tokens[
                union.take(union.searchsorted(tokens), mode="clip") != tokens
            ]
            n_cells = (len(group) + 1) * (len(union) + len(new_tokens))
            same_key = (member.hub, member.is_signed) == (
                group[0].hub,
                group[0].is_signed,
            )
            is_similar = same_key and 100 * len(new_tokens) <= (
                100 - member.tightness
            ) * len(tokens)
            if is_similar and len(group) < MAX_MEMBERS and n_cells <= MAX_CELLS:
                group.append(member)
                union = np.insert(union, union.searchsorted(new_tokens), new_tokens)
                continue
            yield _build_group_row(group, union)
        group, union = [member], tokens
    if group:
        yield _build_group_row(group, union)


def _build_group_row(members: list[Member], union: np.ndarray) -> dict:
    bits = np.zeros((len(members), len(union)), bool)
    index_mask, probe_mask = np.zeros((2, len(union)), bool)
    for row, member in zip(bits, members, strict=True):
        columns = union.searchsorted(member.shared)
        row[columns] = True
        index_mask[columns[: member.n_indexed]] = True
        probe_mask[columns[: member.n_probes]] = True
    return {
        "group": members[0].set_id,
        "hub": members[0].hub,
        "is_signed": members[0].is_signed,
        "set_ids": [member.set_id for member in members],
        "indexed": union[index_mask],
        "probes": union[probe_mask],
        "doc_ids": [member.doc_id for member in members],
        "sizes": [member.size for member in members],
        "tokens": union,
        "bits": np.packbits(bits, axis=1).tobytes(),
    }


@dataclass(frozen=True)
class Group:
    """A stored group of token sets. Member bitmaps stay packed until :meth:`open` is called."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def read(cls, record: pa.StructScalar) -> Self:
        arrays = [
            record[name].values.to_numpy() for name in ("doc_ids", "sizes", "tokens")
        ]
        bits = np.frombuffer(record["bits"].as_buffer(), np.uint8)
        return cls(*arrays, bits.reshape(len(arrays[0]), -1))

    def open(self, columns: np.ndarray) -> np.ndarray:
        """Unpack the member-by-token bit matrix and return the given token columns."""
        return np.unpackbits(self.bits, axis=1)[:, columns]


class Matches(NamedTuple):
    """Intersection size, union size and ``linked`` match flag for each query-member pair."""

    query_ids: np.ndarray
    member_ids: np.ndarray
    overlap: np.ndarray
    union: np.ndarray
    linked: np.ndarray


def match_group(queries: Group, group: Group, threshold_pct: int) -> Matches | None:
    """Match all ``queries`` against a group, or return ``None`` if it is pruned before unpacking.

    Pruning uses an upper bound on Jaccard similarity: no member shares more tokens with a query
    than the group's union does, and a pair's union is at least as large as both the query and the
    group's smallest member.
    """
    _, query_cols, group_cols = np.intersect1d(
        queries.tokens, group.tokens, assume_unique=True, return_indices=True
    )
    query_bits = queries.open(query_cols)
    max_overlap = query_bits.sum(axis=1, dtype=np.int64)
    eligible = 100 * max_overlap >= threshold_pct * np.maximum(
        queries.sizes, group.sizes.min()
    )
    if not eligible.any():
        return None
    product = query_bits[eligible].astype(np.float64) @ group.open(group_cols).T.astype(
        np.float64
    )
    overlap = product.astype(np.int64)
    union = queries.sizes[eligible, None] + group.sizes - overlap
    is_match = 100 * overlap >= threshold_pct * union
    return Matches(queries.doc_ids[eligible], group.doc_ids, overlap, union, is_match)


def every_link(matches: Matches) -> list[np.ndarray]:
    """Return both document ids, the intersection size and the union size of each matching pair."""
    rows, cols = np.nonzero(matches.linked)
    endpoints = matches.query_ids[rows], matches.member_ids[cols]
    return [*endpoints, matches.overlap[rows, cols], matches.union[rows, cols]]


def spanning_links(matches: Matches) -> list[np.ndarray]:
    """Return the endpoints of at most one edge per document, preserving connected components."""
    max_id = np.iinfo(np.int64).max
    row_labels = matches.query_ids
    col_labels = matches.member_ids
    while True:
        col_labels = np.minimum(
            col_labels,
            np.where(matches.linked, row_labels[:, None], max_id).min(axis=0),
        )
        updated = np.minimum(
            row_labels, np.where(matches.linked, col_labels, max_id).min(axis=1)
        )
        if np.array_equal(updated, row_labels):
            break
        row_labels = updated
    ids = np.concatenate((matches.query_ids, matches.member_ids))
    component_ids = np.concatenate((row_labels, col_labels))
    return [ids[ids != component_ids], component_ids[ids != component_ids]]
