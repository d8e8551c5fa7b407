"""Hard negative mining for contrastive training, using exact top-k selection per score slot.

A hard negative scores slightly lower against an anchor than one of the anchor's positives. Each
positive therefore defines a top-k query over a score range, and an anchor's ranges overlap. Their
upper bounds split the scores into disjoint buckets (slots), so each row falls into at most one.
Each task keeps only its top k rows per slot, and Spark merges these partial results the same way.
A range is answered by merging its own slot and all lower ones (a suffix) in descending order.

Every anchor is scored against every row, one tile at a time. Neither side is collected or
broadcast: a tile joins one block of anchors to one block of rows. Blocks are bounded in size and
hash-partitioned by id, so frequent labels and heavily duplicated vectors cause no skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stockledger.llm.batches import list_parent_indices, list_values
from stockledger.llm.corpus import store

# Number of vector components on each side of a tile. Affects performance only, never the result.
BLOCK_COMPONENTS = 4_000_000
_SCORES_PER_BATCH = 4_000_000
_MAX_SCORE = np.iinfo(np.int64).max
_CANDIDATE_COLUMNS = ("anchor_id", "slot", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """How many rows to select, and a negative's score range as a percentage of its positive's.

    The upper bound excludes rows so similar that they are probably mislabelled positives. Vector
    components are multiplied by ``scale`` and floored, so scores are integers and ties are exact.
    """

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError("at least one positive and one negative must be asked for")
        if not 0 <= self.least_percent <= self.most_percent:
            raise ValueError(
                "the window must run upwards from a percentage of at least 0"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine training triplets from rows with a ``vec_id``, an ``embedding`` and a ``label``.

    Rows are ranked by descending inner product with the anchor, with ties broken by the smaller
    id. An anchor's positives are the top rows with the same label, excluding itself. For each
    positive, the top rows with a different label in its score range are returned as ``anchor_id``,
    ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    An empty range yields no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest by label and vector. Shorter vectors are zero-padded,
    and components large enough to risk a 64-bit score overflow raise an error. Only ``is_anchor``
    may read other columns. Empty input yields an empty result.
    """
    vectors = _quantize_embeddings(embeddings, is_anchor, config.scale)
    grid = _Grid.over(vectors, block_components)
    anchors = (
        vectors.filter("is_anchor")
        .drop("is_anchor")
        .toDF("anchor_id", "own_label", "anchor")
    )
    positive_queries = anchors.selectExpr(
        "*", f"array({_MAX_SCORE}L) AS limits", f"-{_MAX_SCORE}L AS lowest"
    )
    rank_window = Window.partitionBy("anchor_id").orderBy(desc("score"), "vec_id")
    positives = grid.best_per_slot(
        positive_queries, config.n_positives, same_label=True
    ).select(
        "anchor_id",
        (row_number().over(rank_window) - 1).cast("bigint").alias("slot"),
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
        floor(_percent_of_score(config.most_percent)).cast("bigint").alias("highest"),
        ceil(_percent_of_score(config.least_percent)).cast("bigint").alias("lowest"),
    )
    positives = store(positives, "positives")
    slot_bounds = positives.groupBy("anchor_id").agg(
        sort_array(collect_list("highest"), asc=False).alias("limits"),
        F.min("lowest").alias("lowest"),
    )
    negative_queries = anchors.join(slot_bounds.hint("shuffle_hash"), "anchor_id")
    negatives = grid.best_per_slot(
        negative_queries, config.n_negatives, same_label=False
    )
    return _merge_suffixes(positives, negatives, config.n_negatives)


def _percent_of_score(percent: int) -> Column:
    return col("score").cast("decimal(20,0)") * percent / 100


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Materialize the valid, deduplicated rows with their quantized integer ``vector``."""
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    row = struct(
        "label",
        transform(components, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid = embeddings.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
    deduplicated = valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(row)
    )
    return store(
        deduplicated.toDF("vec_id", "row").select("vec_id", "row.*"), "vectors"
    )


@dataclass(frozen=True)
class _Grid:
    """The vectors to search, and how many blocks the anchors and rows are partitioned into."""

    vectors: DataFrame
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def over(cls, vectors: DataFrame, block_components: int) -> "_Grid":
        size_exprs = (
            "count_if(is_anchor)",
            "count(*)",
            "coalesce(max(size(vector)), 0) + 1",
        )
        n_anchors, n_rows, width = vectors.selectExpr(*size_exprs).first()
        anchor_blocks, row_blocks = (
            n * width // block_components + 1 for n in (n_anchors, n_rows)
        )
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        return cls(
            vectors, anchor_blocks, max(row_blocks, parallelism // anchor_blocks)
        )

    def best_per_slot(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per slot, bounded by an anchor's ``limits`` and ``lowest``."""

        def group_by_tile(
            df: DataFrame, key: str, block_col: str, replica_col: str
        ) -> DataFrame:
            n_blocks = {
                "anchor_block": self.anchor_blocks,
                "row_block": self.row_blocks,
            }
            bucketed = df.withColumn(
                block_col, pmod(xxhash64(key), lit(n_blocks[block_col])).cast("int")
            )
            replicated = bucketed.selectExpr(
                "*", f"explode(sequence(0, {n_blocks[replica_col] - 1})) {replica_col}"
            )
            return replicated.groupBy(*n_blocks)

        anchor_tiles = group_by_tile(anchors, "anchor_id", "anchor_block", "row_block")
        row_tiles = group_by_tile(
            self.vectors.drop("is_anchor"), "vec_id", "row_block", "anchor_block"
        )
        candidates = anchor_tiles.cogroup(row_tiles).applyInArrow(
            lambda tile_anchors, tile_rows: _search_tile(
                tile_anchors, tile_rows, k, same_label
            ),
            ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS),
        )
        slot_window = Window.partitionBy("anchor_id", "slot").orderBy(
            desc("score"), "vec_id"
        )
        return candidates.withColumn("place", row_number().over(slot_window)).filter(
            col("place") <= k
        )


def _merge_suffixes(positives: DataFrame, negatives: DataFrame, k: int) -> DataFrame:
    """Select each positive's top ``k`` negatives from its own slot and all lower-scoring slots."""
    entry = struct("place", "vec_id", "score")
    slots = negatives.groupBy("anchor_id", "slot").agg(sort_array(collect_list(entry)))
    slots = slots.toDF("anchor_id", "slot", "best").hint("shuffle_hash")
    anchor_window = Window.partitionBy("anchor_id").orderBy("slot")
    suffix = collect_list("best").over(
        anchor_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        positives.join(slots, ["anchor_id", "slot"], "left")
        .withColumn("merged", F.slice(flatten(suffix), 1, k))
        .select("*", posexplode("merged").alias("place", "negative"))
        .filter("negative.score >= lowest")
        .selectExpr(
            "anchor_id",
            "positive_id",
            "place + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive_score",
            "negative.score AS negative_score",
        )
    )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Return the top ``k`` rows per anchor and slot within one tile (the combiner step)."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    labels = pa.chunked_array([*anchors["own_label"].chunks, *rows["label"].chunks])
    label_codes = labels.combine_chunks().dictionary_encode().indices.to_numpy()
    anchor_labels, row_labels = np.split(label_codes, [len(anchors)])
    query_columns = (
        anchors.select(["anchor_id", "limits", "lowest"]).to_pydict().values()
    )
    results = [np.empty((len(_CANDIDATE_COLUMNS), 0), np.int64)]
    for anchor_id, upper_bounds, min_score, label, scores in zip(
        *query_columns, anchor_labels, _compute_scores(anchors, rows), strict=True
    ):
        candidates = np.flatnonzero(
            (scores >= min_score)
            & (scores <= upper_bounds[0])
            & ((row_labels == label) == same_label)
        )
        candidates = candidates[ids[candidates] != anchor_id]
        candidates = candidates[np.argsort(-scores[candidates], kind="stable")]
        offsets = [
            *np.searchsorted(-scores[candidates], np.negative(upper_bounds)),
            len(candidates),
        ]
        slot_ranges = [
            range(offsets[i], offsets[i + 1])[:k] for i in range(len(upper_bounds))
        ]
        slots = np.repeat(np.arange(len(upper_bounds)), list(map(len, slot_ranges)))
        top_k = candidates[[i for slot_range in slot_ranges for i in slot_range]]
        results.append(
            np.stack((np.full_like(slots, anchor_id), slots, ids[top_k], scores[top_k]))
        )
    return pa.table(list(np.concatenate(results, axis=1)), names=_CANDIDATE_COLUMNS)


def _compute_scores(anchors: pa.Table, rows: pa.Table) -> Iterator[np.ndarray]:
    """Yield each anchor's exact scores. Below 2^53, floating point is exact and much faster."""
    left, right = _to_matrix(anchors, "anchor"), _to_matrix(rows, "vector")
    dim = min(left.shape[1], right.shape[1])
    score_bound = dim * math.prod(
        np.abs(m, dtype=float).max(initial=0) for m in (left, right)
    )
    if score_bound >= _MAX_SCORE:
        raise ValueError("a score might not fit 64 bits: choose a smaller scale")
    dtype = np.float64 if score_bound < 2**53 else np.int64
    left, right = left[:, :dim].astype(dtype), right[:, :dim].astype(dtype)
    batch_size = _SCORES_PER_BATCH // (len(right) + 1) + 1
    for start in range(0, len(left), batch_size):
        yield from (left[start : start + batch_size] @ right.T).astype(np.int64)


def _to_matrix(table: pa.Table, vector_col: str) -> np.ndarray:
    row_indices = list_parent_indices(table, vector_col)
    col_indices = np.arange(len(row_indices)) - row_indices.searchsorted(row_indices)
    matrix = np.zeros((len(table), col_indices.max(initial=-1) + 1), np.int64)
    matrix[row_indices, col_indices] = list_values(table, vector_col)
    return matrix
