"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3" (2021): group similar sets, store each group's token union, use
a query's overlap with that union as an upper bound for every member, and verify only the groups
that pass. The Spark implementation has five steps, none of which introduces false negatives:

1. Prefilter, treating the rest of the corpus as one group. A text with too many exclusive shingles
   cannot match anything and is pruned (:mod:`.screening`). Identical sets are deduplicated.
2. Order the tokens of each remaining set by set frequency, rarest first.
3. Sort the sets by MinHash signature and partition them into groups of bounded size.
4. Build the sparse matrix as a (token, group) table with prefix filtering. Two similar sets must
   share one of the rarest few tokens of each, so only those are indexed and frequent shingles stay
   out of the join. Sets without rare tokens, such as form letters, are also indexed by signatures
   (:mod:`.covering`) and are paired with each other by signature only.
5. Check candidate group pairs against the bound, then verify them exactly (:mod:`.token_groups`).

Shingles and the texts in step 1 are identified by 64-bit hashes, and sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockledger.llm.batches import BLOCK_BYTES, chunk_by_bytes, map_texts
from stockledger.llm.corpus import broadcast_if_small, or_empty, store, text_hash
from stockledger.llm.covering import Covering
from stockledger.llm.screening import count_exclusive_shingles, sample_shingles
from stockledger.llm.shingles import to_list_array, shingle_sets
from stockledger.llm.token_groups import (
    Group,
    Matches,
    Member,
    build_groups,
    match_group,
    every_link,
    spanning_links,
)
from stockledger.operators.graphs import connected_components
from stockledger.operators.matching import skew_safe_join, with_match_flag
from stockledger.sources.scratch import materialize_result

SIGNATURE_LENGTH = 8
# Size threshold for hot buckets. Sets in a hot MinHash bucket are compared with a hub first; sets
# in a hot token bucket that no hub connects are candidates for covering signatures.
HOT_BUCKET_SIZE = 16
# Signatures sampled per set to estimate whether signatures would be selective in a hot bucket.
TRIAL_SIGNATURES = 16
# If not, the bucket is compared pairwise, which is fastest in large groups even with loose bounds.
HOT_BUCKET_TIGHTNESS = 50

_GROUP_SCHEMA = (
    "group bigint, hub bigint, is_signed boolean, set_ids array<bigint>, indexed array<bigint>, "
    "probes array<bigint>, doc_ids array<bigint>, sizes array<bigint>, tokens array<bigint>, "
    "bits binary"
)
_PAYLOAD_COLUMNS = ("doc_ids", "sizes", "tokens", "bits")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per input row.

    The output has ``doc_id``, ``text_hash``, ``n_shingles``, ``copy_of`` (the minimum id with an
    identical shingle set) and ``component_id`` (the minimum id in the connected component).

    Texts are never truncated. A null, empty or blank text has no shingles and forms a singleton
    cluster. Rows with the same id share a component. A row with a null id joins the cluster of its
    exact duplicates if any of them has an id, but adds no edges. Other columns are ignored, and
    empty input gives an empty result.
    """

    def build_clusters() -> DataFrame:
        profiles = _build_profiles(docs, similarity)
        sets = _build_ranked_sets(
            _build_candidate_sets(docs, profiles, similarity), similarity
        )
        hub_edges = _assign_hubs(sets, similarity)
        with_hubs = sets.join(hub_edges.drop("doc_id"), "set_id", "left")
        edges = _find_similar_pairs(
            with_hubs, similarity, spanning_links, "doc_id bigint, other_id bigint"
        )
        components = connected_components(
            edges.union(hub_edges.select("doc_id", "hub"))
        )
        canonical_ids = (
            profiles.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("doc_id"))
        )
        clusters = skew_safe_join(
            canonical_ids.toDF("fingerprint", "node"), components, ["node"], "left"
        )
        return skew_safe_join(
            profiles.drop("screened"), clusters, ["fingerprint"], "left"
        ).select(
            "doc_id",
            "text_hash",
            "n_shingles",
            coalesce("node", "doc_id").alias("copy_of"),
            coalesce("root", "node", "doc_id").alias("component_id"),
        )

    return materialize_result(docs.sparkSession, "similarity-classes", build_clusters)


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets.

    The output has ``doc_id`` < ``other_id``, ``n_shared`` and ``n_union``. Each set is identified
    by its ``copy_of`` from :func:`similarity_classes`, and edge cases are handled the same way.
    The pair count is quadratic in the number of near-duplicates, so prefer clusters when possible.
    """

    def build_pairs() -> DataFrame:
        profiles = _build_profiles(docs, similarity)
        sets = _build_ranked_sets(
            _build_candidate_sets(docs, profiles, similarity), similarity
        )
        without_hubs = sets.withColumn("hub", lit(None).cast("bigint"))
        output_schema = "a bigint, b bigint, n_shared bigint, n_union bigint"
        pairs = _find_similar_pairs(
            without_hubs, similarity, every_link, output_schema
        ).where("a <> b")
        ordered_ids = "least(a, b) AS doc_id", "greatest(a, b) AS other_id"
        return pairs.selectExpr(*ordered_ids, "n_shared", "n_union").distinct()

    return materialize_result(docs.sparkSession, "similar-pairs", build_pairs)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each cluster with all columns, deduplicating its rows."""
    canonical = similarity_classes(docs, similarity).where("doc_id <=> component_id")
    # Non-null join keys let the join reuse the window's shuffle, so texts are shuffled only once.
    join_keys = ["id_text", "text_hash"]
    id_text = concat_ws("", "doc_id").alias("id_text")
    keyed = docs.select(
        id_text, text_hash().alias("text_hash"), struct("*").alias("doc")
    )
    tiebreaker = to_json(col("doc").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(tiebreaker))
    deduped = keyed.withColumn("place", row_number).where("place = 1")
    return deduped.join(
        canonical.select(id_text, "text_hash"), join_keys, "left_semi"
    ).select("doc.*")


def near_copy_texts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``text_hash`` of each text that :func:`drop_near_duplicates` removes entirely."""
    is_canonical = bool_or(expr("doc_id <=> component_id")).alias("is_first")
    texts = similarity_classes(docs, similarity).groupBy("text_hash").agg(is_canonical)
    return store(texts.where("NOT is_first").select("text_hash"), "near-copy-texts")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        or_empty("text").alias("text"),
    )


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each row's shingle count, fingerprint and shingle sample (``screened``)."""
    shingle_words = similarity.shingle_words
    percent = similarity.percent

    def profile_batch(batch: pa.Array) -> list:
        sets = shingle_sets(batch, shingle_words)
        samples = [sample_shingles(shingles, percent) for shingles in sets]
        return [list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), samples]

    output_schema = "n_shingles bigint, fingerprint binary, screened binary"
    profiles = map_texts(
        _texts(docs), profile_batch, output_schema, ["doc_id", "text_hash"]
    )
    return store(profiles, "shingle-profiles")


def _build_candidate_sets(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the ``shingles`` of each distinct candidate set under its minimum document id.

    Only candidate texts are shingled again. If they are few, the other texts are not shuffled.
    """
    shingle_words = similarity.shingle_words
    join_keys = ["doc_id", "text_hash"]

    def shingle_batch(batch: pa.Array) -> list:
        sets = shingle_sets(batch, shingle_words)
        return [list(map(len, sets)), to_list_array(sets)]

    # The counts grow with the corpus, so they are never broadcast.
    exclusive_counts = count_exclusive_shingles(profiles, similarity.percent).hint(
        "shuffle_hash"
    )
    candidates = (
        profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("text_hash", "doc_id").alias("text_hash"),
        )
        .join(exclusive_counts, "text_hash", "left")
        .where(
            f"100 * (n_shingles - coalesce(n_own, 0)) >= {similarity.percent} * n_shingles"
        )
    )
    candidate_keys = broadcast_if_small(
        store(candidates.select(*join_keys), "linkable")
    )
    texts = (
        _texts(docs)
        .join(candidate_keys, join_keys, "left_semi")
        .select("doc_id", "text")
        .distinct()
    )
    sets = map_texts(texts, shingle_batch, "size bigint, shingles array<bigint>")
    return store(
        sets.withColumn("set_id", monotonically_increasing_id()), "shingle-sets"
    )


def _build_ranked_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return :class:`Member` columns and a ``signature`` for sets sharing enough tokens to match.

    A set shares at least ``percent`` of its tokens with any match, so their rarest common token
    is among its first ``n_indexed``. A match of equal or larger size needs more overlap, which
    shortens that prefix to ``n_probes``.
    """
    tokens = sets.select("set_id", explode("shingles").alias("token"))
    shared_tokens = (
        tokens.groupBy("token").agg(count("*").alias("n_sets")).where("n_sets > 1")
    )
    by_frequency = sort_array(collect_list(struct("n_sets", "token"))).alias(
        "by_rarity"
    )
    # A set's tokens are spread evenly across partitions, so map-side aggregation would not help.
    with_counts = skew_safe_join(tokens, shared_tokens, ["token"]).repartition("set_id")
    sorted_tokens = with_counts.groupBy("set_id").agg(by_frequency)

    def prefix_length_sql(numerator: int, denominator: int) -> str:
        min_overlap = f"({numerator} * size + {denominator - 1}) DIV {denominator}"
        return f"int(greatest(size(by_rarity) - {min_overlap} + 1, 0))"

    # Edits introduce rare tokens, so compute the signature from the more frequent suffix.
    suffix = "slice(shared, n_indexed, size(shared))"
    signature = f"slice(sort_array(transform({suffix}, t -> xxhash64(t))), 1, {SIGNATURE_LENGTH})"
    ranked = sorted_tokens.join(sets.drop("shingles"), "set_id").selectExpr(
        "set_id",
        "doc_id",
        "size",
        "by_rarity.token AS shared",
        f"{prefix_length_sql(similarity.percent, 100)} AS n_indexed",
        f"{prefix_length_sql(2 * similarity.percent, 100 + similarity.percent)} AS n_probes",
        "struct(size(by_rarity) / size AS share, by_rarity[0].n_sets AS rarest) AS typicality",
    )
    return store(
        ranked.where("n_indexed > 0").withColumn("signature", expr(signature)), "sets"
    )


def _assign_hubs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that match a ``hub``, the most representative set of a hot MinHash bucket.

    Sets assigned to the same hub are connected through it and need no pairwise comparison, so a
    bucket of near-duplicates costs one comparison per member instead of one per pair.
    """
    bucketed = sets.select("set_id", "typicality", explode("signature").alias("key"))
    buckets = bucketed.groupBy("key").agg(
        max_by("set_id", struct("typicality", "set_id")).alias("hub_set"),
        count("*").alias("n_sets"),
    )
    buckets = store(
        buckets.where(col("n_sets") >= HOT_BUCKET_SIZE).drop("n_sets"), "crowds"
    )
    hubs = sets.selectExpr(
        "set_id AS hub_set",
        "doc_id AS hub",
        "size AS hub_size",
        "shared AS core",
        "typicality",
    ).join(buckets, "hub_set", "left_semi")
    candidates = (
        skew_safe_join(bucketed, buckets, ["key"])
        .select("set_id", "hub_set")
        .distinct()
    )
    pairs = skew_safe_join(
        candidates.join(sets.drop("typicality"), "set_id"), hubs, ["hub_set"]
    )
    overlap = F.size(array_intersect("shared", "core")).cast("bigint")
    is_match = (100 + similarity.percent) * overlap >= similarity.percent * expr(
        "size + hub_size"
    )
    best_hub = max_by("hub", struct("typicality", "hub")).alias("hub")
    return store(
        pairs.where(is_match).groupBy("set_id", "doc_id").agg(best_hub), "spokes"
    )


def _build_hot_bucket_signatures(
    sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``is_signed`` for each set in a hot bucket, and the shared signatures as ``token``.

    A bucket holds the sets indexed under one token of the matrix. A hot bucket uses signatures if
    most of its sets have no hub and no collisions among sampled signatures. This choice affects
    only performance.
    """
    family = expr("struct(hub IS NULL AS alone, coalesce(hub, set_id) AS id)").alias(
        "family"
    )
    postings = sets.select(
        "set_id", family, expr("explode(slice(shared, 1, n_indexed)) AS token")
    )
    n_families = count_distinct("family").alias("n_families")
    hot_tokens = (
        postings.groupBy("token")
        .agg(n_families)
        .where(col("n_families") > HOT_BUCKET_SIZE)
    )
    hot_buckets = store(
        skew_safe_join(postings, store(hot_tokens, "busy-tokens"), ["token"]),
        "token-crowds",
    )
    [max_bucket_size] = hot_buckets.agg(F.max("n_families")).first()
    if max_bucket_size is None:
        return hot_buckets.selectExpr(
            "set_id", "false AS is_signed"
        ), hot_buckets.select("set_id", "token")
    covering = Covering.for_crowd(similarity.percent, max_bucket_size)

    def find_collisions(
        set_ids: DataFrame, signature_fn: Callable[..., np.ndarray]
    ) -> DataFrame:
        members = sets.join(set_ids, "set_id", "left_semi")
        exploded = _explode_signatures(
            members.select("set_id", family, "size", "shared"), signature_fn
        )
        shared_flags = exploded.groupBy("token").agg(F.min("family") < F.max("family"))
        return skew_safe_join(
            exploded,
            shared_flags.toDF("token", "is_shared").where("is_shared"),
            ["token"],
        )

    collisions = find_collisions(
        hot_buckets, partial(covering.sample, count=TRIAL_SIGNATURES)
    )
    flagged = with_match_flag(
        hot_buckets, "set_id", collisions.select("set_id").distinct(), "has_met"
    )
    is_selective = "2 * count_if(family.alone AND NOT has_met) > count(*)"
    bucket_flags = flagged.groupBy("token").agg(expr(f"{is_selective} AS is_signed"))
    by_set = skew_safe_join(hot_buckets, bucket_flags, ["token"]).groupBy("set_id")
    hot_sets = store(
        by_set.agg(bool_or("is_signed").alias("is_signed")), "crowded-sets"
    )
    signatures = find_collisions(hot_sets.where("is_signed"), covering.signatures)
    return hot_sets, store(signatures.select("set_id", "token"), "signatures")


def _explode_signatures(
    members: DataFrame, signature_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Return one row per set and signature, with the ``set_id`` and a hash of its ``family``."""

    def generate_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            columns = batch.drop_columns("shared").to_pydict().values()
            for set_id, family, size, shared in zip(
                *columns, batch["shared"], strict=True
            ):
                tokens = signature_fn(shared.values.to_numpy(), size, set_id)
                yield np.stack(np.broadcast_arrays(set_id, family, tokens))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(
            generate_signatures(batches), lambda array: array.nbytes, BLOCK_BYTES
        ):
            yield pa.record_batch(
                list(np.hstack(chunk)), names=["set_id", "family", "token"]
            )

    hashed = members.withColumn("family", xxhash64("family"))
    return hashed.mapInArrow(
        process_partition, "set_id bigint, family bigint, token bigint"
    )


def _build_groups(sets: DataFrame) -> DataFrame:
    """Materialize the groups. The range key ends in ``set_id`` so that hot buckets can be split."""
    schema = to_arrow_schema(StructType.fromDDL(_GROUP_SCHEMA))

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[Member]:
        for batch in batches:
            rows = batch.drop_columns("shared").to_pylist()
            for row, shared in zip(rows, batch["shared"], strict=True):
                yield Member(shared=shared.values.to_numpy(), **row)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = build_groups(iter_members(batches))
        for chunk in chunk_by_bytes(
            groups, lambda g: g["tokens"].nbytes + len(g["bits"]), BLOCK_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sort_keys = ("hub", "is_signed", "signature", "set_id")
    sorted_sets = sets.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return store(
        sorted_sets.select(*Member._fields).mapInArrow(
            process_partition, _GROUP_SCHEMA
        ),
        "token-groups",
    )


def _group_pairs(
    groups: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs of distinct groups (``group``, ``other``) that share a matrix token.

    Groups with the same hub form a family. Probes are joined to other families first and only then
    to their groups, so pairs within a family are never generated. All groups that use signatures
    count as one additional family, except in their signature postings.
    """
    hub_family = "struct(if(hub IS NULL, 0, 1) AS kind, coalesce(hub, group) AS id)"
    family = f"if(is_signed, struct(2 AS kind, 0L AS id), {hub_family})"
    size_bounds = "group", "array_min(sizes) AS smallest", "array_max(sizes) AS largest"
    members = groups.where("is_signed").selectExpr(
        *size_bounds, hub_family, "explode(set_ids) AS set_id"
    )
    signature_postings = members.join(signatures, "set_id").drop("set_id")

    def build_postings(token_col: str, *names: str) -> DataFrame:
        return (
            groups.selectExpr(*size_bounds, family, f"explode({token_col})")
            .union(signature_postings)
            .toDF(*names)
        )

    probes = build_postings(
        "probes", "group", "smallest", "largest", "own_family", "token"
    )
    matrix = build_postings(
        "indexed", "other", "other_smallest", "other_largest", "family", "token"
    )
    families = matrix.select("token", "family").distinct()
    cross_family = skew_safe_join(probes, families, ["token"]).where(
        "own_family <> family"
    )
    candidates = skew_safe_join(cross_family, matrix, ["token", "family"]).where(
        f"smallest <= other_largest AND 100 * largest >= {similarity.percent} * other_smallest"
    )
    pairs = candidates.selectExpr(
        "least(group, other) AS group", "greatest(group, other) AS other"
    )
    return store(pairs.distinct(), "group-pairs")


def _find_similar_pairs(
    sets: DataFrame,
    similarity: SimilarityConfig,
    extract_edges: Callable[[Matches], list[np.ndarray]],
    output_schema: str,
) -> DataFrame:
    """Group the sets, compare within and across groups, and emit matches via ``extract_edges``."""
    hot_sets, signatures = _build_hot_bucket_signatures(sets, similarity)
    min_tightness = min(HOT_BUCKET_TIGHTNESS, similarity.percent)
    tightness = when(~col("is_signed"), min_tightness).otherwise(similarity.percent)
    flagged = sets.join(hot_sets, "set_id", "left").withColumn("tightness", tightness)
    groups = _build_groups(flagged.fillna({"is_signed": False}))
    percent = similarity.percent
    names = StructType.fromDDL(output_schema).names

    def iter_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for queries, members in zip(*batch.columns, strict=True):
                if matches := match_group(
                    Group.read(queries), Group.read(members), percent
                ):
                    yield extract_edges(matches)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(
            iter_edges(batches), lambda columns: columns[0].nbytes, BLOCK_BYTES
        ):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*chunk, strict=True))), names=names
            )

    queries, members = (
        struct(*_PAYLOAD_COLUMNS).alias(name) for name in ("queries", "members")
    )
    intra_group = groups.where("hub IS NULL AND size(doc_ids) > 1").select(
        queries, members
    )
    pairs = _group_pairs(groups, signatures, similarity)
    with_queries = skew_safe_join(pairs, groups.select("group", queries), ["group"])
    inter_group = skew_safe_join(
        with_queries, groups.select(col("group").alias("other"), members), ["other"]
    )
    return intra_group.union(inter_group.select("queries", "members")).mapInArrow(
        process_partition, output_schema
    )
