"""Tests for the Jaccard join against a brute-force reference. All texts are synthetic."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockledger.llm import jaccard_join, jobs, token_groups
from stockledger.llm.covering import Covering
from stockledger.llm.jaccard_join import SimilarityConfig
from stockledger.llm.shingles import shingle_sets
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, rows


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_similar_pairs(texts: dict, similarity: SimilarityConfig):
    shingles_by_id = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    for (a, x), (b, y) in itertools.combinations(sorted(shingles_by_id.items()), 2):
        if x and 100 * min(len(x), len(y)) >= similarity.percent * max(len(x), len(y)):
            n_shared = len(x & y)
            if 100 * n_shared >= similarity.percent * (len(x) + len(y) - n_shared):
                yield a, b, n_shared, len(x) + len(y) - n_shared


def reference_clusters(texts: dict, similarity: SimilarityConfig):
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for a, b, *_ in reference_similar_pairs(texts, similarity):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    width = similarity.shingle_words
    return sort_rows(
        (i, len(shingles(text, width)), find_root(i)) for i, text in texts.items()
    )


@pytest.fixture(scope="module")
def texts():
    """Return synthetic texts keyed by document ID.

    Includes edited copies above and below the similarity threshold, a large cluster, a
    transitive chain, a shared passage and edge cases.
    """
    corpus = [
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "one two",
        "one\ntwo",
        "É",
        "é",
        "la " * 500,
        "la " * 9,
    ]
    for seed in range(25):
        original = generate_text(seed, 30 + 12 * seed)
        corpus += [
            original,
            *(apply_random_edits(original, f"{seed}/{n}", n) for n in range(7)),
        ]
    corpus += [
        apply_random_edits(generate_text("crowd", 150), n, n % 6) for n in range(400)
    ]
    corpus += itertools.accumulate(
        range(25),
        lambda text, n: apply_random_edits(text, n, 2),
        initial=generate_text("chain", 200),
    )
    corpus += [
        f"{generate_text('passage', 120)} {generate_text(f'tail{n}', n)}"
        for n in range(60)
    ]
    corpus += [
        generate_text("long", 60_000),
        apply_random_edits(generate_text("long", 60_000), 0, 300),
    ]
    random.Random(0).shuffle(corpus)
    return dict(enumerate(corpus, start=-5))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 90), SimilarityConfig(2, 50)],
    ids=str,
)
def test_clusters_match_brute_force(spark, texts, similarity):
    docs_df = with_clashing_columns(documents(spark, texts.items()))
    clusters_df = jaccard_join.similarity_classes(docs_df, similarity)
    assert rows(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(texts, similarity)


def test_pairs_match_brute_force(spark, texts):
    min_id_by_shingles = {
        shingles(text, 5): doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    expected = sort_rows(
        reference_similar_pairs(
            {doc_id: texts[doc_id] for doc_id in min_id_by_shingles.values()},
            SimilarityConfig(),
        )
    )
    assert rows(jaccard_join.similar_pairs(documents(spark, texts.items()))) == expected


def test_sample_corpus_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.01"
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(folder, "documents")
    }
    actual = rows(
        jobs.cluster_corpus_near_duplicates(spark, str(folder)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == reference_clusters(texts, SimilarityConfig(3, 90))


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    words = generate_text("exactly at the threshold", 14).split()
    original = " ".join(words)
    truncated = " ".join(words[:12])
    other = generate_text(1, 30)
    unique = generate_text(2, 30)
    input_rows = [
        (5, original),
        (5, original),
        (6, truncated),
        (None, original),
        (5, other),
        (None, unique),
        (7, None),
        (8, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, input_rows))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(5, original), (5, other), (None, unique), (7, None), (8, "")]
    )


def test_empty_table(spark):
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    pair_counts = []
    find_pairs = jaccard_join._group_pairs

    def group_pairs_spy(*args):
        pairs_df = find_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_group_pairs", group_pairs_spy)
    original = generate_text("crowd", 100)
    docs_df = documents(spark, [f"{original} {n}" for n in range(3000)])
    assert set(rows(jaccard_join.similarity_classes(docs_df), "component_id")) == {(0,)}
    assert pair_counts == [0]


@given(
    st.lists(st.text("abAÉé \n\t\x0b\x1c\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_hashing_shingles_preserves_intersection_sizes(input_texts, width):
    hashed = [
        set(tokens.tolist())
        for tokens in shingle_sets(pa.array(["cut off", *input_texts])[1:], width)
    ]
    unhashed = [shingles(text, width) for text in input_texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_groups_are_size_limited_and_pruned_by_token_union():
    def make_member(doc_id, tokens):
        return token_groups.Member(
            doc_id, doc_id, None, len(tokens), np.array(tokens), 2, 1, 90
        )

    similar_members = [make_member(n, [*range(20), 100 + n]) for n in range(300)]
    groups = list(
        token_groups.build_groups(
            [*similar_members, make_member(300, list(range(10, 31)))]
        )
    )
    assert [len(group["doc_ids"]) for group in groups] == [256, 44, 1]
    full, overflow, dissimilar = (
        token_groups.Group.read(pa.scalar(group)) for group in groups
    )
    assert token_groups.match_group(overflow, full, 90).linked.all()
    assert token_groups.match_group(dissimilar, full, 90) is None


@given(st.integers(1, 400), st.integers(30, 100), st.integers(2, 7), st.randoms())
def test_sets_at_similarity_threshold_share_a_signature(
    n_shared, percent, dimension, rng
):
    n_different = n_shared * (100 - percent) // percent
    tokens = np.random.default_rng(n_shared).integers(
        -(2**63), 2**63, n_shared + n_different
    )
    n_first_only = rng.randint(0, n_different)
    covering = Covering(percent, dimension)
    n_omitted = rng.randint(0, n_first_only)
    first = covering.signatures(
        tokens[n_omitted : n_first_only + n_shared], n_first_only + n_shared, set_id=1
    )
    second = covering.signatures(
        tokens[n_first_only:], len(tokens) - n_first_only, set_id=2
    )
    first, second = np.sort(first), np.sort(second)
    assert (
        second.searchsorted(first, "right") > second.searchsorted(first, "left")
    ).any()


def generate_templated_texts(count: int, n_slots: int = 30) -> dict:
    """Generate 300-word texts from a template whose slots each take one of 8 values.

    Every tenth text differs from the previous one in only a few slots.
    """
    rng = random.Random(count)
    words = generate_text("letter", 300).split()
    texts = {}
    for doc_id in range(count):
        n_changed = rng.randint(1, 9) if doc_id % 10 == 9 else n_slots
        for slot in rng.sample(range(n_slots), n_changed):
            words[10 * slot + 5] = f"value{rng.randrange(8)}"
        texts[doc_id] = " ".join(words)
    return texts


@pytest.fixture
def compared(monkeypatch):
    """Record how many pairs of sets each join compares, within and between groups."""
    pair_counts = []
    find_pairs = jaccard_join._group_pairs

    def group_pairs_spy(groups_df, *args):
        pairs_df = find_pairs(groups_df, *args)
        sizes = dict(rows(groups_df.selectExpr("group", "size(doc_ids)")))
        n_within_groups = sum(n * (n - 1) // 2 for n in sizes.values())
        pair_counts.append(
            n_within_groups + sum(sizes[a] * sizes[b] for a, b in rows(pairs_df))
        )
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_group_pairs", group_pairs_spy)
    return pair_counts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 90)], ids=str
)
def test_clusters_with_and_without_signatures_match_brute_force(spark, similarity):
    corpus = [
        *generate_templated_texts(600).values(),
        *generate_templated_texts(300, n_slots=10).values(),
    ]
    corpus += [apply_random_edits(corpus[0], n, n % 12) for n in range(100)]
    texts = dict(enumerate(corpus))
    clusters_df = jaccard_join.similarity_classes(
        documents(spark, texts.items()), similarity
    )
    assert rows(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(texts, similarity)


def test_comparison_count_scales_linearly_for_templated_texts(spark, compared):
    for count in (1_000, 4_000):
        docs_df = documents(spark, generate_templated_texts(count).items())
        jaccard_join.similarity_classes(docs_df, SimilarityConfig(3, 90))
        assert compared[-1] < 5 * count
