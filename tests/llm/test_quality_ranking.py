"""Tests for preference learning, the quantile cutoff and held-out accuracy on synthetic texts."""

import zlib

import numpy as np
import pytest

from stockledger.frames import create_small_dataframe
from stockledger.llm import jobs, quality_ranking
from stockledger.llm.logistic import sigmoid
from stockledger.llm.quality_ranking import Ranker
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, label int"


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    first, second = rng.normal(size=(2, 20_000, 3))
    first_wins = (rng.random(20_000) < sigmoid((first - second) @ true_weights))[
        :, None
    ]
    ranker = Ranker.from_pairs(
        np.where(first_wins, first, second), np.where(first_wins, second, first)
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.08)


def test_preference_pairs_are_bounded_and_use_unambiguous_labels(spark):
    labels = [(n, n % 2) for n in range(400)] + [(0, 1), (1, 1), (400, None), (None, 1)]
    pairs = rows(
        quality_ranking.preferences_from_labels(
            create_small_dataframe(spark, labels, LABELS_SCHEMA), 150
        )
    )
    winners, losers = map(set, zip(*pairs, strict=True))
    assert (
        len(winners) == len(losers) == 150
        and len(pairs) <= 150 * quality_ranking.PAIRS_PER_DOC
    )
    assert winners <= set(range(1, 400, 2)) and losers <= set(range(2, 400, 2))


def test_scoring_and_quantile_cutoff_handle_edge_case_rows(spark):
    def generate_low_quality_text(seed):
        return generate_text(seed, 50).upper().replace(" ", "!! ")

    texts = [
        generate_text(n, 50) if n % 2 else generate_low_quality_text(n)
        for n in range(40)
    ]
    preferences = [(n + 1, n) for n in range(0, 40, 2)] + [
        (None, 0),
        (999, 0),
        (1, 0),
        (1, 40),
    ]
    docs_df = with_clashing_columns(documents(spark, [*texts, None]))
    ranker = quality_ranking.fit_ranker(
        docs_df,
        create_small_dataframe(spark, preferences, "winner_id bigint, loser_id bigint"),
    )
    good_text = generate_text("new", 50)
    input_rows = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (4, generate_low_quality_text("new")),
        (None, generate_text(0, 200_000)),
    ]
    scored_df = quality_ranking.score_quality(
        with_clashing_columns(documents(spark, input_rows)), ranker
    )
    long_score, null_score, empty_score, good_score, duplicate_score, poor_score = (
        score for _, score in rows(scored_df, "doc_id", "score")
    )
    assert (
        0 <= long_score <= 1
        and 0 <= null_score == empty_score <= 1
        and good_score == duplicate_score > 0.8
        and poor_score < 0.2
    )
    flagged_df = quality_ranking.apply_quantile_cutoff(
        scored_df.filter("doc_id >= 3"), 0.9
    )
    assert rows(flagged_df, "doc_id", "kept") == [(3, True), (3, True), (4, False)]


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    ranker = quality_ranking.fit_ranker(
        empty_df,
        quality_ranking.preferences_from_labels(
            create_small_dataframe(spark, [], LABELS_SCHEMA)
        ),
    )
    assert rows(quality_ranking.score_quality(documents(spark, ["text"]), ranker)) == [
        (0, 0, 0.5)
    ]
    assert quality_ranking.apply_quantile_cutoff(
        quality_ranking.score_quality(empty_df, ranker), 0.5
    ).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    folder = data_dir / "sf0.1"
    scored = collect_by_id(jobs.quality_scores(spark, str(folder)))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scored.items()
    )
    labels = [
        label
        for label in read_sample_table(folder, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        class_rows = [
            scored[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert np.mean([row["predicted"] == quality for row in class_rows]) >= 0.95
        assert np.mean([row["kept"] == quality for row in class_rows]) >= 0.9
