"""Test hard-negative mining against a brute-force ranking for every anchor-positive pair."""

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from stockledger.frames import create_small_dataframe
from stockledger.llm.corpus import SCHEMAS
from stockledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from stockledger.llm.jobs import mine_training_triples
from tests.llm.corpora import read_sample_table
from tests.support import sort_rows, rows


def reference_triples(
    embeddings, anchor_every: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in embeddings
        if None not in (vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_every == 0
    ):
        scored = [
            (n, sum(map(int.__mul__, anchor, v)), label) for n, v, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[1], row[0]))
        positives = [
            (n, s) for n, s, label in scored if label == anchor_label and n != anchor_id
        ]
        for positive_id, positive_score in positives[: config.n_positives]:
            low, high = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            negatives = [
                (n, s)
                for n, s, label in scored
                if label != anchor_label and low <= 100 * s <= high
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sort_rows(triples)


def collect_mined_triples(
    spark, embeddings, anchor_every: int, *options
) -> list[tuple]:
    clashing_columns = dict.fromkeys(
        ["vector", "is_anchor", "score", "slot", "row"], lit("clash")
    )
    embeddings_df = create_small_dataframe(
        spark, embeddings, SCHEMAS["embeddings"]
    ).withColumns(clashing_columns)
    return rows(
        mine_hard_negatives(embeddings_df, col("vec_id") % anchor_every == 0, *options)
    )


@pytest.mark.parametrize(
    "mining, block_components",
    [
        (MiningConfig(scale=1), 10**6),
        (MiningConfig(scale=4), 60),
        (MiningConfig(40, 2, 0, 120, scale=2), 200),
    ],
)
def test_handles_ties_overlapping_ranges_and_mixed_sign_scores(
    spark, mining, block_components
):
    rng = random.Random(block_components)
    embeddings = [
        (
            vec_id,
            [rng.randint(-10, 10) / 4 for _ in range(3)],
            rng.choice([0, 0, 1, 2, 3]),
        )
        for vec_id in rng.sample(range(-100, 400), 160)
    ]
    embeddings += [(vec_id, [1.0, 2.0, 0.5], vec_id % 2) for vec_id in range(400, 480)]
    expected = reference_triples(embeddings, 4, mining)
    assert (
        collect_mined_triples(spark, embeddings, 4, mining, block_components)
        == expected
        != []
    )


def test_score_range_bounds_are_inclusive(spark):
    candidates = [(n, [float(n)], 1) for n in (49, 50, 95, 96)]
    actual = collect_mined_triples(
        spark,
        [(0, [1.0], 0), (1, [100.0], 0), *candidates],
        1000,
        MiningConfig(scale=1),
    )
    assert actual == [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)]


def test_scores_beyond_float_precision_are_exact(spark):
    embeddings = [(0, [2.0**29, 1.0], 0), (1, [2.0**29, 1.0], 0)]
    embeddings += [(n, [2.0**28, float(n)], 1) for n in range(2, 7)]
    expected = reference_triples(embeddings, 10, MiningConfig(scale=1))
    assert (
        collect_mined_triples(spark, embeddings, 10, MiningConfig(scale=1))
        == expected
        != []
    )
    with pytest.raises(PythonException, match="64 bits"):
        collect_mined_triples(spark, embeddings, 10)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0, 1.0, 9.0], 0),
        (2, [1.5], 1),
        (3, [], 1),
        (10, [1.0], 7),
    ]
    invalid_vectors = [[1.0, x] for x in (None, math.nan, math.inf, -math.inf)] + [None]
    edge_case_rows = [
        (20 + 10 * n, vector, n % 2) for n, vector in enumerate(invalid_vectors)
    ]
    edge_case_rows += [
        (5, [1.5], None),
        (None, [1.5], 1),
        valid_rows[2],
        (2, [1.75], 1),
    ]
    assert (
        collect_mined_triples(spark, valid_rows + edge_case_rows, 10)
        == reference_triples(valid_rows, 10)
        != []
    )
    assert (
        collect_mined_triples(spark, [], 10)
        == collect_mined_triples(spark, valid_rows[1:4], 10)
        == []
    )
    with pytest.raises(ValueError):
        MiningConfig(least_percent=96)


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    embeddings = [
        tuple(row.values())
        for row in read_sample_table(data_dir / "sf0.1", "embeddings")
    ]
    assert rows(
        mine_training_triples(spark, str(data_dir / "sf0.1"))
    ) == reference_triples(embeddings, 50)
