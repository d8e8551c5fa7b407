"""Test counts of shingles exclusive to one text against a Python reference. Texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockledger.llm import screening
from stockledger.llm.batches import byte_lengths
from stockledger.llm.shingles import shingle_sets
from tests.llm.corpora import apply_random_edits, generate_text
from tests.support import rows


def make_profiles_table(
    text_shingles: list[tuple[int, np.ndarray]], percent: int
) -> pa.Table:
    return pa.table(
        {
            "text_hash": [text_hash for text_hash, _ in text_shingles],
            "n_shingles": [len(shingles) for _, shingles in text_shingles],
            "screened": [
                screening.sample_shingles(shingles, percent)
                for _, shingles in text_shingles
            ],
        }
    )


@pytest.mark.parametrize(
    ("percent", "bucket_shingles"), [(80, 200), (50, 1_000_000), (100, 200)]
)
def test_exclusive_counts_match_reference_regardless_of_partitioning(
    spark, percent, bucket_shingles
):
    texts = ["", "one", generate_text("long", 5_000)]
    texts += [
        f"{generate_text('passage', 40)} {generate_text(n, 5 * n)}" for n in range(30)
    ]
    texts += [apply_random_edits(generate_text("crowd", 100), n, 2) for n in range(30)]
    text_shingles = list(enumerate(shingle_sets(pa.array(texts), 5), start=1))
    samples = {
        text_hash: np.frombuffer(
            screening.sample_shingles(shingles, percent), np.int64
        ).tolist()
        for text_hash, shingles in text_shingles
    }
    doc_freq = Counter(shingle for sample in samples.values() for shingle in sample)
    expected = Counter(
        text_hash
        for text_hash, sample in samples.items()
        for s in sample
        if doc_freq[s] == 1
    )
    with_duplicates_df = spark.createDataFrame(
        make_profiles_table(text_shingles + text_shingles[::3], percent)
    ).repartition(3)
    counts_df = screening.count_exclusive_shingles(
        with_duplicates_df, percent, bucket_shingles
    )
    assert dict(rows(counts_df)) == dict(expected)


def test_fingerprint_collisions_only_lower_counts(spark):
    text_shingles = [(1, np.array([5, 6, 7])), (2, np.array([8, 5 + 2**32]))]
    counts_df = screening.count_exclusive_shingles(
        spark.createDataFrame(make_profiles_table(text_shingles, 50)), 50
    )
    assert rows(counts_df) == [(1, 2), (2, 1)]


def test_shared_shingles_are_deduplicated_within_batch():
    [shingles] = shingle_sets(pa.array([generate_text("passage", 104)]), 5)
    [batch] = make_profiles_table(
        [(text_hash, shingles) for text_hash in range(1, 1_000)], 50
    ).to_batches()
    buckets = screening._partition_by_bucket(batch, n_buckets=4)
    assert (len(buckets), byte_lengths(buckets["prints"]).sum()) == (
        4,
        4 * len(shingles),
    )
