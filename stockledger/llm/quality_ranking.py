"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

Each text has a strength, a weighted sum of its features, and one text is preferred to another with
probability ``sigmoid(strength difference)``. The weights minimise the logistic loss on the feature
differences of the preference pairs. Raters find it easier to compare than to grade, and binary
labels can be converted to pairs. The corpus is then filtered at a quantile of its own strengths.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, percentile_approx, xxhash64

from stockledger.frames import create_small_dataframe
from stockledger.llm.batches import map_texts
from stockledger.llm.corpus import broadcast_if_small, sample_labels, store
from stockledger.llm.logistic import fit_logistic_weights, sigmoid
from stockledger.llm.text_features import Features, feature_matrix

# Size limits for the training sample, the only data collected to the driver.
DOCS_PER_CLASS = 10_000
MAX_PAIRS = 100_000

PAIRS_PER_DOC = 8
RIDGE = 1.0


@dataclass(frozen=True)
class Ranker:
    """Feature weights and a linear calibration from strength to the log odds of high quality."""

    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def from_pairs(cls, winners: np.ndarray, losers: np.ndarray) -> Self:
        """Fit on the winner and loser features of each pair. With no pairs, all texts score equally.

        Preferences determine only differences in strength. The scale is calibrated to be zero where
        a text is equally likely to be a winner or a loser.
        """
        if not len(winners):
            return cls(np.zeros(len(Features._fields)), 0.0, 0.0)
        feature_std = np.concatenate((winners, losers)).std(axis=0)
        feature_std[feature_std < 1e-9] = 1
        weights = (
            fit_logistic_weights((winners - losers) / feature_std, RIDGE) / feature_std
        )
        winner_strengths = np.unique(winners @ weights)
        loser_strengths = np.unique(losers @ weights)
        midpoint = (winner_strengths.mean() + loser_strengths.mean()) / 2
        positives, negatives = (
            np.column_stack((strengths - midpoint, np.ones(len(strengths))))
            for strengths in (winner_strengths, loser_strengths)
        )
        slope, offset = fit_logistic_weights(
            np.concatenate((positives, -negatives)), RIDGE
        )
        return cls(weights, slope, offset - slope * midpoint)

    def rate(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's strength and its probability of being high quality."""
        strengths = (feature_matrix(texts) * self.weights).sum(axis=1)
        return [strengths, sigmoid(self.slope * strengths + self.intercept)]


def preferences_from_labels(
    labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS
) -> DataFrame:
    """Build preference pairs of a ``winner_id`` (``label`` 1) and a ``loser_id`` (``label`` 0).

    Each sampled document in the larger class is paired with only a few from the other class.
    """
    sample = sample_labels(labels, docs_per_class).orderBy("doc_id").collect()
    losers, winners = (
        [row.doc_id for row in sample if row.label == label] for label in (0, 1)
    )
    pairs = set()
    if winners and losers:
        shuffle = np.random.default_rng(0).permutation
        majority_size = max(len(winners), len(losers))
        for _ in range(PAIRS_PER_DOC):
            shuffled_ids = (
                np.resize(shuffle(ids), majority_size).tolist()
                for ids in (winners, losers)
            )
            pairs.update(zip(*shuffled_ids, strict=True))
    return create_small_dataframe(
        labels.sparkSession, sorted(pairs), "winner_id bigint, loser_id bigint"
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` (``winner_id``, ``loser_id``) rows, sampled by hash.

    Duplicate pairs each count, and pairs may contradict each other. Pairs that reference a null or
    unknown document are dropped. If several texts share an id, only one of them is used.
    """
    id_cols = ["winner_id", "loser_id"]
    pairs = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols))
        .limit(max_pairs)
    )
    pairs = store(pairs, "preferences")
    rated_ids = store(
        pairs.select(explode(array(*id_cols)).alias("doc_id")).distinct(), "rated"
    )
    features_df = map_texts(
        docs.select("doc_id", "text").join(
            broadcast_if_small(rated_ids), "doc_id", "left_semi"
        ),
        lambda texts: [list(feature_matrix(texts))],
        "features array<double>",
    )
    features_by_id = dict(
        features_df.groupBy("doc_id").agg(F.min("features")).collect()
    )
    pair_features = defaultdict(list)
    for pair in sorted(pairs.collect()):
        if all(doc_id in features_by_id for doc_id in pair):
            for id_col in id_cols:
                pair_features[id_col].append(features_by_id[pair[id_col]])
    return Ranker.from_pairs(*(np.array(pair_features[id_col]) for id_col in id_cols))


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return each row's ``doc_id``, ``strength`` and ``score`` (0 to 1), based only on ``text``.

    Texts are never truncated, a null text is treated as empty, and identical texts get the same
    score. Other columns are not read, and empty input produces empty output.
    """
    return map_texts(docs, ranker.rate, "strength double, score double")


def apply_quantile_cutoff(scores: DataFrame, quantile: float) -> DataFrame:
    """Add ``kept``: whether a row's strength is at or above the ``quantile`` of all strengths.

    The quantile is approximated over all rows, with a rank error of at most 1 in 10,000. Rows equal
    to the cutoff are kept.
    """
    materialized = store(scores, "quality-scores")
    [cutoff] = materialized.agg(
        percentile_approx("strength", float(quantile), 10_000)
    ).first()
    return materialized.withColumn(
        "kept", col("strength") >= lit(cutoff).cast("double")
    )
