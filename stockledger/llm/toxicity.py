"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalized text.

A single pass of the automaton finds all terms and exception phrases, regardless of lexicon size.
Terms inside an exception, such as "trash" in "trash can", are ignored, but phrases never match
across a clause boundary. A text's log odds are a bias plus the weighted sum of term densities, so
a single word does not flag a long text. The lexicon can be written by hand or learned from
labelled documents.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
)

from stockledger.llm.batches import map_texts
from stockledger.llm.corpus import broadcast_if_small, sample_labels, split_words, store
from stockledger.llm.folding import TextNormalizer, NormalizedText
from stockledger.llm.logistic import sigmoid

# Allowlist of harmless English phrases containing words that can also be insults.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "lab rat",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

STEM_WILDCARD = "*"
# Density is hits per 100 words. LENGTH_PRIOR is added to the word count to smooth noisy estimates
# on short texts. MAX_DENSITY caps a single term's density, however often it is repeated.
LENGTH_PRIOR = 30
MAX_DENSITY = 2.0

# Caps the training sample size, which also bounds the size of the learned lexicon.
DOCS_PER_CLASS = 8_000

MIN_STEM, MAX_STEM = 3, 12
MIN_LIFT = 5.0
LASSO, RIDGE = 0.2, 0.02
_FIT_STEPS = 1500


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights. A term is a word or phrase, or a stem if it ends with ``*``."""

    weights: Mapping[str, float]
    bias: float
    exceptions: Sequence[str] = EXCEPTIONS


class Matcher:
    """Finds lexicon terms in texts. Terms, exceptions and texts are normalized the same way.

    The automaton treats "i" and "l" as the same letter and ignores word boundaries, so each match
    is then verified against the :class:`~stockledger.llm.folding.NormalizedText`.
    """

    def __init__(
        self, terms: Iterable[str], exceptions: Iterable[str], folder: TextNormalizer
    ):
        self._folder = folder
        self._automaton = ahocorasick.Automaton()
        for term_id, entry in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if pattern := folder.fold(entry).strip():
                key = pattern.replace("l", "i")
                payload = (term_id, pattern, entry.endswith(STEM_WILDCARD))
                self._automaton.add_word(key, (*self._automaton.get(key, ()), payload))
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[int, float]:
        """Return the density of each term matched outside an exception, keyed by term index."""
        if not len(self._automaton):
            return {}
        normalized = self._folder.read(text)
        hits, exception_end = Counter(), -1
        for _, is_term, end, term_id in sorted(self._spans(normalized)):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[term_id] += 1
        scale = 100 / (normalized.text.count(" ") - 1 + LENGTH_PRIOR)
        return {
            term_id: min(count * scale, MAX_DENSITY) for term_id, count in hits.items()
        }

    def _spans(
        self, normalized: NormalizedText
    ) -> Iterator[tuple[int, bool, int, int | None]]:
        for end, entries in self._automaton.iter(normalized.text.replace("l", "i")):
            for term_id, pattern, is_stem in entries:
                start = end + 1 - len(pattern)
                if (
                    normalized.parts_words(start - 1)
                    and (is_stem or normalized.parts_words(end + 1))
                    and normalized.spells(start, pattern)
                ):
                    yield start, term_id is not None, end, term_id


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` in [0, 1] and sorted matched ``terms``.

    The score depends only on the text, which is never truncated. Null and empty texts match no
    terms and are scored from the bias alone. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias
    matcher = Matcher(terms, lexicon.exceptions, TextNormalizer())

    def score_batch(texts: pa.Array) -> list:
        features = [matcher.densities(text) for text in texts.to_pylist()]
        margins = [
            sum(weights[term] * density for term, density in f.items())
            for f in features
        ]
        return [
            sigmoid(bias + np.array(margins)),
            [sorted(terms[t] for t in f) for f in features],
        ]

    return map_texts(docs, score_batch, "score double, terms array<string>")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    docs_per_class: int = DOCS_PER_CLASS,
) -> Lexicon:
    """Learn terms and weights from at most ``docs_per_class`` documents of each 0/1 ``label``.

    Candidates are words and stems with a high, statistically significant lift in toxic texts.
    Duplicate texts count once. Logistic regression then fits the weights, and zero-weight terms
    are dropped. Without toxic examples the lexicon is empty and every score is low.
    """
    normalizer = TextNormalizer()
    sampled_labels = broadcast_if_small(sample_labels(labels, docs_per_class))
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = store(
        texts.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id")), "examples"
    )
    terms = _candidate_terms(sample, normalizer)
    matcher = Matcher(terms, exceptions, normalizer)

    def featurize(texts: pa.Array) -> list:
        return [[list(matcher.densities(text).items()) for text in texts.to_pylist()]]

    examples = map_texts(
        sample, featurize, "found map<int, double>", ["doc_id", "label"]
    ).collect()
    examples.sort(key=lambda example: example.doc_id)
    weights, bias = _fit_weights(
        [e.found for e in examples], [e.label for e in examples], len(terms)
    )
    nonzero = {
        term: weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight
    }
    return Lexicon(nonzero, bias, exceptions)


def _candidate_terms(sample: DataFrame, folder: TextNormalizer) -> list[str]:
    """Select the words and stems that are significantly associated with toxic texts.

    Some rare words appear mostly in toxic texts by chance. To correct for multiple testing, the
    likelihood ratio of a term's toxic rate against the base rate must exceed the number of words
    tested.
    """
    normalized = map_texts(
        sample,
        lambda texts: [list(map(folder.fold, texts.to_pylist()))],
        "text string",
        ["label"],
    )
    distinct_words = array_distinct(split_words(col("text")))
    word_counts = store(
        normalized.select("label", explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")),
        "word-counts",
    )
    totals = word_counts.agg(
        F.sum("toxic"), F.sum("clean"), count_if(col("toxic") > 0)
    ).first()
    n_toxic, n_clean, n_tests = (total or 1 for total in totals)
    stems = (
        f"transform(filter(sequence({MIN_STEM}, {MAX_STEM}), n -> n <= length(word)), "
        f"n -> left(word, n) || '{STEM_WILDCARD}')"
    )
    lift = (col("toxic") / n_toxic) / ((col("clean") + 1) / n_clean)

    def class_llr(count_col: str, total: int) -> Column:
        expected = expr("toxic + clean") * total / (n_toxic + n_clean)
        return col(count_col) * log(greatest(count_col, lit(1)) / expected)

    is_significant = class_llr("toxic", n_toxic) + class_llr(
        "clean", n_clean
    ) > math.log(n_tests)
    candidates = (
        word_counts.selectExpr(
            "toxic", "clean", f"explode(array_append({stems}, word)) AS term"
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            count_if(col("toxic") > 0).alias("forms"),
        )
        .filter(~col("term").endswith(STEM_WILDCARD) | (col("forms") > 1))
        .filter(is_significant & (lift >= MIN_LIFT))
    )
    return sorted(row.term for row in candidates.collect())


def _fit_weights(
    features: Sequence[Mapping[int, float]], labels: Sequence[int], n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression on sparse densities by accelerated projected gradient.

    Weights are constrained to be non-negative so that no word can offset a toxic term. Class
    weights are balanced. One empty negative example keeps the bias low when there is no signal.
    """
    target = np.array([*labels, 0], float)
    sample_weights = np.where(
        target == 1, (1 - target).sum() / max(target.sum(), 1), 1.0
    )
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features]).astype(int)
    cols = np.array([term for f in features for term in f], int)
    values = np.array([density for f in features for density in f.values()], float)
    # An upper bound on the curvature gives a safe step size for each coordinate.
    row_totals = sample_weights * (np.bincount(rows, values, len(target)) + 1)
    curvature = np.bincount(cols, values * row_totals[rows], n_terms) / 4 + RIDGE
    step_sizes = 1 / np.append(curvature, row_totals.sum() / 4)
    lower_bounds = np.append(np.zeros(n_terms), -np.inf)
    params = lookahead = np.zeros(n_terms + 1)
    for step in range(_FIT_STEPS):
        margins = (
            np.bincount(rows, values * lookahead[cols], len(target)) + lookahead[-1]
        )
        errors = sample_weights * (sigmoid(margins) - target)
        grad = (
            np.bincount(cols, values * errors[rows], n_terms)
            + LASSO
            + RIDGE * lookahead[:-1]
        )
        updated = np.maximum(
            lookahead - step_sizes * np.append(grad, errors.sum()), lower_bounds
        )
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:-1], float(params[-1])
