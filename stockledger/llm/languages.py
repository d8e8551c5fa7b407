"""Span-level language identification for multilingual text.

A word's script first narrows the candidates to the languages that use it. Character n-grams then
score the word in each candidate. Single words are too short to classify reliably, so Viterbi
decoding finds the highest-scoring label sequence for the whole text, with a penalty for every
language switch. A document's primary language is the one covering the most letters.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from stockledger.llm.batches import (
    BLOCK_BYTES,
    rebatch_by_bytes,
    map_texts,
    lengths_to_offsets,
)
from stockledger.llm.corpus import broadcast_if_small, store
from stockledger.llm.scripts import MAX_ORDER, N_BUCKETS, N_SCRIPTS, Alphabet

UNDETERMINED = "und"

# Approximate cap on the training sample. The model takes up to 0.5 MB per language.
DOCS_PER_LANGUAGE = 5_000

# A language is a candidate for scripts that cover at least this fraction of its training letters.
MIN_SCRIPT_SHARE = 0.02
SMOOTHING = 0.1
# In log odds. A single word cannot outweigh the penalty unless its script rules a language out.
SWITCH_PENALTY = 14.0
MAX_WORD_EVIDENCE = 7.0
_IMPOSSIBLE_SCORE = -1e4

# Inference batch size, measured as bytes of text times number of languages.
_BLOCK_CELLS = 16 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram bucket log probabilities and scripts of each language.

    ``gram_rows`` maps each bucket to its row in ``gram_scores``. Unseen buckets share the last row.
    """

    languages: tuple[str, ...]
    gram_rows: np.ndarray
    gram_scores: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet

    def word_scores(self, text: str) -> tuple[np.ndarray, ...]:
        """Return each word's start, end, script and per-language log probabilities."""
        words = self.alphabet.read(text)
        rows_by_order = map(self.gram_rows.take, words.grams)
        letter_scores = sum(
            self.gram_scores.take(rows, axis=0) for rows in rows_by_order
        )
        scores = np.add.reduceat(letter_scores, words.first_grams) / MAX_ORDER
        scores[~self.written_in.any(axis=1)[words.scripts]] = 0
        return words.starts, words.ends, words.scripts, scores

    def identify(self, texts: pa.Array, switch_penalty: float) -> list:
        """Predict the primary language, its score and the language spans of each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        alpha_texts = (
            text if any(map(str.isalpha, text)) else "" for text in texts.to_pylist()
        )
        starts, ends, scripts, scores = zip(
            *map(self.word_scores, alpha_texts), strict=True
        )
        # Unknown scripts are neutral: they neither favour nor exclude any language.
        is_known = self.written_in.any(axis=1)
        candidates = (self.written_in | ~is_known[:, None]).T.take(
            np.concatenate(scripts), axis=1
        )
        log_odds = np.where(candidates, np.concatenate(scores).T, -np.inf)
        log_odds = np.maximum(log_odds - log_odds.max(axis=0), -MAX_WORD_EVIDENCE)
        log_odds[~candidates] = _IMPOSSIBLE_SCORE
        offsets = lengths_to_offsets(list(map(len, starts)))
        labels = viterbi_decode(log_odds, offsets, switch_penalty)
        summaries = [
            self._summary(
                starts[i],
                ends[i],
                is_known[scripts[i]],
                labels[lo:hi],
                log_odds[:, lo:hi],
            )
            for i, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:], strict=True))
        ]
        return list(zip(*summaries, strict=True))

    def _summary(
        self, starts, ends, is_known, labels, log_odds
    ) -> tuple[str, float, list]:
        if not len(labels):
            return UNDETERMINED, 0.0, []
        lengths = ends - starts
        letter_counts = np.bincount(labels, lengths * is_known)
        primary = letter_counts.argmax() if letter_counts.any() else labels[0]
        totals = log_odds @ (labels == primary).astype(np.float32)
        odds = np.exp(totals - totals.max())
        score = letter_counts[primary] / lengths.sum() * odds[primary] / odds.sum()
        span_starts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1)]
        spans = [
            (starts[first], ends[stop - 1], self.languages[labels[first]])
            for first, stop in zip(
                span_starts, [*span_starts[1:], len(labels)], strict=True
            )
        ]
        return self.languages[primary], min(float(score), 1.0), spans


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Run batched Viterbi decoding, where each label change costs ``switch_penalty``.

    ``scores`` has one row per label and one column per word; ``offsets`` marks text boundaries.
    Texts are sorted by length and decoded together, so each step is vectorized over one slice.
    """
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    step_ids = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    positions = np.arange(step_offsets[-1])
    columns = offsets[by_length][positions - step_offsets[step_ids]] + step_ids

    # Forward pass: each column becomes each label's best path score relative to the overall best.
    path_scores = scores.take(columns, axis=1)
    steps = list(zip(step_offsets[:-1].tolist(), batch_sizes.tolist(), strict=True))
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, count in steps:
        current = path_scores[:, start : start + count]
        current += np.maximum(previous[:, :count], -switch_penalty)
        current -= current.max(axis=0)
        previous = current

    path = path_scores.argmax(axis=0)
    keep_label = path_scores >= -switch_penalty
    for (prev_start, _), (next_start, count) in zip(
        steps[-2::-1], steps[:0:-1], strict=True
    ):
        next_labels = path[next_start : next_start + count]
        prev_slice = slice(prev_start, prev_start + count)
        np.copyto(
            path[prev_slice],
            next_labels,
            where=keep_label[next_labels, positions[prev_slice]],
        )
    labels = np.empty_like(path)
    labels[columns] = path
    return labels


def train_languages(
    docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageModel:
    """Train on n-gram and script counts from about ``docs_per_language`` full texts per ``lang``.

    Rows are sampled by a hash of id and text, excluding those with a null text or language.
    Without training data, the model has no languages and labels every text as undetermined.
    """
    labelled = docs.select("doc_id", "lang", "text").filter("lang IS NOT NULL")
    doc_counts = broadcast_if_small(
        store(labelled.groupBy("lang").count(), "language-sizes")
    )
    hash_fraction = pmod(xxhash64("doc_id", "text"), lit(2**40)) / 2**40
    is_sampled = isnotnull("text") & (hash_fraction < docs_per_language / col("count"))
    sample = labelled.join(doc_counts, "lang").filter(is_sampled)
    alphabet = Alphabet()

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = rebatch_by_bytes(batches, "text", BLOCK_BYTES)
        rows = (row for block in blocks for row in block.to_pylist())
        for lang, lang_rows in groupby(rows, itemgetter("lang")):
            # Layout: n-gram bucket counts followed by script counts.
            counts = np.zeros(N_BUCKETS + N_SCRIPTS, np.int64)
            for row in lang_rows:
                words = alphabet.read(row["text"])
                np.add.at(counts, np.concatenate(words.grams), 1)
                np.add.at(counts[N_BUCKETS:], words.scripts, words.ends - words.starts)
            slots = np.flatnonzero(counts)
            langs = pa.repeat(lang, len(slots))
            yield pa.record_batch({"lang": langs, "slot": slots, "n": counts[slots]})

    by_language = sample.select("lang", "text").sortWithinPartitions("lang")
    partial_counts = by_language.mapInArrow(
        count_features, "lang string, slot bigint, n bigint"
    )
    return _build_model(
        partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow(),
        alphabet,
    )


def _build_model(feature_counts: pa.Table, alphabet: Alphabet) -> LanguageModel:
    langs, slots, counts = (column.to_numpy() for column in feature_counts.columns)
    languages, columns = np.unique(langs, return_inverse=True)
    seen_buckets = np.unique(slots[slots < N_BUCKETS])
    rows = np.full(N_BUCKETS + N_SCRIPTS, len(seen_buckets))
    rows[seen_buckets] = np.arange(len(seen_buckets))
    rows[N_BUCKETS:] += 1 + np.arange(N_SCRIPTS)
    count_matrix = np.zeros((rows[-1] + 1, len(languages)), np.float32)
    count_matrix[rows[slots], columns] = counts
    ngrams = count_matrix[:-N_SCRIPTS]
    script_counts = count_matrix[-N_SCRIPTS:]
    # Smooth with a uniform distribution so an unseen n-gram is equally unlikely in every language.
    ngrams *= (1 - SMOOTHING) / ngrams.sum(axis=0, dtype=float)
    ngrams += SMOOTHING / N_BUCKETS
    script_mask = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageModel(
        tuple(languages), rows, np.log(ngrams, out=ngrams), script_mask, alphabet
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, predicted from ``text``.

    Texts are never truncated. Spans are half-open code point ranges. The score is the primary
    language's fraction of the letters times its probability on those letters. A null text or one
    without letters gets ``und``, score 0 and no spans; a text in unknown scripts gets the first
    language and score 0. Ties are broken by language name. Duplicate rows are preserved, other
    columns are ignored, and empty input gives an empty result.
    """
    return map_texts(
        docs,
        lambda texts: model.identify(texts, switch_penalty),
        _PREDICTION_SCHEMA,
        block_bytes=_BLOCK_CELLS // max(len(model.languages), 4),
    )
