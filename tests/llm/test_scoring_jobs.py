"""Test the scoring jobs against Python reference implementations and check for data leakage."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest

from stockledger.llm import jobs, languages, quality_ranking, quality_rules, toxicity
from stockledger.llm.folding import TextNormalizer
from stockledger.llm.text_features import text_features
from tests.llm.corpora import collect_by_id, read_sample_table
from tests.llm.test_quality_rules import WORD_PATTERN, reference_counts
from tests.support import rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(folder, "documents")
    }


def spy_on(monkeypatch, module, name: str) -> list:
    """Patch a function and return a list that records the result of each subsequent call."""
    original, results = getattr(module, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def chance(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def test_quality_scores_use_weights_that_minimize_pairwise_loss(
    spark, folder, texts, monkeypatch
):
    preferences = spy_on(monkeypatch, quality_ranking, "preferences_from_labels")
    rankers = spy_on(monkeypatch, quality_ranking, "fit_ranker")
    actual, [ranker] = collect_by_id(jobs.quality_scores(spark, str(folder))), rankers
    features = {
        doc_id: np.array(text_features(text.encode())) for doc_id, text in texts.items()
    }
    raw_scores = {
        doc_id: math.sumprod(f, ranker.weights) for doc_id, f in features.items()
    }
    pairs = rows(preferences[0])
    feature_std = np.std(
        [features[doc_id] for pair in pairs for doc_id in pair], axis=0
    )
    gradient = sum(
        chance(raw_scores[b] - raw_scores[a]) * (features[a] - features[b])
        for a, b in pairs
    )
    assert gradient == pytest.approx(
        quality_ranking.RIDGE * ranker.weights * feature_std**2, abs=1e-5
    )
    for doc_id, raw_score in raw_scores.items():
        expected = chance(ranker.slope * raw_score + ranker.intercept)
        assert actual[doc_id]["score"] == pytest.approx(expected, abs=1e-9)


def test_toxicity_scores_match_weighted_term_densities(
    spark, folder, texts, monkeypatch
):
    lexicons = spy_on(monkeypatch, toxicity, "learn_lexicon")
    actual, [lexicon] = (
        collect_by_id(jobs.toxicity_scores(spark, str(folder))),
        lexicons,
    )
    normalize = TextNormalizer().fold
    patterns = {
        re.compile(term.replace("*", ".*")): w for term, w in lexicon.weights.items()
    }
    plain_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if not re.search(r"[@$!]\w", text)
    }
    assert len(plain_texts) > 500
    for doc_id, text in plain_texts.items():
        words, log_odds = normalize(text).split(), lexicon.bias
        for pattern, weight in patterns.items():
            n_matches = sum(bool(pattern.fullmatch(word)) for word in words)
            log_odds += weight * min(100 * n_matches / (len(words) + 30), 2)
        assert actual[doc_id]["score"] == pytest.approx(chance(log_odds))


def test_language_predictions_match_reference_viterbi(
    spark, folder, texts, monkeypatch
):
    models = spy_on(monkeypatch, languages, "train_languages")
    actual, [model] = collect_by_id(jobs.document_languages(spark, str(folder))), models
    for doc_id, text in texts.items():
        starts, ends, _, scores = model.word_scores(text)
        paths = [(0.0, Counter())] * len(model.languages)
        for length, word_scores in zip(
            (ends - starts).tolist(), scores.tolist(), strict=True
        ):
            path_score, char_counts = max(paths, key=lambda path: path[0])
            switch_path = (path_score - languages.SWITCH_PENALTY, char_counts)
            paths = [max(path, switch_path, key=lambda path: path[0]) for path in paths]
            paths = [
                (
                    path_score + max(score - max(word_scores), -7),
                    char_counts + Counter({lang: length}),
                )
                for (path_score, char_counts), score, lang in zip(
                    paths, word_scores, model.languages, strict=True
                )
            ]
        _, char_counts = max(paths, key=lambda path: path[0])
        assert actual[doc_id]["lang_pred"] == max(
            sorted(char_counts), key=char_counts.get, default="und"
        )


def test_quality_filter_matches_iqr_bounds_of_quantized_values(spark, folder):
    def quantize(value: float) -> float:
        gamma = 1.01 / 0.99
        return (
            2 * gamma ** math.ceil(math.log(value, gamma)) / (gamma + 1) if value else 0
        )

    stats_by_doc = {}
    values_by_group = defaultdict(list)
    for doc in read_sample_table(folder, "documents"):
        _, n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed = (
            reference_counts(0, doc["text"])
        )
        if not base_failed:
            n_lines = sum(
                bool(WORD_PATTERN.search(line)) for line in doc["text"].split("\n")
            )
            values = np.array(
                [
                    n_chars / n_words,
                    n_symbols / n_words,
                    n_dup_lines / n_lines,
                    n_repeat_words / n_words,
                ]
            )
            groups = [(doc["lang"], doc["source"]), doc["lang"], "all"]
            stats_by_doc[doc["doc_id"]] = values, groups
            for group in groups:
                values_by_group[group].append([quantize(value) for value in values])
    min_iqrs = [signal.least_spread for signal in quality_rules.SIGNALS]
    expected = []
    for doc_id, (values, groups) in sorted(stats_by_doc.items()):
        group_values = next(
            values_by_group[group]
            for group in groups
            if len(values_by_group[group]) >= 50
        )
        q1, q3 = np.quantile(group_values, [0.25, 0.75], axis=0, method="inverted_cdf")
        margin = 3 * np.maximum(q3 - q1, min_iqrs)
        if all(values <= q3 + margin) and values[0] >= q1[0] - margin[0]:
            expected.append((doc_id,))
    assert len(expected) < len(stats_by_doc)
    assert (
        rows(
            jobs.evaluate_document_quality(spark, str(folder)).filter("kept"), "doc_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "remainder", "folds"),
    [
        (jobs.quality_scores, 0, 5),
        (jobs.toxicity_scores, 1, 3),
        (jobs.document_languages, 0, 5),
    ],
)
def test_results_are_independent_of_held_out_labels_and_source(
    spark, folder, tmp_path, job, remainder, folds
):
    for table_name in ("documents", "labels"):
        table = pyarrow.parquet.read_table(folder / f"{table_name}.parquet")
        records = [{**record, "source": "elsewhere"} for record in table.to_pylist()]
        for record in records:
            if zlib.crc32(str(record["doc_id"]).encode()) % folds == remainder:
                flipped_labels = {
                    label: 1 - record.get(label, 0) for label in ("quality", "toxic")
                }
                record.update(flipped_labels, lang="zz")
        modified_table = pa.Table.from_pylist(records, table.schema)
        pyarrow.parquet.write_table(modified_table, tmp_path / f"{table_name}.parquet")
    assert collect_by_id(job(spark, str(tmp_path))) == collect_by_id(
        job(spark, str(folder))
    )
