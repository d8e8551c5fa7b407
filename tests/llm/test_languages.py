"""Tests for spans in synthetic languages, Viterbi against brute force, and held-out accuracy."""

import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockledger.llm import jobs, languages
from stockledger.llm.batches import lengths_to_offsets
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import rows

SYLLABLES = {
    "aa": "ba lo mi na ru ta",
    "bb": "sch tz ök ver ung ig",
    "cc": "ка ло ми ну ре",
    "dd": "山 川 の は 人",
}


def generate_language_text(lang, n_words, seed=0):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (n, generate_language_text(lang, 80, n + 1), lang, "web")
        for lang in SYLLABLES
        for n in range(10)
    ]
    training_rows += [
        (None, None, "aa", None),
        (50, generate_language_text("aa", 80), None, "web"),
        (51, "123", "digits", "web"),
    ]
    return languages.train_languages(
        with_clashing_columns(documents(spark, training_rows))
    )


def test_spans_split_on_language_change_but_ignore_single_loanword(spark, model):
    segments = [
        (
            "aa",
            f"{generate_language_text('aa', 15)} {generate_language_text('bb', 1)} {generate_language_text('aa', 15)}",
        ),
        ("bb", generate_language_text("bb", 10)),
        ("cc", generate_language_text("cc", 1)),
        ("dd", generate_language_text("dd", 3)),
    ]
    text = "🙂 " + ", ".join(segment for _, segment in segments) + "."
    prediction = collect_by_id(
        languages.identify_languages(documents(spark, [text]), model)
    )[0]
    assert [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ] == segments
    letter_fraction = sum(map(str.isalpha, segments[0][1])) / sum(
        map(str.isalpha, text)
    )
    assert (prediction["lang_pred"], prediction["score"]) == (
        "aa",
        pytest.approx(letter_fraction),
    )


def test_handles_edge_case_rows(spark, model):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (4, "αβγ"),
        (5, "SCHTZUNG VERÖK"),
        (5, "SCHTZUNG VERÖK"),
        (None, generate_language_text("cc", 50_000)),
    ]
    predictions_df = languages.identify_languages(
        with_clashing_columns(documents(spark, input_rows)), model
    )
    high_confidence = pytest.approx(1, abs=0.01)
    assert model.languages == tuple(SYLLABLES)
    assert rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (None, "cc", high_confidence),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 0),
        (5, "bb", high_confidence),
        (5, "bb", high_confidence),
    ]
    assert rows(
        languages.identify_languages(documents(spark, [None]), model), "lang_pred"
    ) == [("und",)]


def test_breaks_ties_by_name_with_many_languages(spark):
    training_rows = [
        (n, generate_language_text("aa", 20, n // 2), f"l{n:03}", "web")
        for n in range(300)
    ]
    model = languages.train_languages(documents(spark, training_rows))
    predictions_df = languages.identify_languages(
        documents(spark, training_rows[-2:]), model
    )
    assert len(model.languages) == 300
    assert (
        rows(predictions_df, "lang_pred", "score") == [("l298", pytest.approx(0.5))] * 2
    )


def test_empty_tables(spark, model):
    assert languages.identify_languages(documents(spark, []), model).isEmpty()
    untrained_model = languages.train_languages(documents(spark, []))
    assert rows(
        languages.identify_languages(documents(spark, ["text"]), untrained_model)
    ) == [(0, "und", 0, [])]


@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 1000),
    st.integers(0, 6),
)
def test_viterbi_finds_optimal_path_for_each_text(lengths, seed, penalty):
    offsets = lengths_to_offsets(lengths)
    scores = np.random.default_rng(seed).integers(-6, 1, (3, offsets[-1])).astype(float)
    labels = languages.viterbi_decode(scores, offsets, penalty)

    def score_path(path, start):
        n_switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(scores[label, start + k] for k, label in enumerate(path))
            - penalty * n_switches
        )

    for start, stop in itertools.pairwise(offsets):
        best_score = max(
            score_path(path, start)
            for path in itertools.product(range(3), repeat=stop - start)
        )
        assert score_path(labels[start:stop], start) == best_score


def test_held_out_accuracy(spark, data_dir):
    folder = data_dir / "sf0.01"
    predictions = collect_by_id(
        jobs.document_languages(spark, str(folder)).filter("held_out")
    )
    docs = [
        doc
        for doc in read_sample_table(folder, "documents")
        if doc["doc_id"] in predictions
    ]
    assert len(docs) > 150
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in docs]
        )
        >= 0.98
    )
