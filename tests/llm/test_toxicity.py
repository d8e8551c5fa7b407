"""Test normalization, term matching and lexicon training. Insults and obfuscations are synthetic."""

import math
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockledger.frames import create_small_dataframe
from stockledger.llm import jobs, toxicity
from stockledger.llm.folding import TextNormalizer
from stockledger.llm.toxicity import Lexicon, Matcher
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import rows

LEXICON = Lexicon(
    {"idiot*": 4.0, "trash": 4.0, "loser": 4.0, "shut up": 3.0}, bias=-4.0
)


@pytest.fixture(scope="module")
def folder():
    return TextNormalizer()


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("1D10T, l0$er!", " idiot loser "),
        ("іdіоt ТRΑSH", " idiot trash "),
        ("ｔｒａｓｈ 𝐭𝐫𝐚𝐬𝐡 tr\u200bas\u00adh tr@sh", " trash trash trash trash "),
        ("455 costs $$$", " 455 costs "),
        ("Été 語", " été 語 "),
        ("", " "),
    ],
)
def test_normalizes_text(folder, text, folded):
    assert folder.fold(text) == folded


@given(
    st.lists(
        st.sampled_from(
            ["trash", "can", "idiots", "idiot", "xidiot", "shut", "up", "trashy"]
        ),
        max_size=12,
    )
)
def test_term_densities_match_regex_reference(folder, words):
    text = " ".join(words) + " filler" * 1000
    patterns = [r"\bidiot", r"\btrash\b(?! can\b)", r"\bloser\b", r"\bshut up\b"]
    counts = {
        k: n
        for k, pattern in enumerate(patterns)
        if (n := len(re.findall(pattern, text)))
    }
    expected = {
        k: 100 * n / (len(text.split()) + toxicity.LENGTH_PRIOR)
        for k, n in counts.items()
    }
    assert Matcher(LEXICON.weights, ["trash can"], folder).densities(
        text
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("@idiot", ["idiot*"]),
        ("@id!ot", ["idiot*"]),
        ("you trash!you", ["trash"]),
        ("tr@sh!l0$er", ["trash", "loser"]),
        ("You are trash. Can you leave?", ["trash"]),
        ("You idiot! Proof is here", ["idiot*"]),
        ("An idiot-proof trash\ncan's lid", []),
        ("It was shut. Up the hill", []),
        ("ioser on page 1", []),
        ("ldiot", []),
        ("1oser", ["loser"]),
    ],
)
def test_symbols_match_as_letters_or_separators_and_phrases_stay_within_clauses(
    folder, text, terms
):
    densities = Matcher(LEXICON.weights, toxicity.EXCEPTIONS, folder).densities(text)
    assert [list(LEXICON.weights)[term_index] for term_index in densities] == terms


def test_scores_edge_case_rows(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "Put it in the Trash-can."),
        (4, "You 1oser, you tr4sh can't"),
        (4, "You 1oser, you tr4sh can't"),
        (5, f"{generate_text(0, 200_000)} idiotic"),
        (None, "shut\nup"),
    ]
    scored_df = toxicity.score_toxicity(
        with_clashing_columns(documents(spark, input_rows)), LEXICON
    )

    def approx_sigmoid(log_odds):
        return pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-3)

    assert rows(scored_df) == [
        (None, approx_sigmoid(2), ["shut up"]),
        (1, approx_sigmoid(-4), []),
        (2, approx_sigmoid(-4), []),
        (3, approx_sigmoid(-4), []),
        (4, approx_sigmoid(12), ["loser", "trash"]),
        (4, approx_sigmoid(12), ["loser", "trash"]),
        (5, approx_sigmoid(-4), ["idiot*"]),
    ]


def test_learned_stem_matches_unseen_word_form(spark):
    texts = [
        generate_text(n, 40)
        + (f" zorg{generate_text(-n, 1)} grumph" if n % 5 == 0 else "")
        for n in range(100)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (5, 1),
        (999, 1),
        (100, 0),
    ]
    train_df = with_clashing_columns(documents(spark, [*texts, None]))
    lexicon = toxicity.learn_lexicon(
        train_df, create_small_dataframe(spark, labels, "doc_id bigint, label int")
    )
    test_df = documents(
        spark, [f"{generate_text('new', 40)} z0rgxyz GRUMPH", generate_text("new", 40)]
    )
    toxic_row, clean_row = rows(toxicity.score_toxicity(test_df, lexicon))
    assert toxic_row[1] > 0.9 and "zorg*" in toxic_row[2] and clean_row[1] < 0.1


def test_lexicon_excludes_terms_found_in_too_few_distinct_texts(spark):
    texts = [f"{generate_text(n, 40)} grumph{' teapot' * (n < 3)}" for n in range(20)]
    texts += [f"{generate_text('copied', 40)} grumph saucer"] * 20 + [
        generate_text(-n, 40) for n in range(1, 161)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 40)) for n in range(200)], "doc_id bigint, label int"
    )
    assert list(toxicity.learn_lexicon(documents(spark, texts), labels_df).weights) == [
        "grumph"
    ]


def test_empty_tables(spark):
    lexicon = toxicity.learn_lexicon(
        documents(spark, []),
        create_small_dataframe(spark, [], "doc_id bigint, label int"),
    )
    assert toxicity.score_toxicity(documents(spark, []), lexicon).isEmpty()
    assert (
        toxicity.score_toxicity(documents(spark, ["idiot"]), lexicon).first().score
        < 0.1
    )


def test_held_out_precision_and_recall(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    scores_by_id = collect_by_id(
        jobs.toxicity_scores(spark, str(sample_dir)).filter("held_out")
    )
    labels = [
        label
        for label in read_sample_table(sample_dir, "labels")
        if label["doc_id"] in scores_by_id
    ]
    actual, predicted = np.array(
        [(x["toxic"], scores_by_id[x["doc_id"]]["predicted"]) for x in labels], bool
    ).T
    assert actual.sum() > 100
    assert actual[predicted].mean() >= 0.95
    # Some low-quality texts are labelled toxic but contain no insults, so no lexicon can detect them.
    is_prose = np.array([label["quality"] for label in labels], bool)
    assert (
        predicted[actual & is_prose].mean() >= 0.99 and predicted[actual].mean() >= 0.9
    )
