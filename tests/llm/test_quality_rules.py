"""Test text statistics against a Python reference, and adaptive thresholds. Texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stockledger.llm import jobs, quality_rules
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(0)
    repeated_passage = generate_text("refrain", 15)
    fragments = [
        "a",
        "b",
        "a ",
        "b ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "#",
        "🙂",
        "v",
        "\x00",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        generate_text(0, 19),
        generate_text(0, 20),
        generate_text(1, 100_000) * 2,
    ]
    texts += [
        f"{repeated_passage} {generate_text(2, n)} {repeated_passage}" for n in (69, 70)
    ]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(3, 14)], k=200)) for _ in range(100)
    ]
    input_rows = [(n, text, "en", "web") for n, text in enumerate(texts)] + [
        (None, generate_text(3, 40), None, None)
    ] * 50
    docs_df = with_clashing_columns(documents(spark, input_rows))
    evaluated_df = quality_rules.evaluate_quality(docs_df)
    assert rows(evaluated_df, *COUNT_COLUMNS) == sort_rows(
        reference_counts(*row[:2]) for row in input_rows
    )
    assert evaluated_df.filter("kept AND base_failed").isEmpty()
    filtered_df = quality_rules.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id") == rows(evaluated_df.filter("kept"), "doc_id")
    assert rows(filtered_df, "doc_id").count((None,)) == 50


def test_thresholds_are_per_source_with_language_fallback(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 60).replace("a ", "a* ").replace("e ", "e&& ")

    input_rows = [(n, generate_text(n, 60), "en", "news") for n in range(300)]
    input_rows += [
        (n, generate_symbol_heavy_text(n), "en", "forum") for n in range(300, 360)
    ]
    text = generate_symbol_heavy_text("probe")
    input_rows += [
        (-1, text, "en", "forum"),
        (-2, text, "en", "news"),
        (-3, text, "en", "tiny"),
    ]
    rejected_df = quality_rules.evaluate_quality(documents(spark, input_rows)).filter(
        "NOT kept"
    )
    assert rows(rejected_df, "doc_id", "reasons") == [
        (-3, ["symbols_per_word"]),
        (-2, ["symbols_per_word"]),
    ]


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    lengths = np.random.default_rng(0).integers(1, 400, 201)
    texts = [
        " ".join(f"{n:02d}" + "x" * length for n in range(20)) for length in lengths
    ]
    stats_df = quality_rules.compute_text_stats(documents(spark, texts), ["doc_id"])
    sketches = [
        quality_rules.build_sketches(stats_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged = collect_by_id(
        quality_rules.compute_quartiles(sketches[0].union(sketches[1]), []), "signal"
    )
    q1, q3 = np.quantile(lengths + 2, [0.25, 0.75], method="inverted_cdf")
    expected = {
        "n_docs": 201,
        "first": pytest.approx(q1, 0.01),
        "third": pytest.approx(q3, 0.01),
    }
    assert merged["word_length"]["quartiles"] == expected


def test_filter_does_not_recompute_stats_or_shuffle(spark, data_dir):
    docs_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    plan = (
        quality_rules.filter_by_quality(docs_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("regexp_replace|Python|Arrow|hashpartitioning", plan)


def test_empty_table(spark):
    assert quality_rules.evaluate_quality(documents(spark, [])).isEmpty()


def test_sample_corpus_keeps_high_quality_and_rejects_low_quality_documents(
    spark, data_dir
):
    sample_dir = data_dir / "sf0.01"
    evaluated_df = jobs.evaluate_document_quality(spark, str(sample_dir))
    docs = read_sample_table(sample_dir, "documents")
    assert rows(evaluated_df, *COUNT_COLUMNS) == sort_rows(
        reference_counts(doc["doc_id"], doc["text"]) for doc in docs
    )
    results = collect_by_id(evaluated_df.filter("NOT base_failed"))
    kept_by_label = {0: [], 1: []}
    for label in read_sample_table(sample_dir, "labels"):
        if label["doc_id"] in results:
            kept_by_label[label["quality"]].append(results[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.1
