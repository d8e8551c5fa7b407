"""Test the positional index against a brute-force sliding-window search on synthetic texts."""

import hashlib
import re
from collections import defaultdict

from stockledger.frames import create_small_dataframe
from stockledger.llm import decontamination, jobs
from stockledger.llm.corpus import SCHEMAS
from stockledger.llm.decontamination import (
    PositionalIndex,
    score_contamination,
    build_benchmark_ngrams,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), 20 * len(
            hit_positions
        ) >= max(len(words), 1)


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, SCHEMAS["benchmark"])


def test_edge_case_rows_match_brute_force(spark):
    question_words = generate_text("question", 20).split()
    question_text = " ".join(question_words)
    items = [
        (1, question_text),
        (1, question_text),
        (10, " ".join(question_words[5:])),
        (2, "Été, 42!"),
        (3, None),
        (4, "?!"),
        (None, "no id"),
        (5, "la " * 14),
        (6, "never seen"),
    ]
    input_rows = [
        (1, None),
        (2, ""),
        (3, ", ".join(question_words).upper()),
        (3, ", ".join(question_words).upper()),
        (3, " ".join(question_words[:12])),
        (None, "Été_42 été 42 no-id"),
        (4, " ".join(question_words[:13]) + " x" * 247),
        (5, " ".join(question_words[:13]) + " x" * 248),
        (6, "la " * 40 + "x " + "la " * 12),
        (7, f"{generate_text(0, 100_000)} {question_text}"),
    ]
    docs_df = with_clashing_columns(documents(spark, input_rows))
    benchmark_df = with_clashing_columns(make_benchmark_df(spark, items))
    expected = list(reference_contamination(input_rows, items))
    assert rows(
        decontamination.measure_contamination(docs_df, benchmark_df), *RESULT_COLUMNS
    ) == sort_rows(expected)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    expected_clean = [
        row for row, result in zip(input_rows, expected, strict=True) if not result[-1]
    ]
    assert rows(clean_df, "doc_id", "text") == sort_rows(expected_clean)


def test_full_index_supports_any_benchmark_including_empty(spark):
    input_rows = [(1, "one two three four"), (2, "three four five")]
    index = PositionalIndex.build(documents(spark, input_rows))
    assert index.postings().count() == 7
    for items in ([(1, "three four"), (2, "four three")], []):
        scores_df = score_contamination(
            index, build_benchmark_ngrams(make_benchmark_df(spark, items))
        )
        assert rows(scores_df, *RESULT_COLUMNS) == list(
            reference_contamination(input_rows, items)
        )
        assert "Python" not in scores_df._jdf.queryExecution().executedPlan().toString()


def test_proximity_search_allows_one_word_of_slop(spark):
    docs_df = documents(
        spark,
        [
            "so rare is the gem",
            "rare is all the gem",
            "rare is by far the gem",
            "is the gem",
        ],
    )
    matches_df = decontamination.find_passages(
        docs_df, make_benchmark_df(spark, [(9, "rare is the gem")]), slop=1
    )
    assert rows(matches_df) == [(0, 9, 1, 4, True), (1, 9, 0, 4, False)]


def test_no_documents(spark):
    assert decontamination.drop_contaminated(
        documents(spark, []), make_benchmark_df(spark, [(1, "x")])
    ).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.01"
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_table(folder, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_table(folder, "benchmark")
    ]
    expected = [
        (
            *id_and_counts,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, ids, is_contaminated in reference_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert rows(jobs.measure_benchmark_contamination(spark, str(folder))) == sort_rows(
        expected
    )
