"""Tests for each corpus pipeline stage on synthetic data with injected quality issues."""

import hashlib
import shutil
from pathlib import Path

import pytest

import corpus_pipeline
from stockledger.frames import create_small_dataframe
from stockledger.llm.corpus import SCHEMAS
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

QUESTION = generate_text("question", 30)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_small_dataframe(spark, [(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_removes_bad_data_and_preserves_clean_documents(spark, folder):
    clean_texts = {
        n: f"{generate_text(n, 100)}\n{generate_text(n + 100, 100)}" for n in range(30)
    }
    with_footers = {
        n: f"{text}\nPage {n} of 99" if n >= 20 else text
        for n, text in clean_texts.items()
    }
    bad_rows = [
        (40, None),
        (41, "too short"),
        (42, generate_text(42, 100).replace(" ", "### ")),
        (43, clean_texts[3]),
        (44, apply_random_edits(clean_texts[4], 0, 2)),
        (5, clean_texts[5]),
        (45, f"{generate_text(45, 100)} {QUESTION}"),
    ]
    documents(spark, [*with_footers.items(), *bad_rows]).write.parquet(
        f"{folder}/documents.parquet"
    )
    expected = clean_texts | {20: with_footers[20]}
    digests = [
        (n, hashlib.sha256(text.encode()).hexdigest()) for n, text in expected.items()
    ]
    assert (
        rows(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256") == digests
    )


def test_line_dedup_keeps_shared_passage_once_and_drops_near_duplicates_entirely(
    spark, folder
):
    article = generate_text("story", 600)
    quote = generate_text("quote", 60)
    passage = generate_text("passage", 60)
    texts = [article, f"{article}\n{quote}", f"{generate_text(2, 90)}\n{quote}"]
    texts += [f"{generate_text(n, 90)}\n{passage}" for n in (3, 4)]
    texts.append(apply_random_edits(texts[4], 0, 1))
    cleaned_df = STAGES["line_dedup"](spark, documents(spark, texts), folder)
    expected = [(0, article), (2, texts[2]), (3, texts[3]), (4, generate_text(4, 90))]
    assert rows(cleaned_df, "doc_id", "text") == expected


def test_keeps_passage_in_first_uncontaminated_document_and_drops_short_remainders(
    spark, folder, tmp_path
):
    passage = generate_text("passage", 60)
    texts = [
        f"{generate_text(0, 40)} {QUESTION}",
        generate_text(1, 40),
        generate_text(2, 40),
        "Read this:",
    ]
    docs_df = documents(spark, [f"{text}\n{passage}" for text in texts])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copytree(f"{folder}/benchmark.parquet", tmp_path / "benchmark.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = {1: f"{texts[1]}\n{passage}", 2: texts[2]}
    digests = [
        (n, hashlib.sha256(text.encode()).hexdigest()) for n, text in expected.items()
    ]
    assert rows(encoded_df, "doc_id", "decoded_sha256") == digests
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_line_dedup_does_not_add_columns(spark, folder):
    docs_df = documents(spark, [generate_text(0, 30)]).drop("n_chars")
    assert STAGES["line_dedup"](spark, docs_df, folder).columns == docs_df.columns


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("byte_bpe", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_handles_edge_case_rows_and_empty_tables(spark, folder, stage, kept_ids):
    input_rows = [
        (1, None, None, None),
        (2, ""),
        (3, generate_text(3, 30)),
        (3, generate_text(3, 30)),
        (4, generate_text(4, 50_000)),
        (None, generate_text(5, 30), None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, input_rows))
    result_df = STAGES[stage](spark, docs_df, folder)
    assert rows(result_df, "doc_id") == sort_rows((doc_id,) for doc_id in kept_ids)
    assert stage == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    assert STAGES[stage](spark, documents(spark, []), folder).isEmpty()
