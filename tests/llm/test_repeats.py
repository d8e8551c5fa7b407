"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from stockledger.llm.jobs import compute_substring_dedup_digests
from stockledger.llm.repeats import remove_repeats
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_deduplicated_words(texts: dict, window: int) -> dict:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def assert_matches_brute_force(
    spark, texts: dict, window: int, shard_bytes: int
) -> None:
    actual = collect_by_id(
        remove_repeats(documents(spark, list(texts.items())), window, shard_bytes)
    )
    for doc_id, expected_words in reference_deduplicated_words(texts, window).items():
        row = actual[doc_id]
        words = split_words(texts[doc_id])
        removed_positions = set()
        assert split_words(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(expected_words),
        )
        for start, length, source_id, source_start in map(dict.values, row["repeats"]):
            source_words = split_words(texts[source_id])[
                source_start : source_start + length
            ]
            assert (
                words[start : start + length] == source_words
                and len(source_words) == length >= window
            )
            assert (source_id, source_start) < (doc_id, start)
            removed_positions.update(range(start, start + length))
        assert len(removed_positions) == row["n_removed"]


@pytest.mark.parametrize(
    "window, shard_bytes", [(1, 50), (2, 10**6), (7, 200), (8, 300)]
)
def test_small_vocabulary_matches_brute_force(spark, window, shard_bytes):
    rng = random.Random(window)
    doc_ids = rng.sample(range(-50, 50), 40)
    texts = {n: " ".join(rng.choices("abé", k=rng.randint(0, 40))) for n in doc_ids}
    assert_matches_brute_force(spark, texts, window, shard_bytes)


@pytest.mark.parametrize("shard_bytes", [2_000, 10**7])
def test_passages_at_every_alignment_and_near_minimum_length(spark, shard_bytes):
    texts = []
    for offset in range(11):
        for length in (19, 20, 21):
            passage = generate_text(f"passage {offset} {length}", length)
            texts += [
                f"{generate_text(len(texts) + k, prefix_length)} {passage} {generate_text(-len(texts) - k - 1, 3)}"
                for k, prefix_length in enumerate((offset, 3 * offset % 7))
            ]
    texts += [
        apply_random_edits(generate_text("article", 300), seed, seed % 9)
        for seed in range(30)
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts)), 20, shard_bytes)


def test_repeat_source_can_differ_from_first_anchor_in_block(spark):
    prefix = generate_text("phrase", 15)
    suffix = generate_text("rest", 15)
    texts = [
        f"{prefix} {generate_text('other', 30)}",
        f"{prefix} {suffix}",
        f"so {prefix} {suffix} end",
    ]
    actual = collect_by_id(remove_repeats(documents(spark, texts)))
    assert [actual[n]["n_removed"] for n in range(3)] == [0, 0, 30]
    assert actual[2]["repeats"] == [
        {"start": 1, "length": 30, "source_id": 1, "source_start": 0}
    ]


def test_preserves_whitespace_and_compares_words_without_normalization(spark):
    texts = ["a b c", " x\t\ta\nb  c \r\ny z\n", "A b c", "a b c"]
    actual = collect_by_id(remove_repeats(documents(spark, texts), window=3))
    assert [actual[n]["text"] for n in range(4)] == [
        texts[0],
        " x\t\ty z\n",
        *texts[2:],
    ]


def test_removes_repeats_within_long_document(spark):
    passage = generate_text("verse", 50_000)
    [row] = collect_records(
        remove_repeats(
            documents(spark, [f"{passage} {passage} {passage}"]), shard_bytes=99
        )
    )
    assert (row["text"], row["n_removed"]) == (f"{passage} ", 100_000)


def test_edge_case_inputs(spark):
    text = generate_text("text", 25)
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, text),
        (7, text),
        (7, text),
        (8, text),
    ]
    actual = collect_records(
        remove_repeats(
            with_clashing_columns(documents(spark, input_rows)), shard_bytes=100
        )
    )
    actual.sort(key=lambda row: row["doc_id"] or 99)
    assert [(row["doc_id"], row["text"], row["n_removed"]) for row in actual] == [
        *((1, "", 0), (2, "", 0), (3, " \n", 0)),
        *((7, text, 0), (7, text, 0), (8, "", 25), (None, "", 25)),
    ]
    assert remove_repeats(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), window=0)


def test_job_digests_match_reference_on_sample_corpus(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    actual = collect_by_id(compute_substring_dedup_digests(spark, str(sample_dir)))
    assert {doc_id: row["kept_sha256"] for doc_id, row in actual.items()} == {
        doc_id: hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        for doc_id, expected_words in reference_deduplicated_words(texts, 20).items()
    }
    assert any(row["n_removed"] for row in actual.values())
