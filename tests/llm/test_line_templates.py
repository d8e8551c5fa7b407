"""Tests for boilerplate removal on synthetic documents and against a pure-Python reference."""

import math
import re
from collections import Counter, defaultdict

from stockledger.llm import jobs, line_templates
from stockledger.llm.line_templates import TemplateTree
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

NAMES = ["ann", "bob", "bob", "cy", "dee", "eve", "fay", "gus"]


def make_post_lines(n: int) -> list[str]:
    return [
        f"Posted by {NAMES[n]} on 2024-03-{n + 10} in the forum",
        generate_text(n, 30),
        "",
        f"{n + 2} people liked this",
        f"{n} {n * n} {n + 7}",
        f"It was {generate_text(f'opening{n}', 4)}",
        "All rights  reserved." if n % 2 else "All rights reserved.",
    ]


def test_replaces_variable_fields_with_wildcards_and_preserves_prose(spark):
    docs_df = documents(spark, ["\n".join(make_post_lines(n)) for n in range(8)])
    assert rows(line_templates.find_recurring_templates(docs_df)) == [
        ("<*> people liked this", 8),
        ("All rights reserved.", 8),
        ("Posted by <*> on <*> in the forum", 8),
    ]
    cleaned = collect_by_id(line_templates.remove_boilerplate(docs_df))
    assert cleaned[0] == {
        "doc_id": 0,
        "text": "\n".join(make_post_lines(0)),
        "n_lines": 7,
        "n_dropped": 0,
    }
    for n in range(1, 8):
        assert cleaned[n]["text"].split("\n") == [
            make_post_lines(n)[k] for k in (1, 2, 4, 5)
        ]


def test_merges_rare_variants_into_dominant_template(spark):
    footers = ["Sent from my phone using the mail app"] * 12 + [
        "Sent from my tablet using the mail app",
        "Sent from my phone using teh mail app",
        "Sent from Lisbon with love to you all",
    ]
    docs_df = documents(
        spark, [f"{generate_text(n, 30)}\n{footer}" for n, footer in enumerate(footers)]
    )
    assert rows(line_templates.find_recurring_templates(docs_df)) == [(footers[0], 14)]
    unchanged_df = line_templates.remove_boilerplate(docs_df).filter("n_dropped = 0")
    assert rows(unchanged_df, "doc_id") == [(0,), (14,)]


def test_duplicate_texts_and_repeated_lines_within_a_text_count_once(spark):
    texts = ["Read more\n" * 9 + generate_text(0, 10)] * 9 + [
        f"Read more\n{generate_text(n, 10)}" for n in (1, 2, 3)
    ]
    assert set(
        rows(line_templates.remove_boilerplate(documents(spark, texts)), "n_dropped")
    ) == {(0,)}


def test_min_document_frequency_is_two_for_long_lines_and_five_for_short(spark):
    long_line = generate_text("passage", 51)
    short_line = generate_text("short", 50)
    unique_line = generate_text("own", 80)
    texts = [f"{generate_text(n, 10)}\n{long_line}" for n in (0, 1, 1)]
    texts += [f"{generate_text(n, 10)}\n{short_line}" for n in range(3, 7)] + [
        f"{unique_line}\n{unique_line}"
    ] * 2
    expected = [texts[0], generate_text(1, 10), generate_text(1, 10), *texts[3:]]
    cleaned_df = line_templates.remove_boilerplate(documents(spark, texts))
    assert rows(cleaned_df, "doc_id", "text") == list(enumerate(expected))


def test_matches_low_frequency_long_lines_with_variable_fields(spark):
    dated = [f"{generate_text('terms', 60)} as of {year}" for year in (2023, 2024)]
    words = generate_text("notice", 60).split()
    reworded = [" ".join([*words[:n], "other", *words[n + 1 :]]) for n in (10, 20, 30)]
    unrelated = [f"It was {generate_text(f'opening{n}', 60)}" for n in range(3)]
    texts = [
        f"{generate_text(n, 10)}\n{line}"
        for n, line in enumerate(dated + reworded + unrelated)
    ]
    cleaned_df = line_templates.remove_boilerplate(documents(spark, texts))
    assert rows(cleaned_df.filter("n_dropped = 1"), "doc_id") == [(1,), (3,), (4,)]


def test_removes_half_overlapping_paragraphs_only_when_in_five_texts(spark):
    prefix = generate_text("opening", 32)
    overlapping = [
        f"{generate_text(n, 10)}\n{prefix} {generate_text(f'own{n}', 28)}"
        for n in range(5)
    ]
    quoting_text = overlapping[0].replace(generate_text(0, 10), "Quote:")
    for texts, modified_ids in (
        ([*overlapping[:3], quoting_text], [(3,)]),
        (overlapping, [(1,), (2,), (3,), (4,)]),
    ):
        cleaned_df = line_templates.remove_boilerplate(documents(spark, texts))
        assert rows(cleaned_df.filter("n_dropped > 0"), "doc_id") == modified_ids


def test_small_and_large_leaf_code_paths_produce_same_templates(spark, monkeypatch):
    docs_df = documents(
        spark,
        [
            "\n".join([*make_post_lines(n), f"{generate_text(n // 2, 60)} {n}"])
            for n in range(8)
        ],
    )
    small_leaf_templates = rows(line_templates.find_recurring_templates(docs_df))
    monkeypatch.setattr(line_templates, "SMALL_LEAF", 0)
    assert (
        rows(line_templates.find_recurring_templates(docs_df)) == small_leaf_templates
    )
    assert len(small_leaf_templates) == 7


def test_handles_edge_case_rows(spark):
    tree = TemplateTree(min_docs=2, keep_first=False)
    long_text = "\n".join(f"Menu\n{generate_text(n, 3)} end{n}" for n in range(20_000))
    input_rows = [
        (1, None),
        (2, ""),
        (3, "Menu\nx"),
        (3, "Menu\nx"),
        (3, "y\nMenu"),
        (None, "Menu\n "),
        (4, long_text),
    ]
    docs_df = with_clashing_columns(documents(spark, input_rows))
    cleaned_long_text = long_text.replace("Menu\n", "")
    expected = [
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "x", 2, 1),
        (3, "x", 2, 1),
        (3, "y", 2, 1),
        (4, cleaned_long_text, 40_000, 20_000),
    ]
    assert rows(line_templates.remove_boilerplate(docs_df, tree)) == [
        (None, " ", 2, 1),
        *expected,
    ]
    filtered_df = line_templates.clean_documents(docs_df, tree)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == [row[:2] for row in expected]


def test_empty_table(spark):
    assert line_templates.remove_boilerplate(documents(spark, [])).isEmpty()


def reference_templates(texts, min_docs):
    """Map each tokenised line to its template, omitting lines that have none.

    `min_docs` is 5 for boilerplate or 2 for long repeated passages.
    """

    def get_leaf_key(line):
        return len(line), *(
            "<*>" if re.search("[0-9]", token) else token for token in line[:2]
        )

    def get_min_matches(line):
        word_weights = (
            1 if k < 2 else 0.5 for k, t in enumerate(line) if not re.search("[0-9]", t)
        )
        return (
            max(sum(word_weights), len(line) / 3)
            if min_docs == 5
            else 9 * len(line) / 10
        )

    lines = (
        line for text in texts for line in {tuple(x.split()) for x in text.split("\n")}
    )
    doc_freq = Counter(
        line for line in lines if len(line) > (0 if min_docs == 5 else 50)
    )
    token_counts = Counter()
    for line, n in doc_freq.items():
        token_counts.update(
            {
                (get_leaf_key(line), *indexed_token): n
                for indexed_token in enumerate(line)
            }
        )
    templates = {}
    counts_by_leaf = defaultdict(Counter)
    for line in doc_freq:
        counts = [
            token_counts[get_leaf_key(line), *indexed_token]
            for indexed_token in enumerate(line)
        ]
        support = sorted(counts)[-math.ceil(get_min_matches(line))]
        if support >= min_docs:
            templates[line] = tuple(
                token if 2 * count > support else "<*>"
                for token, count in zip(line, counts, strict=True)
            )
            counts_by_leaf[get_leaf_key(line)][templates[line]] += doc_freq[line]
    for line, line_template in templates.items():
        template_counts = counts_by_leaf[get_leaf_key(line)]
        dominant = max(
            template_counts,
            key=lambda template: (template_counts[template], " ".join(template)),
        )
        n_matches = sum(
            a == b != "<*>" for a, b in zip(line_template, dominant, strict=True)
        )
        has_min_support = min_docs == 2 or template_counts[dominant] >= 5
        if (
            template_counts[line_template] < 5
            and has_min_support
            and n_matches >= get_min_matches(line)
        ):
            templates[line] = dominant
    return templates


def test_sample_corpus_matches_reference(spark, data_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(data_dir / "sf0.01", "documents")
    )
    dropped_lines = set()
    for min_docs in (2, 5):
        templates = reference_templates({text for _, text in docs}, min_docs)
        occurrences_by_template = defaultdict(list)
        for _, text in docs:
            for line in text.split("\n"):
                if template := templates.get(tuple(line.split())):
                    occurrences_by_template[template].append((text, line))
        for occurrences in occurrences_by_template.values():
            if len({text for text, _ in occurrences}) >= min_docs:
                dropped_lines.update(
                    (text, line)
                    for text, line in occurrences
                    if text != occurrences[0][0]
                )
    expected = [
        (i, "\n".join(x for x in text.split("\n") if (text, x) not in dropped_lines))
        for i, text in docs
    ]
    assert expected != docs
    cleaned_df = jobs.remove_corpus_boilerplate(spark, str(data_dir / "sf0.01"))
    assert rows(cleaned_df, "doc_id", "text") == sort_rows(expected)
