"""Main text extraction from web pages by finding the maximum-scoring token subsequence.

Based on Pasternack and Roth, "Extracting Article Text from the Web" (2009). If a token type is
content with probability ``p`` in labelled pages, a word of that type scores its log odds and a tag
scores ``log(p)``. Prose therefore scores above zero, isolated words and link lists score below
zero, and every tag incurs a penalty. One linear scan finds the highest-scoring contiguous region.

A token's type is its tag (or text, link or headline) within its zone (see :mod:`.html_layout`). A
word's odds are scaled down by the learned probability of its ancestor elements' names. Regions
never cross an article boundary or a block that those names mark as boilerplate. Because an ad may
interrupt a story, the output also includes the other regions found in the same story.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockledger.llm.batches import BLOCK_BYTES, rebatch_by_bytes, map_texts
from stockledger.llm.corpus import store
from stockledger.llm.html_layout import (
    BODY,
    RIVAL,
    STRAY,
    SUSPECT_NAMES,
    LOW_CONTENT_PROBABILITY,
    Layout,
    analyze_layout,
    get_element_names,
    sum_subtrees,
)
from stockledger.llm.html_tokens import ARTICLE, HEADINGS, Element, Page, tokenize

# Limits the size of the training sample, and therefore of the model.
TRAINING_PAGES = 5_000

NAME, TEXT, LINK, HEADLINE, TAG = "name", "#text", "#link", "#headline", "#tag"
# Prior content probabilities for token types and element names.
PRIORS = {
    ARTICLE: {TEXT: 0.97, HEADLINE: 0.97, LINK: 0.8, TAG: 0.99},
    BODY: {TEXT: 0.9, HEADLINE: 0.9, LINK: 0.3, TAG: 0.9},
    RIVAL: {TEXT: 0.85, HEADLINE: 0.85, LINK: 0.3, TAG: 0.9},
    STRAY: {TEXT: 0.1, HEADLINE: 0.7, LINK: 0.03, TAG: 0.5},
}
SUSPECT_PRIOR, OTHER_NAME_PRIOR = 0.01, 1.0
# Weight of a prior, as a pseudocount of observations.
PRIOR_WEIGHT = 2.0
# Probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-3

# Either (zone, token type) or (NAME, word).
Feature = tuple[str, str]

_COUNTS_SCHEMA = "place string, kind string, inside bigint, seen bigint"


class Region(NamedTuple):
    total: float
    tokens: range


def scan(scores: Iterable[float]) -> list[Region]:
    """Return the maximum subarray of each segment with a positive running sum (Kadane's algorithm).

    The highest-scoring region is the global maximum subarray. Ties within a segment go to the
    shortest subarray.
    """
    regions, start, total, best = [], 0, 0.0, 0.0
    for stop, score in enumerate(scores, 1):
        total += score
        if total > best:
            if best:
                regions.pop()
            best = total
            regions.append(Region(total, range(start, stop)))
        elif total <= 0:
            start, total, best = stop, 0.0, 0.0
    return regions


@dataclass(frozen=True)
class TokenWeights:
    """The in-content and total occurrence counts of each feature.

    Tokens are counted per occurrence and names once per page. Unseen features use the priors.
    """

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def chance(self, scope: str, kind: str) -> float:
        """Return the smoothed content probability of a token type or an element name."""
        if scope == NAME:
            prior = SUSPECT_PRIOR if kind in SUSPECT_NAMES else OTHER_NAME_PRIOR
        else:
            prior = PRIORS[scope].get(kind, PRIORS[scope][TAG])
        n_content, n_total = self.counts.get((scope, kind), (0, 0))
        prob = (n_content + PRIOR_WEIGHT * prior) / (n_total + PRIOR_WEIGHT)
        return min(max(prob, PROBABILITY_EPSILON), 1 - PROBABILITY_EPSILON)

    def main_texts(self, pages: Iterable[str]) -> list[str]:
        """Return each page's main text, with one line per block overlapping a selected region."""
        get_prob = cache(self.chance)
        return [_select_main_text(tokenize(page), get_prob) for page in pages]


def _select_main_text(page: Page, get_prob: Callable[[str, str], float]) -> str:
    sizes = _token_sizes(page)
    blocks = list(page.blocks())
    layout = analyze_layout(page, sizes, partial(get_prob, NAME))
    scores = []
    for token, feature, size in zip(
        page.tokens, _extract_features(page, layout), sizes, strict=True
    ):
        p = get_prob(*feature)
        odds = layout.chances[token.element] * p / (1 - p)
        scores.append(size * math.log(p if token.tag else odds))
    for i in _find_barriers(page, layout, blocks):
        scores[i] = -math.inf
    regions = scan(scores)
    if not regions:
        return ""

    def get_story(region: Region) -> int | None:
        return layout.stories[
            page.tokens[max(region.tokens, key=scores.__getitem__)].element
        ]

    best = max(regions, key=lambda region: region.total)
    story = get_story(best)
    selected_regions = (
        [best] if story is None else [r for r in regions if get_story(r) == story]
    )
    selected_indices = {i for region in selected_regions for i in region.tokens}
    return "\n".join(
        text for text, indices in blocks if not selected_indices.isdisjoint(indices)
    )


def _token_sizes(page: Page) -> list[int]:
    """Return each token's word count (1 for tags), estimated from length for unspaced scripts."""
    return [
        1 if tag else max(len(text.split()), len(text.strip()) // 12)
        for tag, text, _ in page.tokens
    ]


def _extract_features(page: Page, layout: Layout) -> list[Feature]:
    def classify_text(element: Element) -> str:
        if element.block == "h1":
            return HEADLINE
        is_prose = element.block == "p" or element.block in HEADINGS
        return LINK if element.linked and not is_prose else TEXT

    return [
        (layout.zones[i], tag or classify_text(page.elements[i]))
        for tag, _, i in page.tokens
    ]


def _find_barriers(
    page: Page, layout: Layout, blocks: list[tuple[str, list[int]]]
) -> Iterator[int]:
    """Yield the indices of text tokens in all-boilerplate blocks and of article boundary tags."""
    token_elements = [token.element for token in page.tokens]
    for _, indices in blocks:
        if all(
            layout.chances[token_elements[i]] < LOW_CONTENT_PROBABILITY for i in indices
        ):
            yield from indices
    articles = [
        layout.stories[i] if layout.zones[i] == ARTICLE else None
        for i in token_elements
    ]
    for i in range(1, len(token_elements)):
        if articles[i] != articles[i - 1]:
            yield i if page.tokens[i].tag else i - 1


def label_by_markup(pages: DataFrame, sample_size: int = TRAINING_PAGES) -> DataFrame:
    """Derive weak labels from markup: ``html``, with its article's full text as ``main_text``.

    Samples about ``sample_size`` pages by hash and drops those without exactly one article. An
    article may contain boilerplate, so these labels are flagged as ``is_rough``.
    """

    def extract_article_text(page: Page) -> str:
        in_article = [element.role == ARTICLE for element in page.elements]
        if sum(in_article) != 1:
            return ""
        for i, element in enumerate(page.elements):
            in_article[i] |= in_article[element.parent]
        blocks = (
            (text, page.tokens[indices[0]].element) for text, indices in page.blocks()
        )
        return "\n".join(text for text, element in blocks if in_article[element])

    def label_batch(batch: pa.Array) -> list:
        return [[extract_article_text(tokenize(page)) for page in batch.to_pylist()]]

    sample = _sample_pages(pages.select("html"), sample_size)
    labelled = map_texts(
        sample, label_batch, "main_text string", keep=["html"], column="html"
    )
    return store(
        labelled.where("main_text <> ''").selectExpr("*", "true AS is_rough"),
        "labelled",
    )


def learn_weights(
    labelled: DataFrame, sample_size: int = TRAINING_PAGES
) -> TokenWeights:
    """Train on about ``sample_size`` pages with ``html``, ``main_text`` and optional ``is_rough``.

    A block is content if it matches a line of ``main_text``. Pages with no such block, or with a
    null value, are skipped. Name weights are learned first because they determine the token zones.
    """
    is_rough = col("is_rough") if "is_rough" in labelled.columns else lit(False)
    sample = _sample_pages(
        labelled.select("html", "main_text", is_rough).dropna(), sample_size
    )
    name_counts = _count_features(sample, TokenWeights(), _name_examples)
    return TokenWeights(
        name_counts
        | _count_features(sample, TokenWeights(name_counts), _token_examples)
    )


def _sample_pages(pages: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` pages by hash, deduplicating so that copies carry no extra weight."""
    hash_fraction = pmod(xxhash64(*pages.columns), lit(2**40)) / 2**40
    return pages.where(hash_fraction < size / max(pages.count(), 1)).distinct()


class _Example(NamedTuple):
    """A labelled page, with the indices of the text tokens that make up its content."""

    page: Page
    layout: Layout
    content: set[int]
    is_rough: bool


def _count_features(
    sample: DataFrame,
    weights: TokenWeights,
    get_examples: Callable[[_Example], Iterable[tuple[Feature, bool]]],
) -> dict[Feature, tuple[int, int]]:
    """Aggregate feature counts over all pages, using the current weights for layout analysis."""
    schema = to_arrow_schema(StructType.fromDDL(_COUNTS_SCHEMA))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_name_prob = cache(partial(weights.chance, NAME))
        for batch in rebatch_by_bytes(batches, "html", BLOCK_BYTES):
            content_counts, total_counts = Counter(), Counter()
            for html, main_text, is_rough in zip(
                *batch.to_pydict().values(), strict=True
            ):
                page = tokenize(html)
                layout = analyze_layout(page, _token_sizes(page), get_name_prob)
                if content := _find_content_tokens(page, layout, main_text):
                    for feature, is_content in get_examples(
                        _Example(page, layout, content, is_rough)
                    ):
                        total_counts[feature] += 1
                        content_counts[feature] += is_content
            rows = [
                (*feature, content_counts[feature], n)
                for feature, n in total_counts.items()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    counts = (
        sample.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("place", "kind")
        .sum("inside", "seen")
    )
    return {
        (scope, kind): (n_content, n_total)
        for scope, kind, n_content, n_total in counts.collect()
    }


def _find_content_tokens(page: Page, layout: Layout, main_text: str) -> set[int]:
    """Return the indices of the text tokens in blocks that match a line of ``main_text``.

    If a line is duplicated, for example in a menu, the block more likely to be content is matched.
    """
    unmatched_lines = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    content = set()

    def get_sort_key(block: tuple[str, list[int]]) -> tuple[bool, float]:
        element = page.tokens[block[1][0]].element
        return layout.zones[element] == STRAY, -layout.chances[element]

    for text, indices in sorted(page.blocks(), key=get_sort_key):
        if unmatched_lines[text] > 0:
            unmatched_lines[text] -= 1
            content.update(indices)
    return content


def _name_examples(example: _Example) -> Iterable[tuple[Feature, bool]]:
    """Label each word in the names of non-empty elements by whether any of them contains content.

    Wrappers, free names and weak labels give no positive evidence for a word in ``SUSPECT_NAMES``,
    because they do not show what the word means on a standalone element.
    """
    page, layout, content, is_rough = example
    n_text = [0] * len(page.elements)
    n_content = [0] * len(page.elements)
    for i, (_, text, element) in enumerate(page.tokens):
        n_text[element] += bool(text.strip())
        n_content[element] += i in content
    n_text = sum_subtrees(page.elements, n_text)
    n_content = sum_subtrees(page.elements, n_content)
    has_content = {}
    for i, element in enumerate(page.elements):
        for words, is_free in get_element_names(element) if n_text[i] else ():
            is_ambiguous = n_content[i] and (
                is_rough or is_free or i in layout.wrappers
            )
            for word in set(words) - SUSPECT_NAMES if is_ambiguous else words:
                has_content[NAME, word] = (
                    has_content.get((NAME, word)) or n_content[i] > 0
                )
    return has_content.items()


def _token_examples(example: _Example) -> Iterator[tuple[Feature, bool]]:
    """Yield ``(feature, is_content)`` for each tag and non-blank text token outside boilerplate."""
    page, layout, content, _ = example
    content_span = range(min(content), max(content))
    features = _extract_features(page, layout)
    stories = {layout.stories[page.tokens[i].element] for i in content} - {None}
    for i, (tag, text, element) in enumerate(page.tokens):
        if layout.chances[element] < LOW_CONTENT_PROBABILITY:
            continue
        if tag:
            yield features[i], i in content_span or layout.stories[element] in stories
        elif text.strip():
            yield features[i], i in content


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` extracted from ``html``, and its ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages are never truncated. Ties between regions go to the earliest. A null, empty
    or all-boilerplate page yields an empty text. Duplicate rows are preserved, other columns are
    not read, and empty input yields an empty result.
    """
    extracted = map_texts(
        pages,
        lambda batch: [weights.main_texts(batch.to_pylist())],
        "text string",
        keep,
        "html",
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
