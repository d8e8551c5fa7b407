"""Page layout analysis: assigns each element a zone and a content probability based on its names.

Name probabilities are learned from labelled pages. The lists here only determine the priors.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from stockledger.llm.html_tokens import ARTICLE, MAIN, Element, Name, Page

# Tags, and words in a class, id or role, that usually indicate boilerplate. Those in LAYOUT_NAMES
# also appear on elements that wrap the whole page.
BOILERPLATE_NAMES = frozenset(
    "<aside> <audio> <button> <canvas> <dialog> <footer> <header> <menu> <nav> <noscript> <object> "
    "<select> <svg> <template> <video> comment comments complementary contentinfo disqus "
    "navigation recommended related replies sponsor sponsored".split()
)
LAYOUT_NAMES = frozenset(
    "<form> ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie "
    "cookies footer header masthead menu modal nav navbar newsletter notice pagination popup promo "
    "share sidebar social subscribe toolbar widget".split()
)
SUSPECT_NAMES = BOILERPLATE_NAMES | LAYOUT_NAMES
# A header inside an article contains the headline, so it is not boilerplate.
_HEADERS = frozenset(("<header>", "header"))
_SECTIONS = frozenset((ARTICLE, MAIN, "div", "section", "td"))
_PAGE_PARTS = _SECTIONS | {"aside", "footer", "header", "nav"}

# Elements with a content probability below this threshold are boilerplate.
LOW_CONTENT_PROBABILITY = 0.05
# Minimum fraction of a page's non-link words that a section needs to qualify as the body.
BODY_SHARE = 0.6

# Zones other than ARTICLE. The body is RIVAL if the page has articles but no primary article.
BODY, RIVAL, STRAY = "body", "rival", "stray"


class Layout(NamedTuple):
    """Each element's content probability (from its own and its ancestors' names), zone and story.

    A story is an article or the page body. ``wrappers`` have boilerplate-like names but enclose
    the content.
    """

    chances: list[float]
    zones: list[str]
    stories: list[int | None]
    wrappers: set[int]


def get_element_names(element: Element) -> Iterator[Name]:
    """Yield an element's names, including its tag if the tag suggests boilerplate."""
    tag = f"<{element.tag}>"
    for name in (
        (Name((tag,), False), *element.names) if tag in SUSPECT_NAMES else element.names
    ):
        if not (element.in_role and _HEADERS.intersection(name.words)):
            yield name


def analyze_layout(
    page: Page, sizes: list[int], get_name_prob: Callable[[str], float]
) -> Layout:
    """Compute a page's layout from token word counts and the probability of each word in a name.

    An element's content probability is the minimum over the words in its own and its ancestors'
    names. A free name contributes the maximum over its words instead.
    """
    elements = page.elements
    own_probs = [1.0] * len(elements)
    is_boilerplate = [False] * len(elements)
    for i, element in enumerate(elements):
        for words, is_free in get_element_names(element):
            probs = list(map(get_name_prob, words))
            prob = max(probs) if is_free else min(probs)
            own_probs[i] = min(own_probs[i], prob)
            is_unambiguous = max(
                probs
            ) < LOW_CONTENT_PROBABILITY or not BOILERPLATE_NAMES.isdisjoint(words)
            is_boilerplate[i] |= (
                prob < LOW_CONTENT_PROBABILITY
                and is_unambiguous
                and words != ("<form>",)
            )
    words = [0] * len(elements)
    for (_, text, i), size in zip(page.tokens, sizes, strict=True):
        # Skip links and the separators between them, which do not indicate where the content is.
        if not elements[i].linked and any(map(str.isalnum, text)):
            words[i] += size
    wrappers = _find_wrappers(elements, own_probs, is_boilerplate, words)
    probs = _min_over_ancestors(
        elements, [1.0 if i in wrappers else p for i, p in enumerate(own_probs)]
    )
    subtree_words = sum_subtrees(
        elements,
        [n * (p >= LOW_CONTENT_PROBABILITY) for n, p in zip(words, probs, strict=True)],
    )
    return Layout(probs, *_assign_zones(elements, subtree_words), wrappers)


def _find_wrappers(
    elements: list[Element],
    own_probs: list[float],
    is_boilerplate: list[bool],
    word_counts: list[int],
) -> set[int]:
    """Find forms and elements with names like "sidebar-layout" that enclose the content.

    A wrapper contains most of the page's words, with no article outside it. It must also contain
    an article, contain a body alongside other page parts, or be a form with no fields.
    """
    has_role = [bool(element.role) for element in elements]
    probs = _min_over_ancestors(elements, own_probs)
    if any(
        role and prob >= LOW_CONTENT_PROBABILITY
        for role, prob in zip(has_role, probs, strict=True)
    ):
        return set()
    is_eligible = _min_over_ancestors(elements, [not flag for flag in is_boilerplate])
    subtree_words, role_counts = (
        sum_subtrees(
            elements,
            [value * flag for value, flag in zip(values, is_eligible, strict=True)],
        )
        for values in (word_counts, has_role)
    )
    field_counts = sum_subtrees(elements, [element.is_field for element in elements])
    part_counts = sum_subtrees(
        elements,
        [is_boilerplate[i] and e.tag in _PAGE_PARTS for i, e in enumerate(elements)],
    )
    dominant = _find_dominant_elements(subtree_words)
    sections = (
        i
        for i in dominant
        if elements[i].tag in _SECTIONS and own_probs[i] >= LOW_CONTENT_PROBABILITY
    )
    body = max(sections, default=0)
    return {
        i
        for i in dominant
        if own_probs[i] < LOW_CONTENT_PROBABILITY
        and (
            role_counts[i]
            or (part_counts[i] and body > i)
            or (elements[i].tag == "form" and not field_counts[i])
        )
    }


def _assign_zones(
    elements: list[Element], subtree_words: list[int]
) -> tuple[list[str], list[int | None]]:
    """Assign each element a zone and story, given its subtree's non-boilerplate word count.

    The body is the page's main element, or else the smallest section with most of the words. There
    is no body if the page has a primary article: one with a headline, or the only article when the
    body has no headline.
    """
    non_empty = [(i, element) for i, element in enumerate(elements) if subtree_words[i]]
    articles = [i for i, element in non_empty if element.role == ARTICLE]
    sections = [
        i
        for i in _find_dominant_elements(subtree_words)
        if elements[i].tag in _SECTIONS
    ]
    body = next(
        (i for i, element in non_empty if element.role == MAIN),
        max(sections, default=0),
    )
    headlines = sum_subtrees(
        elements, [e.tag == "h1" and subtree_words[i] for i, e in enumerate(elements)]
    )
    if any(headlines[i] for i in articles) or (
        len(articles) == 1 and not headlines[body]
    ):
        body = None
    zone_by_root = {
        body: RIVAL if articles else BODY,
        **dict.fromkeys(articles, ARTICLE),
    }
    zones = [STRAY] * len(elements)
    stories = [None] * len(elements)
    for i, element in enumerate(elements):
        if i in zone_by_root and zones[element.parent] != ARTICLE:
            zones[i], stories[i] = zone_by_root[i], i
        else:
            zones[i], stories[i] = zones[element.parent], stories[element.parent]
    return zones, stories


def _find_dominant_elements(subtree_words: list[int]) -> list[int]:
    """Return the indices of elements with at least ``BODY_SHARE`` of the words, outermost first."""
    return [
        i for i, n in enumerate(subtree_words) if n >= BODY_SHARE * subtree_words[0] > 0
    ]


def _min_over_ancestors(elements: list[Element], values: list) -> list:
    """Return the minimum value over each element and its ancestors."""
    minimums = list(values)
    for i, element in enumerate(elements):
        minimums[i] = min(minimums[i], minimums[element.parent])
    return minimums


def sum_subtrees(elements: list[Element], values: list) -> list[int]:
    """Return the sum of the values of each element and its descendants."""
    sums = list(values)
    for i in range(len(elements) - 1, 0, -1):
        sums[elements[i].parent] += sums[i]
    return sums
