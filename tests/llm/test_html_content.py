"""Tests for main-text extraction on synthetic and sample HTML pages."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockledger.frames import create_small_dataframe
from stockledger.llm import html_content, jobs
from stockledger.llm.corpus import SCHEMAS
from stockledger.llm.html_content import TokenWeights
from tests.llm.corpora import generate_text, read_sample_table, with_clashing_columns
from tests.support import sort_rows, rows

STORY = generate_text(1, 40)
SEQUEL = generate_text(2, 30)
NOISE = generate_text(3, 60)


def make_pages_df(spark, input_rows):
    return with_clashing_columns(
        create_small_dataframe(spark, input_rows, SCHEMAS["pages"])
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_scan_finds_maximum_sum_region(scores):
    totals = [
        sum(scores[a:b])
        for a in range(len(scores) + 1)
        for b in range(a, len(scores) + 1)
    ]
    regions = html_content.scan(scores)
    assert all(total == sum(scores[k] for k in tokens) > 0 for total, tokens in regions)
    assert max((region.total for region in regions), default=0) == max(totals)


def test_selects_first_article_when_scores_tie():
    page = "<article><p>one two</p></article><article><p>six ten</p></article>"
    assert TokenWeights().main_texts([page]) == ["one two"]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav><ul><li><a href='/'>{}</a><li>more</ul></nav>",
        "<DIV CLASS='top ad-slot'><div><p>{}</div></DIV>",
        "<section id=comments><article><p>{}</p></article></section>",
        "<form><label>{}</label><input></form>",
        "<p class='cookie-notice'>{}",
        "<aside>{}</aside><footer>c</footer>",
        "<script>var a = '</p>{}';</script><style>p {{}}</style>",
        "<!-- <p>{}</p> --><div hidden>x</div><span style='display: none'>y</span>",
    ],
)
def test_removes_boilerplate_before_inside_and_after_main_text(furniture):
    boilerplate = furniture.format(NOISE)
    body = f"{boilerplate}<p>{STORY}</p>{boilerplate}<p>{SEQUEL}</p>{boilerplate}"
    page = f"<head><title>t</title><body class=sidebar>{body}"
    assert TokenWeights().main_texts([page]) == [f"{STORY}\n{SEQUEL}"]


def test_extracts_text_with_leading_and_trailing_links_from_plain_divs():
    menu = "<div>" + "<a href=/>Some other page</a> | " * 9 + "</div>"
    comments = "".join(f"<div><p>{generate_text(n, 12)}</p></div>" for n in range(3))
    article = f"<div><p><a href=/>Paris</a>: {STORY}</p><p>{SEQUEL} <a href=/>more</a></p></div>"
    page = f"<div>{menu}<div>We use cookies.</div>{article}<div>{comments}</div></div>"
    assert TokenWeights().main_texts([page]) == [f"Paris: {STORY}\n{SEQUEL} more"]


def test_handles_html_entities_whitespace_and_inline_markup():
    heading = "<h1 title='a>b'> Fish &amp;amp;\n chips&#33;</h1>"
    page = f"{heading}<p>un<b>even</b> 1 < 2 &lt;p&gt;<br>{STORY}<p>End"
    assert TokenWeights().main_texts([page]) == [
        f"Fish &amp; chips!\nuneven 1 < 2 <p>\n{STORY}\nEnd"
    ]


def test_extracts_article_nested_in_boilerplate_wrapper():
    article = f"<article><header><h1>Big news</h1></header><p>{STORY}</article>"
    page = f"<form><div class='sidebar-layout'>{NOISE}{article}</div></form>"
    assert TokenWeights().main_texts([page]) == [f"Big news\n{STORY}"]


@pytest.mark.parametrize(
    "layout",
    [
        "<article><p>{0}</p>{2}<section id=related-work><p>{1}</p></section></article>",
        "<article><p>{0}</p>{2}<h2 id=social-impact>{1}</h2></article>",
        "<article class='post comments-open'><p>{0}</p>{2}<p>{1}</p></article>",
        "<body><form><nav>Home</nav><div><p>{0}</p>{2}<p>{1}</p></div></form></body>",
        "<main><p>{0}<p>{1}</p><section id=comments>{3}</section></main>",
        "<article><p>{0}<p>{1}</article><article class=comment>{3}</article>",
    ],
)
def test_removes_boilerplate_but_keeps_content_with_similar_markup(layout):
    page = layout.format(
        STORY, SEQUEL, f"<div class=ad>{NOISE}</div>", generate_text(4, 2_000)
    )
    assert TokenWeights().main_texts([page]) == [f"{STORY}\n{SEQUEL}"]


def test_learned_weights_recover_content_marked_as_boilerplate(spark):
    def make_page(n):
        notes = f"<div class=notice>{generate_text(n + 100, 20)}</div><aside>{generate_text(n + 200, 20)}</aside>"
        return f"<article><p>{generate_text(n, 20)}</p><div class=ad>{NOISE}</div>{notes}</article>"

    def make_main_text(n):
        return "\n".join(generate_text(n + k, 20) for k in (0, 100, 200))

    labelled_rows = [(make_page(n), make_main_text(n)) for n in range(30)]
    weights = html_content.learn_weights(
        create_small_dataframe(spark, labelled_rows, "html string, main_text string")
    )
    assert weights.main_texts([make_page(99)]) == [make_main_text(99)]


@pytest.mark.parametrize(
    "part", ["<", "<a ", "<a b='", "<div>", "</div>", "<!--", "<script>", "&#"]
)
def test_parses_malformed_markup_in_linear_time(part):
    start_time = time.process_time()
    TokenWeights().main_texts([part * 100_000])
    assert time.process_time() - start_time < 20


def test_learns_unknown_layout_from_labelled_pages(spark):
    def make_page(n):
        teaser = f"<div class=x1><p>{generate_text(n, 50)}</p></div>"
        return f"{teaser}<div class=y{n}><p>{generate_text(-n, 30)}</p><p>Bye</p></div>"

    labelled_rows = [
        (make_page(n), f"{generate_text(-n, 30)}\nBye") for n in range(1, 60)
    ] + [
        (None, "x"),
        ("<p>x", None),
        ("<p>x", "y"),
    ]
    weights = html_content.learn_weights(
        create_small_dataframe(spark, labelled_rows, "html string, main_text string")
    )
    assert (
        weights.main_texts([make_page(99)])
        == [f"{generate_text(-99, 30)}\nBye"]
        != TokenWeights().main_texts([make_page(99)])
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(n, 10) for n in range(20_000))
    long_page = "<main><p>" + long_text.replace("\n", "<p>")
    input_rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>menu</nav>"),
        (4, "u", "🙂 plain"),
        (4, "u", "🙂 plain"),
        (None, "u", long_page),
        (5, "u", f"&#{'9' * 5000};"),
    ]
    pages_df = make_pages_df(spark, input_rows)
    weights = html_content.learn_weights(html_content.label_by_markup(pages_df))
    assert rows(html_content.extract_main_text(pages_df, weights)) == [
        (None, "u", long_text, len(long_text)),
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        (4, "u", "🙂 plain", 7),
        (4, "u", "🙂 plain", 7),
        (5, "u", "\ufffd", 1),
    ]


def test_empty_table(spark):
    weights = html_content.learn_weights(
        html_content.label_by_markup(make_pages_df(spark, []))
    )
    assert html_content.extract_main_text(make_pages_df(spark, []), weights).isEmpty()


def extract_article_text(page):
    parts = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
    )
    return "\n".join(filter(None, lines))


def test_extracts_articles_from_sample_pages(spark, data_dir):
    sample_pages = read_sample_table(data_dir / "sf0.1", "pages")
    expected = sort_rows(
        (page["page_id"], extract_article_text(page["html"])) for page in sample_pages
    )
    assert (
        rows(jobs.extract_page_texts(spark, str(data_dir / "sf0.1")), "page_id", "text")
        == expected
    )


def test_generalises_to_unseen_pages_without_article_tags(spark, data_dir):
    training_df = spark.read.parquet(str(data_dir / "sf0.01" / "pages.parquet"))
    weights = html_content.learn_weights(html_content.label_by_markup(training_df))
    unseen_pages = [
        page["html"] for page in read_sample_table(data_dir / "sf0.1", "pages")
    ]
    actual = weights.main_texts(
        page.replace("article>", "div>") for page in unseen_pages
    )
    assert sum(
        text == extract_article_text(page)
        for text, page in zip(actual, unseen_pages, strict=True)
    ) >= 0.99 * len(unseen_pages)


@pytest.fixture(scope="module", params=["priors", "learned"])
def weights(request, spark, data_dir):
    if request.param == "priors":
        return TokenWeights()
    training_df = spark.read.parquet(str(data_dir / "sf0.1" / "pages.parquet"))
    return html_content.learn_weights(html_content.label_by_markup(training_df))


COMMENTS_HTML = "".join(
    f"<div class=comment><p>{generate_text(n, 60)}</p></div>" for n in range(10, 15)
)
BOILERPLATE_HTML = [
    f"<div id=comments>{COMMENTS_HTML}</div>",
    f"<div class=sidebar><article><p>{NOISE}</p></article></div>",
    f"<div class=ad><article><h1>Buy</h1><p>{NOISE}</p></article></div>",
    f"<div class=cookie-bar><div><p>{NOISE}</p><button>Agree</button></div></div>",
    f"<form><h1>Log in</h1><p>{NOISE}</p><div><input type=password></div></form>",
    f"<header><h1>The site</h1><p>{NOISE}</p></header>",
    "<p><a class=share-link>Share this</a></p>",
]


@pytest.mark.parametrize(
    "furniture", BOILERPLATE_HTML, ids=range(len(BOILERPLATE_HTML))
)
def test_removes_boilerplate_regardless_of_article_length(weights, furniture):
    articles = [generate_text(1, n_words) for n_words in (1, 24, 25, 400)]
    for layout in ("<article><p>{0}</p></article>{1}", "{1}<div><p>{0}</p></div>"):
        assert (
            weights.main_texts(
                layout.format(article, furniture) for article in articles
            )
            == articles
        )
    assert weights.main_texts([furniture, "".join(BOILERPLATE_HTML)]) == ["", ""]


def test_removes_unmarked_comments_next_to_short_article(weights):
    page = f"<article><p>Closed today.</p></article><div>{COMMENTS_HTML.replace('comment', 'c')}</div>"
    assert weights.main_texts([page]) == ["Closed today."]


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"]
)
def test_preserves_links_and_inline_text_with_boilerplate_like_classes(weights, frame):
    html_by_text = {
        "It rose to 42 dollars.": "<p>It rose to <span class=share-price>42 dollars</span>.</p>",
        "x = 1 # the start": "<pre>x = 1 <span class=hljs-comment># the start</span></pre>",
        "one\ntwo": "<ul><li>one<li>two</ul>",
        "See the report": "<p><a href=/>See the report</a></p>",
    }
    assert weights.main_texts([frame.format("".join(html_by_text.values()))]) == [
        "\n".join(html_by_text)
    ]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Write pages in four layouts and return their directory and expected texts.

    No built-in rule matches the class names, and only two layouts use an <article> tag.
    """
    layouts = [
        "<div class=kopf>{menu}</div><article>{story}</article><div class=leser>{noise}</div>",
        "<main><div class=reklame>{noise}</div><article>{story}</article></main>{menu}",
        "<div class=kopf>{menu}</div><div>{story}</div><div class=leser>{noise}</div>",
        "<table><tr><td>{menu}<td>{story}<div class=reklame>{noise}</div>{menu}</table>",
    ]
    menu = "<ul>" + "<li><a href=/>Another page</a>" * 5 + "</ul>"
    page_rows, expected = [], []
    for n in range(240):
        lines = [
            generate_text(n, 5),
            generate_text(n + 1000, 30),
            generate_text(n + 2000, 1 + n % 20),
        ]
        article = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*lines)
        page = layouts[n % 4].format(
            menu=menu, story=article, noise=f"<p>{generate_text(n + 3000, 90)}</p>"
        )
        page_rows.append((n, "u", page))
        expected.append((n, "\n".join(lines)))
    folder = tmp_path_factory.mktemp("site")
    create_small_dataframe(spark, page_rows, SCHEMAS["pages"]).write.parquet(
        f"{folder}/pages.parquet"
    )
    return str(folder), expected


def everything(scores):
    return [html_content.Region(1, range(len(scores)))]


@pytest.mark.parametrize(
    ("step", "stand_in", "n_right"),
    [
        (None, None, 240),
        ("learn_weights", lambda _: TokenWeights(), 120),
        ("scan", everything, 0),
    ],
)
def test_job_accuracy_depends_on_training_and_scan(
    spark, site, monkeypatch, step, stand_in, n_right
):
    if step:
        monkeypatch.setattr(html_content, step, stand_in)
    folder, expected = site
    actual = rows(jobs.extract_page_texts(spark, folder), "page_id", "text")
    assert len(set(actual) & set(expected)) == n_right
