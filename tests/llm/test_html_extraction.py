"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import random
import re

import pytest

from filmloom.llm.html_extraction import extract_main_text, extract_page_text
from filmloom.llm.tables import load_corpus_table
from filmloom.sources.tables import literal_table
from tests.llm.made_up import prose, add_conflicting_columns
from tests.support import assert_same_rows, index_by_key, records

RNG = random.Random(1)
BLOCKS = ["A title", prose(RNG, 70), "Short.", prose(RNG, 40), prose(RNG, 90), "End."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = "<ul>" + '<li><a href="/">Some other page</a></li>' * 6 + "</ul>"
BOILERPLATE_HTML = f"<p>{prose(RNG, 120)}</p>"


def pages(spark, rows):
    return add_conflicting_columns(
        literal_table(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}</aside><footer>Bye",
        f'<div class="has-sidebar"><div id="story">{ARTICLE_HTML}</div><div id="readerComments">{BOILERPLATE_HTML}</div></div>',
        f'<form><div class="cookie-notice">{BOILERPLATE_HTML}</div><main>{ARTICLE_HTML}<form>Name <input></form></main></form>',
        f'<article>{ARTICLE_HTML}<div class="ad">Buy</div>{LINKS_HTML}<p hidden>No</article><div>{BOILERPLATE_HTML}</div>',
        f"<title>T</title><style>p {{}}</style><script>a = '</p>x'</script><!-- <p>no --><![odd]>{ARTICLE_HTML}",
    ],
)
def test_removes_boilerplate_identified_by_markup(page):
    assert extract_page_text(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize("tag", ["div", "td"])
def test_density_heuristics_find_article_without_semantic_markup(tag):
    regions = [
        "<b>Site</b> <i>name</i>",
        LINKS_HTML,
        "<span>Buy now</span>",
        ARTICLE_HTML,
        LINKS_HTML,
        "<small>All rights kept</small>",
    ]
    assert extract_page_text(
        "".join(f"<{tag}>{region}</{tag}>" for region in regions)
    ) == "\n".join(BLOCKS)


def test_detects_unlabelled_comments_and_notices_by_layout():
    comments = (
        '<div class="x2">'
        + f'<div class="x3"><b>Sam</b>{BOILERPLATE_HTML}</div>' * 4
        + "</div>"
    )
    title, body = ARTICLE_HTML.split("</h1>")
    for article in (ARTICLE_HTML, f'{title}</h1><div class="x4">{body}</div>'):
        assert extract_page_text(
            f'<body>{BOILERPLATE_HTML}{LINKS_HTML}<div class="x1">{article}</div>{comments}'
        ) == "\n".join(BLOCKS)


def test_extracts_full_article_spanning_multiple_regions():
    sections = "".join(f"<div><p>{block}</p></div>" for block in BLOCKS[1:5])
    assert extract_page_text(
        f"<div>{LINKS_HTML}</div>{sections}<div>{LINKS_HTML}</div>"
    ) == "\n".join(BLOCKS[1:5])


def test_handles_entities_whitespace_inline_markup_and_unclosed_tags():
    page = '<article><p> a&amp;b\n\t&#233;&nbsp;<b>bo</b>ld <a href="x">link</a><br>c</i><p class="ad">no<p>d<li>e<li>f'
    assert extract_page_text(page) == "a&b é bold link\nc\nd\ne\nf"


def test_handles_edge_case_rows(spark):
    long_text = prose(RNG, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        ("just text", "just text"),
        ("just text", "just text"),
        ("<div><b>" * 20_000 + long_text + "</i>" * 20_000, long_text),
    ]
    expected = [{"page_id": None, "url": None, "text": text} for _, text in cases]
    assert_same_rows(
        extract_main_text(pages(spark, [(None, None, page) for page, _ in cases])),
        expected,
    )
    assert records(extract_main_text(pages(spark, []))) == []


def test_extracts_exact_article_text_from_corpus_pages(spark, data_dir):
    corpus_pages = load_corpus_table(spark, data_dir, "pages")
    actual = index_by_key(extract_main_text(corpus_pages), "page_id")
    for page in records(corpus_pages):
        [article] = re.findall("(?s)<article>(.*)</article>", page["html"])
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        ]
        assert actual[page["page_id"]]["text"] == "\n".join(filter(None, blocks))
