"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import jobs
from earshot.llm.corpus import read_corpus
from earshot.llm.main_text import LineBlockConfig, extract_main_text
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

extract = LineBlockConfig().extract
FIRST = generate_text(40, 1)
SECOND = generate_text(50, 2)
LINK_LIST_HTML = "<ul>" + f"<li><a href='/'>{generate_text(9, 3)}</a>" * 8 + "</ul>"


def test_content_regions_span_from_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 0, 8, 60, 50, 0, 0, 2, 0, 0, 0, 30, 30, 30, 0, 0, 0, 100]
    assert list(LineBlockConfig().hills(lengths)) == [range(4, 12), range(21, 22)]
    assert list(LineBlockConfig().hills([7, 0, 0, 0, 3, 0, 0, 0, 7])) == [
        range(0, 1),
        range(8, 9),
    ]


def test_text_density_finds_article_without_semantic_markup():
    page = f"""<body><div><div>Site name</div>{LINK_LIST_HTML}</div>
        <div><div><h1>Title</h1><p>Short.<p>{FIRST}<p>See <a href=x>this</a>.
        <p>{SECOND}<p>End.</div></div>
        <div><div>Most read{LINK_LIST_HTML}</div></div><div><div>All rights reserved</div></div>"""
    assert extract(page) == "\n\n".join(
        ["Title", "Short.", FIRST, "See this.", SECOND, "End."]
    )


def test_long_copyright_notice_does_not_start_content_region():
    page = f"<div><p>Copyright law: {FIRST}</div><div>&copy; 2020 {SECOND}</div>"
    assert extract(page) == f"Copyright law: {FIRST}"
    assert extract(f"<article><p>&copy; {FIRST}</article>") == f"© {FIRST}"


def test_removes_boilerplate_regardless_of_length():
    page = f"""<head><title>{FIRST}</title><script>a = "</p><p>{FIRST}"</script></head>
        <body class="sidebar"><header>{FIRST}</header><div id="cookie-notice">{FIRST}</div>
        <div class="page has-sidebar"><article><header><h1>Title</h1></header><p>One.</p>
        <div class="ad"><div>{FIRST}</div>{FIRST}</div><p class="promo">{FIRST}<p>Two.<!-- <p>x -->
        <form>{FIRST}</form><span hidden><span>a</span>b</span><style>p {{}}</style>
        <section id="comments"><article>{SECOND}</article></section></article>
        <aside>{SECOND}</aside></div><footer>{SECOND}"""
    assert extract(page) == "Title\n\nOne.\n\nTwo."


@pytest.mark.parametrize(
    "layout",
    [
        "<form id='page'><form><p>Search the site</form><div>{}</div></form>",
        "<div class='content-sidebar-wrap'><article>{}</article><div class='sidebar'>More</div>",
        "<div class='widget blog'><div class='widget-content'>{}</div></div>",
        "<article class='post tag-social category-ads'>{}</article>",
    ],
)
def test_extracts_article_from_boilerplate_like_container(layout):
    article = layout.format(f"<h1>Title</h1><p>{FIRST}<p>{SECOND}")
    page = f"<nav>{LINK_LIST_HTML}</nav>{article}<footer>{FIRST}</footer>"
    assert extract(page) == "\n\n".join(["Title", FIRST, SECOND])


@pytest.mark.parametrize(
    "furniture",
    [
        "<div class='sidebar'><h1>About us</h1><p>A small site.</div>",
        f"<div class='sidebar'><p>{SECOND}<p>{SECOND}</div>",
        f"<div class='comments widget'><h1>Replies</h1><p>{SECOND}<p>{SECOND}</div>",
    ],
)
def test_headline_or_length_alone_does_not_prevent_boilerplate_removal(furniture):
    assert extract(f"<div><p>{FIRST}</div>{furniture}") == FIRST


@pytest.mark.parametrize(
    "page, text",
    [
        ("<P>a &amp;lt; &#x1F3A7;&nbsp;\n b &am</P>", "a &lt; 🎧 b &am"),
        ("<p>&lt;script&gt; 1 < 2", "<script> 1 < 2"),
        ("<p title='a > b'>un<b>broken<p>next</b> one", "unbroken\n\nnext one"),
        ("<p>a<br>b<br> <br/>c", "a b\n\nc"),
        ("<p>a</p><script>never closed", "a"),
        ("<p>a</p><p class='cut off", "a"),
        ("<form><main><p>a</main></form>", "a"),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        (LINK_LIST_HTML, ""),
    ],
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert extract(page) == text


@given(st.lists(st.text('ab<>&;" \né', max_size=30), max_size=8))
def test_round_trip_preserves_paragraphs(paragraphs):
    body = "".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs)
    expected = "\n\n".join(
        " ".join(paragraph.split()) for paragraph in paragraphs if paragraph.split()
    )
    assert (
        extract(
            f"<nav>{LINK_LIST_HTML}</nav><article>{body}</article><footer>x</footer>"
        )
        == expected
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<!--", "</b>", "<p a='", "&", "<", "<p>x"]
)
def test_pathological_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages_duplicates_and_empty_input(spark):
    pages_df = table(
        spark,
        "pages",
        [{"page_id": n, "html": t} for n, t in enumerate(EDGE_CASE_TEXTS)],
    )
    expected = [
        (n, None, " ".join((text or "").split()))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    result_df = extract_main_text(
        with_conflicting_columns(pages_df.unionByName(pages_df))
    )
    assert collect_sorted_tuples(result_df) == [
        row for row in expected for _ in range(2)
    ]
    assert collect_sorted_tuples(extract_main_text(pages_df.limit(0))) == []


def test_text_density_finds_sample_articles_without_semantic_markup(spark, small):
    def strip_semantic_markup(page: str) -> str:
        page = re.sub("<(/?)(?:article|nav|footer)>", r"<\1div><\1div>", page)
        return re.sub('(?s)<div class="ad">.*?</div>', "", page)

    pages = [
        page
        for (page,) in collect_sorted_tuples(read_corpus(spark, small, "pages"), "html")
    ]
    assert [extract(strip_semantic_markup(page)) for page in pages] == list(
        map(extract, pages)
    )


def test_page_texts_job_extracts_sample_articles(spark, small):
    def extract_article(page: str) -> str:
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted_tuples(read_corpus(spark, small, "pages"))
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    ]
    assert collect_sorted_tuples(jobs.page_texts(spark, small)) == expected
