"""Tests that extraction returns the full article and no boilerplate, with or without semantic markup."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from tallyhouse.llm.queries import main_texts
from tests.llm.samples import make_df, generate_prose, stored, with_conflicting_columns

A, B, C, D = (
    " ".join(generate_prose(random.Random(seed), 45).split()) for seed in range(4)
)
BOILERPLATE_TEXT = "Some words that are not part of it, though they make a sentence."
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>Short.</p><p>{C}</p>"
TEXT = f"Title {A} {B} Short. {C}"
# Synthetic reader comments.
COMMENTS_HTML = (
    f'<div><a href="/u">reader</a> <span>today</span><p>{BOILERPLATE_TEXT}</p></div>'
    * 4
)

PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{BODY}</article></main>"
    f"<aside>{D}</aside><footer>{D}</footer>",
    "class names": f'<div id="siteHeader">{BOILERPLATE_TEXT}</div><div class="post">{BODY}</div>'
    f'<div class="user-comments"><p>{D * 9}</p></div>',
    "no hints": f"<div><div>{NAV_LINKS_HTML}</div><div><div>{BODY}</div><div><p>{BOILERPLATE_TEXT}</p>{NAV_LINKS_HTML}</div></div>"
    f"<div>{COMMENTS_HTML}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "table": f"<table><tr><td colspan=2>{BOILERPLATE_TEXT}<tr><td>{NAV_LINKS_HTML}<td>{BODY}<tr><td>{BOILERPLATE_TEXT}</table>",
    "long unmarked comments": f"<div>{BODY}</div><div>{f'<div><p>{D}</p><p>{D}</p></div>' * 6}</div>",
    "rows of a grid": f'<div class="row">{BOILERPLATE_TEXT}{NAV_LINKS_HTML}</div><div class="row"><div>{BODY}</div></div>'
    f'<div class="row">{BOILERPLATE_TEXT}{NAV_LINKS_HTML}</div>',
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><div>Title<br>{A}<br><br>{B}<br>Short.<br/>{C}</div><div>{BOILERPLATE_TEXT}</div>",
    "divisions": f"<div>{NAV_LINKS_HTML}</div><div>{BODY.replace('p>', 'div>')}</div><div>{BOILERPLATE_TEXT}</div>",
    "sections": f"{NAV_LINKS_HTML}<div><h1>Title</h1><section><p>{A}<p>{B}</section><section><p>Short.</section>"
    f"<section><p>{C}</section></div>",
    "split by an advert": f"<h1>Title</h1><div class=a><p>{A}<p>{B}</div><div>{BOILERPLATE_TEXT}</div>"
    f"<div class=a><p>Short.<p>{C}</div>",
    "furniture within": f'<article><header><h1>Title</h1></header><p>{A}<div class="ad">{D}</div><p>{B}{NAV_LINKS_HTML}<p>Short.'
    f'<form>{BOILERPLATE_TEXT}</form><p>{C}<p hidden>{D}<section id="comments"><article><p>{D}</article></section></article>',
    "title and lead outside": f"{NAV_LINKS_HTML}<div><h1>Title</h1><p>{A}</p><article><p>{B}<p>Short.<p>{C}</article></div>",
    "title far outside": f"<h1>Title</h1><div><article><div><p>{A}<p>{B}<p>Short.</div><p>{C}</article></div>"
    f"<div>{BOILERPLATE_TEXT}</div>",
    "two articles": f"<h1>Title</h1><article class=a><p>{A}<p>{B}</article><div>{BOILERPLATE_TEXT}</div>"
    f"<article class=a><p>Short.<p>{C}</article>",
    "wrapped in a form": f'<form><div class="page has-sidebar">{NAV_LINKS_HTML}<div>{BODY}</div></div></form>',
    "unclosed": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title<p><b>{A}<br><p><i>{B}</b></p></span><P>Short.<p>{C}",
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p>a{}</style><script>var t="</p><p>x";</script></head>'
    assert (
        main_text(f"{head}<body><!-- <p>hidden</p> -->{PAGE_LAYOUTS[layout]}") == TEXT
    )


def test_additional_blocks_must_meet_ancestor_density_threshold():
    first = f"<div><p>{A}<p>{B}</div>"
    sparse = "<div>" + "<p>A few words." * 30 + "</div>"
    assert main_text(f"{first}{sparse}<div><p>{C}<p>{D}</div>") == f"{A} {B} {C} {D}"


def test_includes_lead_and_dense_blocks_but_excludes_other_articles():
    page_with_lead = f"<div><p>The lead.</p><article>{BODY}</article></div>"
    assert main_text(page_with_lead) == f"The lead. {TEXT}"
    article_parts = f"<article><h1>Title</h1><p>{A}<p>{B}<p>{C}</article><article><p>{D}<p>{A}<p>{B}</article>"
    other_articles = f"<article><p>{BOILERPLATE_TEXT}</article><article><h1>Other</h1><p>{C}<p>{D}</article>"
    assert main_text(article_parts + other_articles) == f"Title {A} {B} {C} {D} {A} {B}"


def test_handles_entities_whitespace_and_inline_markup():
    page = '<p title="a>b">Fish &amp;amp; ch<b>ip</b>s&nbsp;&#233;&#x41; 1 < 2\n\t'
    page += "<a href=/x>see &lt;this&gt;</a>.</p><ul><li>a<li>b</ul>"
    assert main_text(page) == "Fish &amp; chips éA 1 < 2 see <this>. a b"


def test_composite_density_matches_formula():
    expected = (
        200
        / 5
        * math.log(200 / 40 * 5 / 2, math.log(200 / 160 * 40 + 0.1 * 200 + math.e))
    )
    assert composite_density(200, 5, 40, 2, 0.1) == pytest.approx(expected)
    assert (
        composite_density(30, 3, 30, 3, 0.1) == composite_density(0, 3, 0, 0, 0.1) == 0
    )


def test_deeply_nested_long_and_malformed_pages_take_linear_time():
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<b>" * 30_000 + "<p>x" + "</i></b>" * 30_000) == "x"
    assert main_text(f"<p>{A}" * 10_000) == " ".join([A] * 10_000)
    for malformed in ("<a ", '<a x="', "<!--", "<script>", "<![if "):
        assert main_text("<p>text" + malformed * 50_000) == "text"
    assert main_text("&#" + "9" * 5000 + ";") == "\ufffd"


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <a> </a> <b/> </b> <li> <td> <tr> <h1> <article> <nav> <br> < > & x "'.split()
        )
    )
)
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split()) and text.count("x") <= fragments.count("x")


def test_handles_edge_case_and_duplicate_rows(spark):
    schema = "page_id long, url string, html string"
    duplicate_row = (None, None, "<p>é😀</p>")
    pages_df = make_df(
        spark,
        [
            (1, "u", None),
            (2, None, ""),
            (3, "u", f"<nav>{NAV_LINKS_HTML}</nav><footer>{A}</footer>"),
            duplicate_row,
            duplicate_row,
        ],
        schema,
    )
    actual = (
        extract_main_text(with_conflicting_columns(pages_df, "text", "n_chars"))
        .select("page_id", "text", "n_chars")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (None, "é😀", 2),
        (None, "é😀", 2),
    ]
    assert extract_main_text(make_df(spark, [], schema)).collect() == []


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, medium_data):
    pages = {row["page_id"]: row["html"] for row in stored(medium_data, "pages")}
    articles = {
        page_id: re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page_id, page in pages.items()
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for page_id, article in articles.items()
    }
    assert {
        row.page_id: row.text for row in main_texts(spark, medium_data).collect()
    } == expected

    non_semantic_pages = {
        page_id: re.sub(
            r'<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", page
        )
        for page_id, page in pages.items()
    }
    assert sum(
        main_text(page) == expected[page_id]
        for page_id, page in non_semantic_pages.items()
    ) > 0.95 * len(pages)
