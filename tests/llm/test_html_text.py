"""Tests for main-text extraction across HTML page layouts. All pages are synthetic."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mergecast.llm.html_text import composite_density, extract_main_text, html_to_text
from mergecast.sources.storage import create_local_dataframe
from tests.llm.corpora import LONG_TEXT, collect_sorted, with_conflicting_columns

LINES = [
    f"Paragraph {number} "
    + "goes on about the subject at some length " * 6
    + "and ends."
    for number in range(4)
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
LINKS = "".join(
    f'<li><a href="/{number}">Section number {number}</a>' for number in range(12)
)
ARTICLE_TEXT = "\n".join(["The title", *LINES])
COMMENTS_HTML = "<p>" + "A reader has a lot to say. " * 200 + "</p>"
HTML_FUZZ_TOKENS = "< > </ <p> <div> </div> <a> <li> <td> <![ <!-- --> &# ; <script> <article> <h1> <nav> x".split()

PAGES = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style><script>var end = "</p>";</script></head>
        <body><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><!-- note -->
        <main><article><header><h1>The title</h1></header>{BODY}<footer>Filed under</footer></article>
        <aside>{BODY}</aside></main><footer>Imprint</footer></body></html>""",
    "unnamed boxes": f"""<div><ul>{LINKS}</ul></div><div>We use cookies on this site.</div>
        <div><div><h1>The title</h1>{BODY}</div><div><h3>More</h3><ul>{LINKS}</ul></div></div><div>Imprint</div>""",
    "title outside the box": f"<ul>{LINKS}</ul><div><h1>The title</h1><div>{BODY}</div></div><p>Imprint",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>The title</h1>{BODY}<tr><td>Imprint</table>",
    "two parts": f"""<ul>{LINKS}</ul><div><h1>The title</h1><p>{LINES[0]}<p>{LINES[1]}</div><div><ul>{LINKS}</ul></div>
        <div><p>{LINES[2]}<p>{LINES[3]}</div>""",
    "a box per paragraph": f"<ul>{LINKS}</ul><div><h1>The title</h1>{BODY.replace('p>', 'div>')}</div>",
    "line breaks": f"<ul>{LINKS}</ul><div>The title<br><br>{'<br>'.join(LINES)}</div>",
    "sections": f"<article><h1>The title</h1><section>{BODY}</section></article><div>{LINES[0]}</div>",
    "long comments": f'<div class="post"><h1>The title</h1>{BODY}</div><div id="userComments">{COMMENTS_HTML}</div>',
    "long unnamed comments": f"<article><h1>The title</h1>{BODY}</article><div>{COMMENTS_HTML}</div>",
    "meaningless names": f"""<div class="k1"><h1><a href="/">Site</a></h1>Our motto<ul>{LINKS}</ul></div>
        <div class="k2"><div class="k3"><h1>The title</h1>{BODY}</div><div class="k4">{BODY}</div></div>
        <div class="k5">{f'<div class="k6"><a href="/u">Someone</a>{COMMENTS_HTML}</div>' * 3}</div>""",
    "a lesser heading": f"<div><h1>Site</h1><ul>{LINKS}</ul></div><div><h2>The title</h2><div>{BODY}</div></div>",
    "clutter inside": f"""<article><h1>The title</h1><div class="ad-slot">Buy now</div><p hidden>Secret</p>{BODY}
        <ul>{LINKS}</ul><form><p>Join our list<input></form><p style="display: none">Secret</article>""",
    "wrapped in a form": f"""<form><div class="has-sidebar"><div><h1>The title</h1>{BODY}</div>
        <div class="sidebar">{LINES[0]}</div></div></form>""",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    assert html_to_text(PAGES[name]) == ARTICLE_TEXT


def test_keeps_lead_and_short_final_section_but_drops_unrelated_blocks():
    page = f"""<ul>{LINKS}</ul><div><h1>The title</h1><div>By <a href="/u">Someone</a></div><p>The lead.
        <div class="k1">{BODY * 3}</div><div class="k2">{LINES[0]}</div><div class="k1"><p>{LINES[3]}</div></div>"""
    assert html_to_text(page).split("\n") == [
        "The title",
        "The lead.",
        *LINES * 3,
        LINES[3],
    ]


@pytest.mark.parametrize(
    "menu",
    [f"<ul>{LINKS}</ul>", f"<nav><ul>{LINKS}</ul></nav>"],
    ids=["bare", "marked"],
)
@pytest.mark.parametrize("n_first, n_second", [(1, 1), (4, 1), (1, 4)])
def test_merges_content_split_across_sibling_articles(menu, n_first, n_second):
    page = f"{menu}<article><h1>The title</h1>{BODY * n_first}</article><article>{BODY * n_second}</article>"
    assert html_to_text(page).split("\n") == [
        "The title",
        *LINES * (n_first + n_second),
    ]


def test_drops_notices_and_comments_inside_article():
    page = f"""<ul>{LINKS}</ul><article><h1>The title</h1><div class="k1">{BODY}</div><p>Print</p>
        <div class="k2">We use cookies on this site.</div>
        <div class="k3"><div><a href="/u">Someone</a><p>I liked this story a lot.</div></div></article>"""
    assert html_to_text(page) == ARTICLE_TEXT


def test_threshold_filters_unnamed_blocks_inside_article():
    page = f"""<article><h1>The title</h1><div>{BODY}</div><div>We use cookies on this site.</div>
        <div><p>{LINES[0]}</div></article><article><a href="/next">The next story</a></article>"""
    assert html_to_text(page) == f"{ARTICLE_TEXT}\n{LINES[0]}"


def test_keeps_article_text_outside_densest_block():
    page = f"""<article><header><h1>The title</h1></header>A <b>short</b> <i>lead</i>.<div class="k1">{LINES[0]}</div>
        <section>{BODY * 3}</section><ul><li>One<li>Two</ul><section><h2>Last</h2><p>The end.</section></article>"""
    leading_lines = ["The title", "A short lead.", LINES[0]]
    trailing_lines = ["One", "Two", "Last", "The end."]
    assert html_to_text(page).split("\n") == [
        *leading_lines,
        *LINES * 3,
        *trailing_lines,
    ]


@pytest.mark.parametrize(
    "menu",
    [f"<ul>{LINKS}</ul>", f"<nav><ul>{LINKS}</ul></nav>"],
    ids=["bare", "marked"],
)
@pytest.mark.parametrize(
    "box", ["<div>{}</div>", "<div><div>{}</div></div>"], ids=["plain", "wrapped"]
)
def test_keeps_uneven_blocks_with_intervening_and_trailing_text(menu, box):
    first = box.format(f"<h1>The title</h1>{BODY * 2}")
    second = box.format(f"<p>{LINES[0]}<p>{LINES[1]}")
    page = f"""{menu}<div>We use cookies on this site.</div>{first}<h2>Part two</h2>{second}
        <blockquote>{LINES[2]}</blockquote><p>{LINES[3]}</p><ul>{LINKS}</ul><div>Imprint</div>"""
    assert html_to_text(page).split("\n") == [
        "The title",
        *LINES * 2,
        "Part two",
        *LINES,
    ]


def test_composite_density_matches_formula_and_decreases_with_links():
    log_base = math.log(300 / 280 * 20 + 0.25 * 300 + math.e)
    assert composite_density(300, 20, 5, 2, 0.25) == pytest.approx(
        60 * math.log(300 / 20 * 5 / 2) / math.log(log_base)
    )
    assert composite_density(300, 0, 5, 0, 0.25) > composite_density(
        300, 150, 5, 2, 0.25
    )
    assert composite_density(300, 300, 5, 5, 0.25) == 0


def test_handles_entities_whitespace_and_unclosed_tags():
    page = "<article><p><b>A &amp;amp; B&nbsp;&#233;&#x1F680;<br><p> in<i>li</i>ne\n\t<a href=x>link</a> 1 < 2<p><p>So."
    assert html_to_text(page) == "A &amp; B é🚀\ninline link 1 < 2\nSo."


def test_ignores_markup_inside_attributes_comments_and_scripts():
    page = """<?xml?><P title="a > b" x='<p>'>One<!-- <p>no --><!--><SCRIPT>"</p></scripts>"</Script ><svg/> two"""
    assert html_to_text(page) == "One two"


@pytest.mark.parametrize(
    "piece",
    ["<div><span>", "</b>", "<a ", "<!--", "<h1>", "<li><ul><i>", "<script></scr"],
)
def test_handles_deeply_nested_or_unterminated_markup(piece):
    assert html_to_text("<p>Text &#" + "9" * 5000 + piece * 20_000) == "Text \ufffd"


@given(st.lists(st.sampled_from(HTML_FUZZ_TOKENS)))
def test_malformed_html_yields_trimmed_lines(tokens):
    text = html_to_text("".join(tokens))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "🚀 plain"),
        (3, "u", "🚀 plain"),
        (4, "u", f"<p>{LONG_TEXT}"),
    ]
    pages_df = create_local_dataframe(
        spark, [*rows, (None, "u", "lost")], "page_id bigint, url string, html string"
    )
    pages_df = with_conflicting_columns(
        pages_df.selectExpr("*", "1 AS text", "'many' AS n_chars")
    )
    assert collect_sorted(extract_main_text(pages_df)) == [
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(3, "u", "🚀 plain", 7)] * 2,
        (4, "u", LONG_TEXT, len(LONG_TEXT)),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
