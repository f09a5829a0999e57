"""Tests for HTML text extraction. The markup is synthetic, and much of it is deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import PAGES_SCHEMA, create_df, collect_sorted, read_sorted_rows
from wickwork.llm.html_text import extract_text, render_page
from wickwork.llm.queries import page_texts

LAYOUT_CASES = {
    "a  <b> b</b>c\n&amp; &#233; 1 < 2": "a bc & é 1 < 2",
    "<h1>a<h2>b</h1>c<div>d</div><div>e</div>": "a\n\nb\n\nc\nd\ne",
    "<p>a<p>b<br>c<br><br>d</p></p>e": "a\n\nb\nc\n\nd\n\ne",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li>e</ul>f": "* a\n  b\n  9. c\n  10. d\n* e\n\nf",
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "a<pre>\n  b\n\n c</pre>": "a\n\n  b\n\n c",
    "<div style='display:inline'>a</div>b<i style='display:block'>c</i>": "ab\nc",
    "<table><caption>t<tr><th>name<th>n<tr><td>a<td align=right>10<tr><td>b<td align=right>2</table>": (
        "t\nname  n\na     10\nb      2"
    ),
    "<table><td rowspan=2>aa<td>b<td>c<tr><td colspan=2>ddddddd<td>e": "aa  b  c\n    ddddddd  e",
    "<table><tfoot><td>z<thead><td>日本<td>x<tbody><td>a<br>b<td>y</table>": "日本  x\na     y\nb\nz",
    "<table>a<tr><td><table><td>b<td>c</table><td>d</table>": "a\nb  c  d",
}

TAGS = "p b a ul li dd h1 pre table caption thead tr td".split()

HIDDEN_HTML_CASES = [
    "<script>x = '</p><p>x'</script>",
    "<STYLE>x</STYLE ><!-- <p>x --><?x?><!x>",
    "<template><p>x<table></template>",
    "<span hidden><b>x</b></span>",
    "<span title='>' style='color:red; DISPLAY: none !important'>x</span>",
    "<span style='visibility:hidden'><b>x</b></span>",
    "<dialog>x</dialog><noscript>x</noscript><video>x</video>",
    "<svg><title>x</title><style/></svg><input type=hidden value=x><img alt=x>",
]

STYLED_HTML = "<body><i class='x y'>a</i><i id=z class=x>b</i><b>c</b>"
STYLESHEET_CASES = {
    ".x { display: none }": "c",
    "i.y.x, b { visibility: hidden }": "b",
    "@charset 'utf-8'; /* b { */ #z { content: '}'; DISPLAY: none": "ac",
    "#z { display: inline } .x { display: none }": "bc",
    "#z { display: inline } .x { display: none !important }": "c",
    ".x { display: none } .y { display: inline }": "ac",
    "i { display: block }": "a\nb\nc",
    "body { display: none }": "abc",
    "@media print { .x { display: none } } b { display: none }": "ab",
    "nav .x, .y:hover, b::after, [lang] { display: none }": "abc",
    "i:not(.p, .x, .q) { display: none }": "abc",
    ".x { display: none } body > .y { display: block }": "ac",
    "b { display: none } @media (min-width: 40em) { b { display: block } }": "abc",
    "} { display: none }": "abc",
}


@pytest.mark.parametrize("markup", LAYOUT_CASES)
def test_layout(markup):
    assert render_page(markup)[1] == LAYOUT_CASES[markup]


@pytest.mark.parametrize("markup", HIDDEN_HTML_CASES)
def test_excludes_hidden_content(markup):
    assert render_page(f"a{markup}b") == (None, "ab")


def test_hidden_scope_ends_at_implied_tag_or_override():
    assert render_page("<head><title> A &amp; B </title><p hidden>x<p>a") == (
        "A & B",
        "a",
    )
    assert render_page("<ul><li hidden>x<li>a</ul>")[1] == "* a"
    assert (
        render_page(
            "<details><summary>a</summary>x<p>x</details><details open>b</details>"
        )[1]
        == "a\nb"
    )
    assert (
        render_page(
            "<i style='visibility:hidden'>x<b style='visibility:visible'>a</b></i>"
        )[1]
        == "a"
    )


@pytest.mark.parametrize("css", STYLESHEET_CASES)
def test_stylesheet_excludes_only_unambiguously_hidden_content(css):
    assert render_page(f"<style>{css}</style>{STYLED_HTML}")[1] == STYLESHEET_CASES[css]
    assert render_page(f"{STYLED_HTML}<style>{css}</style>")[1] == STYLESHEET_CASES[css]


def test_inline_styles_take_precedence_and_inactive_stylesheets_are_ignored():
    hide_rule = "b { display: none }"
    assert (
        render_page(
            f"<style>{hide_rule}</style><b style='display:inline'>a</b><b>x</b>"
        )[1]
        == "a"
    )
    for inactive_template in (
        "<style media=print>{}</style>",
        "<template><style>{}</style></template>",
        "<!--<style>{}-->",
    ):
        assert render_page(f"{inactive_template.format(hide_rule)}<b>a</b>")[1] == "a"


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b><blockquote>", "<p a='", "<td>"]
)
def test_deeply_nested_markup_preserves_all_words(opening):
    closing = "'>" if opening.endswith("'") else ""
    assert render_page(f"{opening}{closing}word " * 2_000)[1].count("word") == 2_000


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS))))
def test_tag_soup_preserves_each_word_exactly_once(tags):
    text = render_page(
        "".join(f"{bracket}{tag}> w{i} " for i, (bracket, tag) in enumerate(tags))
    )[1]
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


def test_handles_null_empty_and_truncated_pages(spark):
    markups = [None, "", "<!-- x", "a<script>x", "a<p class=", f"&#{'9' * 9_000};"]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, markup) for page_id, markup in enumerate(markups)],
    )
    assert [
        row["text"] for row in collect_sorted(extract_text(pages_df), "page_id")
    ] == [None, "", "", "a", "a", "\ufffd"]


def test_query_preserves_visible_words_on_sample_data(spark, sample_folder):
    results = collect_sorted(page_texts(spark, sample_folder), "page_id")
    for page, result in zip(
        read_sorted_rows(sample_folder, "pages"), results, strict=True
    ):
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        assert (
            result["text"].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )
