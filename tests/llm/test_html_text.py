import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import plans
from orderlake.llm.corpus import read_table
from orderlake.llm.html_text import render, extract_visible_text
from tests.llm.support import with_colliding_columns
from tests.support import assert_rows_equal, make_df, collect_rows

LAYOUT_CASES = {
    "<h1>A</h1><p>b  c\n d<p>e<div>f</div><div>g</div>": "A\n\nb c d\n\ne\n\nf\ng",
    "a<b>b</b> <i> c</i><br>d<br><br>e</br>f</p>g": "ab c\nd\n\ne\nf\n\ng",
    "&lt;a&gt; &amp &#233;&#xE9; 1 < 2&nbsp;&nbsp;x": "<a> & éé 1 < 2\xa0\xa0x",
    "x<pre>\n a\r\n\n  b </pre>y": "x\n\n a\n\n  b\n\ny",
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li><p>e</ul>f": "* a\n* b\n  * c\n    d\n\n* e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=2>d</ol>": "9. a\n10. b\n    c\n2. d",
    "<ul><li><ol><li>a</ol><li></ul>b": "* 1. a\n\nb",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>q</blockquote>": "a\n  b\nc\n\n  q",
    "<table><tr><th>name<th>n<tr><td>x<td>1234<tr><td><td align=right>5</table>": (
        "name  n\nx     1234\n         5"
    ),
    "<table><caption>T<td colspan=2>wide cell<td>z<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e": (
        "T\nwide cell  z\na  b       c\n   d       e"
    ),
    "<table><td>a<br>b<td>c<tr><td>中文<td>d</table>": "a     c\nb\n中文  d",
    "<table>stray<tr><td><table><td>a<td>b</table><td>c</table>": "stray\na  b  c",
    f"<table><td>{'a' * 150}<td>{'b' * 150}</table>": f"{'a' * 150}\n{'b' * 150}",
    "<span style='display: block'>a</span>b<div style=display:inline>c</div>": "a\nbc",
    "<select><option>a<option>b</select><textarea><b>&amp;</textarea>": "a\nb\n<b>&",
    "<td>a</td></div></table>b<a title='>' href=x>c</a><b": "abc",
    "<b><p>one</b> two</p>three": "one two\n\nthree",
    "<ol><li><a href=x><i><div><p>a</a> b</div><li>c</ol>": "1. a b\n\n2. c",
    "<ol reversed><li>x<li>y</ol><ol type=A start=26><li>z<li>z<li value=0>z": (
        "2. x\n1. y\n\nZ. z\nAA. z\n0. z"
    ),
    "<ol type=i start=4><li>x<li value=1994>y<li value=4000>z": "iv. x\nmcmxciv. y\n4000. z",
    "<style>b{display:block} .code{white-space:pre}</style>a<b class=code>b  c</b>d": "a\nb  c\nd",
}
HIDDEN_CONTENT_CASES = [
    "<!DOCTYPE html><head><title>x</title><meta a=b><style>p{}</style></head>seen",
    '<script>var t = "</p><p>x";</SCRIPT >seen<script>x',
    "<!-- <p>x --><!-->seen<!-- x",
    "<p hidden>x<p>seen",
    "<li hidden>x<div>x</li>seen",
    '<div STYLE="color: red; DISPLAY : none !important"><p>x</div>seen',
    "<div style='visibility:hidden'>x<b style='visibility:visible'>seen</b></div>",
    "<template><table><td>x</template><noscript><p>x</noscript><dialog>x</dialog>seen",
    "<details>x<summary>seen</summary><p>x</details>",
    "<svg><title/><desc>x</desc></svg><img hidden alt=x><video>x</video>seen",
    "<span><div hidden>x</span>x</div>seen",
    "<b hidden><p>x</b>seen",
    "<p class='a b'>x<p id=c>x<p class=a>seen<style>/* } */ P.a.b, #c { display: none }</style>",
    "<style>#a{display:block} .b{display:none}</style><p id=a class=b>seen<p class=b>x",
    "<style>p{display:block}</style><style>p{display:none}</style><p>x<p style=display:block>seen",
    "<style>@import 'x'; p{display:none !important}</style>seen<p style=display:block>x",
    "<style>@media print{p{display:none}} li p, p:hover, p[x]{display:none}</style><p>seen",
    "<style media=print>p{display:none}</style><style>body{display:none}</style><p>seen",
    "<style>.tab{display:none} .on > .tab:first-child{display:block}</style><p class=tab>seen",
    "<template><style>p{display:none}</style></template><p>seen",
]


@pytest.mark.parametrize("page", LAYOUT_CASES, ids=range(len(LAYOUT_CASES)))
def test_layout(page):
    assert render(page) == LAYOUT_CASES[page]


@pytest.mark.parametrize("page", HIDDEN_CONTENT_CASES)
def test_visibility(page):
    assert render(page) == "seen"


TAGS = "a b p div li ul ol dd dl table tr td th tbody caption h1 h2 pre br button option".split()


@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])
    )
)
def test_malformed_html_renders_each_word_once(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@given(
    st.lists(
        st.sampled_from([*"{};:,.#>[]()!*/ <", "p", "display", "none", "@media", "/*"])
    )
)
def test_arbitrary_css_does_not_affect_text_outside_elements(parts):
    assert render(f"seen<style>{''.join(parts)}") == "seen"


def test_many_misnested_end_tags_preserve_text():
    assert (
        render("<b>" * 20_000 + "<div>w" * 20_000 + "</b>w" * 20_000).count("w")
        == 40_000
    )


@pytest.mark.parametrize(
    "opening",
    ["<div><b>", "<ul><li>", "<table><td>", "<td colspan=999999999>", "<p a='>'></i>"],
)
def test_deeply_nested_pages_preserve_text(opening):
    text = render("<table>" + f"{opening}w " * 20_000 + "&#" + "9" * 5000)
    assert text.count("w") == 20_000
    assert len(text) < 2_000_000


def test_sample_corpus_text_matches_html_with_markup_stripped(spark, corpus):
    markup = re.compile(
        r"<(script|style|title)\b.*?</\1>|<!--.*?-->|<[^>]*>", re.DOTALL
    )
    texts = dict(collect_rows(plans.page_text(spark, corpus), "page_id", "text"))
    for page_id, page in collect_rows(
        read_table(spark, corpus, "pages"), "page_id", "html"
    ):
        expected = html.unescape(markup.sub(" ", page))
        assert re.sub(r"[\W\d]", "", texts[page_id]) == re.sub(r"[\W\d]", "", expected)


def test_handles_null_duplicate_and_empty_input(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a")]
    pages = with_colliding_columns(make_df(spark, "page_id long, html string", rows))
    expected = [(1, ""), (2, ""), (None, "a"), (None, "a")]
    assert_rows_equal(pages.select("page_id", extract_visible_text("html")), expected)
    assert pages.limit(0).select(extract_visible_text("html")).collect() == []
