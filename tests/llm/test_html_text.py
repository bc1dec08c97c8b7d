"""All HTML pages in these tests are synthetic, and many are intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm.html_text import extract_text, visible_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    pages,
    physical_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LAYOUT_CASES = [
    (
        "<h1>Title</h1><p>One\n two</p><div>a</div><div>b</div>",
        "Title\n\nOne two\n\na\nb",
    ),
    ("a<b>b</b> <i> c </i>d<br>e<br><br>f", "ab c d\ne\n\nf"),
    ("<div><div><p></p><p>a</p></div></div><hr>b", "a\n\nb"),
    ("x<pre>\n  a  b\n\n\tc</pre>y", "x\n\n  a  b\n\n\tc\n\ny"),
    ("<div style='white-space: pre-line'>a   b\n c</div>", "a b\nc"),
    (
        "<span style='display:block'>a</span>b<div style='display:inline'>c</div>",
        "a\nbc",
    ),
    (
        "&lt;b&gt; &amp;amp; &copy &#233;&#xE9; a&nbsp;&nbsp;b 1 < 2",
        "<b> &amp; © éé a  b 1 < 2",
    ),
    ("<ul><li>a<ul><li>b<br>c</ul><li>d</ul>e", "* a\n  * b\n    c\n* d\n\ne"),
    (
        "<ol start=9><li>a<li>b<br>c<li hidden>x<li value=3>d<li>e</ol>",
        "9. a\n10. b\n    c\n3. d\n4. e",
    ),
    ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    (
        "<dl><dt>term<dd>meaning<dt>next</dl><blockquote><p>a<p>b</blockquote>",
        "term\n  meaning\nnext\n\n  a\n\n  b",
    ),
]
TABLE_CASES = [
    (
        "<table><tr><th>Name<th>N<tr><td>Al<td align=right>100<tr><td><td align=right>7",
        "Name  N\nAl    100\n        7",
    ),
    (
        "<table><td colspan=2>a wide cell<td>c<tr><td>a<td>b<td>c</table>",
        "a wide cell  c\na  b         c",
    ),
    (
        "<table><tr><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d</table>",
        "tall  a\n      b\nc     d",
    ),
    ("<table><tr><td>a<br>bbb<td>c<br>d<br>e</table>", "a    c\nbbb  d\n     e"),
    ("<table><tr><td>中文<td>a<tr><td>abc<td>b</table>", "中文  a\nabc   b"),
    (
        "<table><tfoot><td>z<tbody><td>m<thead><td>a</thead><caption>Title</table>",
        "Title\na\nm\nz",
    ),
    (
        "<table><tr><td>out<td><table><td>a<td>b<tr><td>c<td>d</table><td>end</table>",
        "out  a  b  end\n     c  d",
    ),
    (
        "<table>stray <b>text</b><tr><td>cell</div></table>after",
        "stray text\n\ncell\n\nafter",
    ),
    (
        f"<table><tr><td>{'x' * 200}<td>a<tr><td>y<td>b</table>",
        f"{'x' * 200}  a\ny{' ' * 81}b",
    ),
]
IMPLIED_TAG_CASES = [
    ("<title>t</title><meta charset=x>text", "text"),
    ("<head><title>t</title><p>the head was never closed", "the head was never closed"),
    ("<p hidden>a<p>b<p hidden>c<div>d</div>", "b\n\nd"),
    ("<ul><li hidden><b>a<li>b</ul>", "* b"),
    ("a</p>b</br>c</div>d", "a\n\nb\ncd"),
    ("<h1 hidden>a<h2>b</h3>c", "b\n\nc"),
    ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    ("<select><option>a<option>b</select>", "a\nb"),
    ("<body>a</body></html>b", "ab"),
    ("<svg><title/><text>a</text></svg><td>b<td>c", "a b c"),
    (
        "<a title='x > y' href=a/b>link</a><a title=\"it's\">!</a><img src='cut off",
        "link!",
    ),
]
VISIBILITY_CASES = [
    (
        "a<script>var t = '</p><p>x';</SCRIPT>b<style>p {}</style><!-- <p>x --><?x?>c<!-- open",
        "abc",
    ),
    (
        "<template><p>x</p></template><noscript>x</noscript><textarea><b>&amp;</textarea>",
        "<b>&",
    ),
    (
        "<p style='color:red; DISPLAY : None'>x<p style='opacity:0.0'>x<p style='opacity:0.05'>a",
        "a",
    ),
    ("<div style='visibility:hidden'>x<b style='visibility:visible'>a</b>x</div>", "a"),
    (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>",
        "a\nb",
    ),
    (
        "<input type=hidden value=x><input type=submit value=Go><span aria-hidden=true>a</span>",
        "Go a",
    ),
    (
        "<style>.x, b#y {display:none} @media print {i {display:none}}</style><p class='w x'>x</p><b id=y>x</b><i>a",
        "a",
    ),
    (
        "<style>#a {display:block} .x {display:none}</style><p id=a class=x>a<p class=x style='display:block'>b",
        "a\n\nb",
    ),
    (
        "<style>.x {display:none !important}</style><p class=x style='display:block'>x",
        "",
    ),
]
# Each case is (stylesheet, HTML, expected visible words). The stylesheet should hide every "x".
SELECTOR_CASES = [
    (
        ".tab {display:none} .tab.open {display:block}",
        "<p class=tab>x<p class='open tab'>a<p class=open>b",
        "a b",
    ),
    (
        ".t {display:none} #on .t {display:block}",
        "<div id=on><div><p class=t>a</div></div><p class=t>x",
        "a",
    ),
    ("nav>p {display:none}", "<nav><p>x</p><div><p>a</div></nav><p>b", "a b"),
    ("div div {display:none}", "<div>a<b><div>x</div></b></div><div>b", "a b"),
    (".m > b i {display:none}", "<p class=m><b><u><i>x</i></u></b> <u><b><i>a", "a"),
    (".m * {display:none} .m b {display:inline}", "<p class=m>a <i>x</i><b>b", "a b"),
    (".m p {display:block} p {display:none}", "<div class=m><p>a</div><p>x", "a"),
    (
        "[data-off], p[role='x y'], [k=v] {display:none}",
        "<p data-off>x<p role='x y'>x<p k=v>x<p k=w>a",
        "a",
    ),
    (
        ".t td.n, .t > tr {display:none}",
        "<table class=t><td>a<td class=n>x</table>",
        "a",
    ),
    (
        "p:hover, b + p, :is(i, p, b), > p, p >, p > > b {display:none}",
        "<p>a <b>b",
        "a b",
    ),
    (
        f"#a {{display:block}} {'.c' * 11} {{display:none}}",
        "<p id=a class=c>a<p class=c>x",
        "a",
    ),
    ("p {display:none !important} p {display:block}", "<p>x</p>a", "a"),
]
LIST_MARKER_CASES = [
    (
        "<ol type=a start=26><li>x<li>y</ol><ol type=I start=1994><li>z</ol>",
        "z. x\naa. y\n\nMCMXCIV. z",
    ),
    (
        "<ol type=i start=0><li>x<li>y<li type=A>z<li value=4000>w</ol>",
        "0. x\ni. y\nB. z\n4000. w",
    ),
    (
        "<ol type=A style='list-style: inside lower-roman'><li>x<ol><li>y</ol></ol>",
        "i. x\n   1. y",
    ),
    (
        "<style>nav ul {list-style:none}</style><nav><ul><li>x<li>y</ul></nav><ul><li>z",
        "x\ny\n\n* z",
    ),
    (
        "<ul style='list-style-type:decimal'><li>x<li style='list-style:square none'>y<li>z",
        "1. x\n* y\n3. z",
    ),
]
FORM_FIELD_CASES = [
    (
        "<input type=number value=3><input type=password value=x><input type=odd value=a>",
        "3 a",
    )
]
PATHOLOGICAL_CASES = {
    "selectors": f"<style>{''.join(f'.c{n} p {{display:block}}' for n in range(5000))}</style>"
    + f"<div class='{' '.join(f'c{n}' for n in range(5000))}'>"
    + "".join(f"<p id=p{n}>" for n in range(5000)),
    "ancestors": f"<style>{'div ' * 100} p {{display:none}}</style>" + "<div>" * 20_000,
    "deep": "<div><span>" * 20_000,
    "deep lists": "<ul><li>" * 10_000,
    "deep tables": "<table><td>" * 10_000,
    "deep strays": "<table><object>" * 10_000,
    "misnested": "<b><div></b>" * 20_000,
    "brackets": "< " * 100_000,
    "attributes": f"<a {'b= ' * 100_000}>",
    "end tags": "<b><table><td>" + "<i>" * 190 + "</b>" * 20_000,
    "spans": "<table>"
    + "<tr><td colspan=999999 rowspan=999999>x" * 10_000
    + "</table>",
    "number": f"&#{'9' * 10_000};",
    "braces": f"<style>{'a' * 200_000}{'{' * 100_000}</style>",
}


@pytest.mark.parametrize(
    "html, text",
    [
        *LAYOUT_CASES,
        *TABLE_CASES,
        *IMPLIED_TAG_CASES,
        *VISIBILITY_CASES,
        *LIST_MARKER_CASES,
        *FORM_FIELD_CASES,
    ],
)
def test_renders_visible_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("sheet, html, words", SELECTOR_CASES)
def test_css_selectors_control_visibility(sheet, html, words):
    assert visible_text(f"<style>{sheet}</style>{html}").split() == words.split()


@pytest.mark.parametrize("name", PATHOLOGICAL_CASES)
def test_pathological_html_has_bounded_runtime_and_output_size(name):
    start_time = time.process_time()
    text = visible_text(PATHOLOGICAL_CASES[name] + " end")
    assert (
        "end" in text
        and len(text) < 20 * len(PATHOLOGICAL_CASES[name])
        and time.process_time() - start_time < 5
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<", "</"]),
            st.sampled_from(
                "a b p div ul li dd table caption tbody tr td th h1 pre br button option body svg".split()
            ),
        ),
        max_size=40,
    )
)
def test_malformed_html_preserves_all_words(markup):
    html = "".join(f"{bracket}{tag}> w{i} " for i, (bracket, tag) in enumerate(markup))
    words = [word for word in visible_text(html).split() if word != "*"]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(markup)))


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>a"),
        (3, "u", "<p>a"),
        (None, "u", "<div>line" * 50_000),
    ]
    result_df = extract_text(
        with_conflicting_columns(pages(spark, rows)).withColumnRenamed("url", "text")
    )
    assert collect_sorted_tuples(result_df, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "\n".join(["line"] * 50_000)),
    ]
    assert_conflicting_columns_preserved(result_df)


def test_replaces_invalid_utf8_without_shuffle(spark):
    result_df = extract_text(
        spark.range(1).selectExpr("CAST(X'3C703E61FF' AS STRING) AS html")
    )
    assert result_df.select(
        "text"
    ).first().text == "a\ufffd" and "Exchange" not in physical_plan(result_df)


def test_empty_table(spark):
    assert extract_text(pages(spark, [])).collect() == []
