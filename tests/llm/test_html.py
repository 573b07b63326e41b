"""Rendering of web pages. The pages, many of them broken on purpose, are made up for the test."""

import subprocess
import sys
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from brontide.llm import queries
from brontide.llm.frames import read_table
from brontide.llm.html_layout import extract_text, render
from brontide.llm.html_tables import MAX_TABLE_WIDTH
from tests.llm.support import to_multiset, documents, with_conflicting_columns

SOUP_TAGS = "p b a ul ol li dd h1 pre table thead tr td caption br div svg".split()

BLOCK_CASES = {
    "<h1>A</h1>b<div>c <b>d</b>e</div><div>f</div><p>g<p>h": "A\n\nb\nc de\nf\n\ng\n\nh",
    "a \n\t b<br>c<br><br>d</br>e": "a b\nc\n\nd\ne",
    "<p><b>a<br><p>b</p>c</p>d": "a\n\nb\n\nc\n\nd",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<pre>\n  a  b\n\n\tc</pre><blockquote>d<br>e": "  a  b\n\n        c\n\n  d\n  e",
    "1 < 2 &amp; &copy;&nbsp;&#x41;<a title='>'>b</a>": "1 < 2 & © Ab",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nb c",
}
LIST_CASES = {
    "<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>f": "- a\n  - b\n  - c\n- d\n  e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<li value=3>c": "9. a\n10. b\n3. c",
    "<ol reversed type=I><li>a<li>b</ol><ol type=a start=27><li>c": "II. a\nI. b\n\naa. c",
    "<ul style='list-style:none'><li>a</ul><dl><dt>b<dd>c<dt>d": "a\n\nb\n  c\nd",
}
TABLE_CASES = {
    "<table><th>name<th>n<tr><td>a<td align=right>7<tr><td>東京都<td>100": (
        "name    n\na         7\n東京都  100"
    ),
    "<table><tr><td rowspan=2>aa<td>b<td>c<tr><td colspan=2>d<br>e": "aa  b  c\n    d\n    e",
    "<table>x<caption>t</caption><tfoot><td>z<tbody><td>y</table>": "x\nt\ny\nz",
    "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>": "a  b  c  e\n   d",
    "<td>a</td><tr>b": "ab",
}
HIDDEN_CONTENT_CASES = {
    "<!DOCTYPE html><title>x</title><script>'</p><p>x'</script><!-- <p>x -->a": "a",
    "<p hidden>x<p>a<span style='color:red; DISPLAY: none'>x</span>": "a",
    "<div style='visibility:hidden'>x<i style='visibility:visible'>a</i></div>": "a",
    "<p class='u v'>x<p class=v id=w>a<style>#w{display:block} .v,b{display:none}</style>": "a",
    "<style>@media print{p{display:none}} /* p{display:none} */</style><p>a": "a",
    "<details><summary>a</summary>x</details><dialog>x</dialog><template><p>x</template>b": "a\nb",
    "<svg><title/><path/></svg><input value=a><input type=hidden value=x><!-- x": "a",
}
CSS_CASCADE_CASES = {
    "<style>NAV .u{display:none}</style><nav>a<p><i class=u>x</i></nav><i class=u>b": "a\n\nb",
    "<style>div>i{display:none}</style><div><i>x</i><b><i>a</i></b></div>": "a",
    "<style>.u > b i{display:none}</style><p class=u><b><b><i>x</i></b></b><i>a": "a",
    "<style>.u.v{display:none}</style><i class=u>a</i><i class='v w u'>x</i><i class=v>b": "ab",
    "<style>html body.u > *{display:none}</style><body class=u>a<p>x</body>": "a",
    "<style>div p{display:block} p{display:none}</style><div><p>a</div><p>x": "a",
    "<style>p{display:none!important} #u{display:block}</style>a<p id=u style=display:block>x": "a",
    "<style>p:hover, p[title], i + p, p::before{display:none}</style><p>a": "a",
}


@pytest.mark.parametrize(
    ("page", "text"),
    (
        BLOCK_CASES
        | LIST_CASES
        | TABLE_CASES
        | HIDDEN_CONTENT_CASES
        | CSS_CASCADE_CASES
    ).items(),
)
def test_rendering(page, text):
    assert render(page) == text


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "/"]),
            st.sampled_from(SOUP_TAGS),
        )
    )
)
def test_tag_soup_renders_each_word_exactly_once(tags):
    page = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    words = [word for word in render(page).split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "part", ["<div>w ", "<ul><li>w ", "<table><td>w ", "<blockquote>w "]
)
def test_deeply_nested_pages_preserve_all_text(part):
    assert render(part * 3_000).split().count("w") == 3_000


@pytest.mark.parametrize("unclosed", ["<font>", "<div>"])
@pytest.mark.parametrize("depth", [127, 2_000])
def test_layout_and_visibility_are_independent_of_nesting_depth(unclosed, depth):
    for page, text in (
        BLOCK_CASES | LIST_CASES | TABLE_CASES | HIDDEN_CONTENT_CASES
    ).items():
        assert render(unclosed * depth + page) == text


def test_many_unclosed_tags_take_linear_time():
    assert (
        render("<span>" * 50_000 + "<div>a</i></div>" * 50_000).split()
        == ["a"] * 50_000
    )


def test_wide_and_tall_table_preserves_text_in_linear_space():
    text = render("<table>" + "<td>a" * 5_000 + "<td>" + "b<br>" * 5_000)
    assert text.split() == ["a"] * 5_000 + ["b"] * 5_000
    assert len(text) < 5_000 * (MAX_TABLE_WIDTH + 10)


def test_many_css_rules_for_one_tag_take_linear_time():
    rules = "".join(f".c{i} p{{display:none}}" for i in range(10_000))
    assert (
        render(f"<style>{rules}</style>{'<p>a' * 10_000}<div class=c7><p>a").count("a")
        == 10_000
    )


@pytest.mark.parametrize("part", ["<a ", "<!--", "<a b='", "<style>{", "&#1", "1"])
def test_unterminated_markup_takes_linear_time(part):
    assert render("a &#" + part * 200_000).startswith("a")


def test_pickled_renderer_runs_without_package_installed():
    worker_script = (
        "import pickle, sys; sys.modules['brontide'] = None; "
        "print(pickle.load(sys.stdin.buffer)('<style>ol b{display:none}</style><ol><li>a<b>x'))"
    )
    pickled = cloudpickle.dumps(render)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled
        ).strip()
        == b"1. a"
    )


def test_extract_text_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "plain"), (3, "<p>a"), (3, "<p>a")]
    pages = with_conflicting_columns(
        documents(spark, rows).toDF("page_id", "html"), "text"
    )
    expected = [(1, ""), (2, ""), (None, "plain"), (3, "a"), (3, "a")]
    assert to_multiset(extract_text(pages).select("page_id", "text")) == to_multiset(
        expected
    )
    assert extract_text(pages.limit(0)).collect() == []


class _VisibleTextParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.visible, self.is_hidden = "", False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.is_hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.is_hidden = False

    def handle_data(self, data):
        self.visible += "" if self.is_hidden else data


def test_query_matches_stdlib_html_parser(spark, realistic_dir):
    pages = dict(
        read_table(spark, realistic_dir, "pages").select("page_id", "html").collect()
    )
    texts = {
        row.page_id: row.text
        for row in queries.page_texts(spark, realistic_dir).collect()
    }

    def normalize(text):
        return "".join(text.replace("-", "").split())

    assert {page_id: normalize(text) for page_id, text in texts.items()} == {
        page_id: normalize(_VisibleTextParser(page).visible)
        for page_id, page in pages.items()
    }
