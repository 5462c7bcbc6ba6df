"""Tests for HTML-to-text rendering, using handwritten expected layouts and malformed markup."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from registrum.llm.html_text import render_page, with_visible_text
from registrum.llm.queries import page_texts
from tests.llm.support import frame, sample_rows
from tests.support import rows

LAYOUT_CASES = {
    "<h1>A</h1><p>b  c\n<b> d</b>e<p>f<br>g<br><br>h<div>i</div>j": (
        "A\n\nb c de\n\nf\ng\n\nh\n\ni\nj"
    ),
    "<head><title>T</title><meta x>a &amp b&nbsp;&#233;&copy;</body></html> z": "a & b é© z",
    "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=3>e</ol><li>f</ul>g": (
        "- a\n  9. b\n     c\n  10. d\n  3. e\n- f\n\ng"
    ),
    "<dl><dt>a<dd>b<dt>c</dl><select><option>d<option>e</select>": "a\nb\nc\n\nd\ne",
    "x<pre>\n a  b\n\n\tc</pre>y": "x\n\n a  b\n\n\tc\n\ny",
    "<table><caption>T<tr><th>Name<th>N<tr><td>日本<td>12<td>x<tr><td><td>3</table>": (
        "T\nName | N\n日本 | 12 | x\n     | 3"
    ),
    "<table><td rowspan=2>a<td colspan=2>bbbbbbb<td>c<tr><td>d<td>e<br>f<td>g</table>": (
        "a | bbbbbbb | c\n  | d  | e  | g\n  |    | f"
    ),
    "<table><tr><td>a<td><table><td>b<td>c</table></td></tr>stray</table>": "stray\na | b | c",
    '<script>"</p><p>x"</script><!-- <p>x --><template>x</template><noscript>x</noscript>a': "a",
    "<p hidden>x<p>a<span style='DISPLAY: none'>x<i style='display:block'>x</i></span>b": "ab",
    "<p hidden>x<p>a<span style='DISPLAY: none'>x<i style='display:block'>x</span>b": "a\nb",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b></div>": "a",
    "<style>.ad,#b{display:none}@media print{p{display:none}}</style><p class='c ad'>x<p>a": "a",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template>"
    "<style media='print, Screen'>i{display:none}</style><p>a<i>x": "a",
    "a<input value='b &amp; c'><input type=HIDDEN value=x><input type=submit value=d>": "a b & c d",
    "<details><summary>a</summary>x</details><dialog>x</dialog><details open>b": "a\nb",
    "<ul><li hidden>x<li>a</ul><table><tr hidden><td>x<tr><td>b": "- a\n\nb",
    "<svg><title>x</title><defs/><text>a</text></svg> 1 < 2 <a title='>'>b</p>c<img": (
        "a 1 < 2 b\n\nc"
    ),
    "<svg><title/><style/><script/></svg><p>a<title/>x</title>": "a",
    "<p hidden style='display:block'>a</p><dialog style='display:block'>b": "a\n\nb",
    "<ol reversed><li>a<li hidden>x<li>b<li>c</ol>": "3. a\n2. b\n1. c",
    "<ol type=a start=26><li>a<li>b<li type=I value=1994>c<li value=0>d": (
        "z. a\naa. b\nMCMXCIV. c\n0. d"
    ),
    "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><tr><td>e<td>f": (
        "a | b\n  | c\n  | d\ne | f"
    ),
    "<table><tr><td colspan=200>a<td>b<tr><td colspan=100>c<td colspan=100>d<td>e": (
        "a     | b\nc | d | e"
    ),
    "<table><tr><td>a<td rowspan=2>b<td rowspan=2>c<td>d<tr><td>e<td>f": (
        "a | b | c | d\ne |       | f"
    ),
}


@pytest.mark.parametrize(("page", "text"), LAYOUT_CASES.items())
def test_layout(page, text):
    assert render_page(page)[1] == text


MISNESTED_CASES = {
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<b hidden>x<div>x<p>x</b>a</p>b</div>": "a\n\nb",
    "<p>a<i hidden>x<p>x</i>b": "a\n\nb",
    "<b>a<i hidden>x</b>x</i>b": "ab",
    "<a hidden>x<div>x<a>a</a>b</div>": "ab",
    "<p><i hidden>x</p></i>a": "a",
    "<table><td>a<i hidden>x</td><td>b</table>c": "a | b\n\nc",
}


@pytest.mark.parametrize(("page", "text"), MISNESTED_CASES.items())
def test_misnested_formatting_does_not_break_lines_or_expose_hidden_text(page, text):
    assert render_page(page)[1] == text


STYLED_PAGE = (
    "<html class=plain><div class=open><p class='show hide' id=top>a<p class=hide>b</div>"
    "<p lang=en-GB style='display:block'>c<p aria-hidden=true>d<table><td>e</table>"
)
# Maps each style sheet to the letters it leaves visible in STYLED_PAGE.
CASCADE_CASES = {
    ".hide{display:none} .show{display:block}": "acde",
    ".show{display:block} .hide{display:none}": "cde",
    ".open .hide{display:block} .hide{display:none}": "abcde",
    "#top{display:block} div.open > P.hide{display:none}": "acde",
    ".hide.show, .closed p{display:none}": "bcde",
    "p{display:none}": "ce",
    "p{display:none !important} #top{display:block}": "e",
    "p{display:none; display:block}": "abcde",
    ".plain body>p{visibility:hidden}": "abe",
    "div + p{visibility:hidden}": "abde",
    "div ~ *{visibility:hidden}": "ab",
    "table > tbody > tr{display:none}": "abcd",
    "[aria-hidden='true'], [lang^=en]{visibility:hidden}": "abe",
    "p:not(.show):not([lang]){display:none}": "ace",
    ".hide{display:none} @media screen{.show{display:block}}": "acde",
    "@media print, only screen and (min-width:48em){@supports (a:b){.hide{display:none}}}": "cde",
    "@media (max-width: 767px){p{display:none}} @media not print{#top{display:none}}": "bcde",
    "@layer base{#top{display:none}} .show{display:block} @keyframes k{p{display:none}}": "abcde",
    "p:hover, p::before, :is(a, p, b) i, [title='a, p, b']{display:none}": "abcde",
}


@pytest.mark.parametrize(("sheet", "letters"), CASCADE_CASES.items())
def test_css_cascade(sheet, letters):
    assert render_page(f"<style>{sheet}</style>{STYLED_PAGE}")[1].split() == list(
        letters
    )


def test_long_selectors_on_deeply_nested_pages_do_not_backtrack():
    sheet = f"nav {'div ' * 40}p, {'div ' * 40}i {{display:none}}"
    assert render_page(f"<style>{sheet}</style>{'<div>' * 150}<p>a<i>x")[1] == "a"


def test_malformed_markup_preserves_all_visible_words():
    rng = random.Random(6)
    tags = "a b body br caption dd div h1 h2 li ol option p pre table tbody td th tr ul".split()
    for size in [*range(1, 200), 5000]:
        fragments = (
            f"<{rng.choice(('', '', '/'))}{rng.choice(tags)}> w{i} "
            for i in range(size)
        )
        words = re.findall(r"w(\d+)", render_page("".join(fragments))[1])
        assert sorted(map(int, words)) == list(range(size))


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<table><td>",
        "<ul><li>",
        "<b>",
        "<table><tbody><td>",
        "<b><i><div></b>",
    ],
)
def test_renders_deeply_nested_markup(opening):
    assert render_page(f"{opening}x" * 2000)[1].count("x") == 2000


@pytest.mark.parametrize("wrapper", ["<div>", "<font>", "<table><td>", "<b><section>"])
def test_output_is_independent_of_wrapper_depth(wrapper):
    page = (
        "<div hidden><p>x</p></div><span style='display:none'><b>x</b></span><template>x</template>"
        "<ol><li>a<li>b</ol><table><tr><td>c<td>d<tr><td>eee<td>f</table>"
    )
    for depth in (0, 10, 10_000):
        assert (
            render_page(wrapper * depth + page)[1] == "1. a\n2. b\n\nc   | d\neee | f"
        )


@pytest.mark.parametrize("wide", ["word " * 90, "x" * 500, "日本" * 70])
def test_wide_cells_are_wrapped_and_stay_aligned(wide):
    lines = render_page(f"<table><tr><td>{wide}<td>a<tr><td>b<td>{wide}</table>")[
        1
    ].split("\n")
    first, last = (line.partition(" | ")[0] for line in (lines[0], lines[-1]))
    assert len(first.encode("gbk")) == len(last) and lines[-1].endswith(wide.strip())
    assert "".join("".join(lines[:-1]).replace("| a", "").split()) == "".join(
        wide.split()
    )


@pytest.mark.parametrize(
    "page",
    [
        lambda n: "<table>" + "<tr><td rowspan=99999>b" * n,
        lambda n: "<table>" + "<td>" * n + "b<br>" * n,
        lambda n: "<table>" + "<td>" * n + "<tr><td colspan=99999>b" * n,
        lambda n: "<ul><li>b" * n,
        lambda n: "<table><td>b<td>" * n,
        lambda n: "<i>" * n + "<div>b" * n + "</i>" * n,
    ],
)
def test_output_size_scales_linearly_with_page_size(page):
    small, large = (render_page(page(size))[1] for size in (1000, 10_000))
    assert large.count("b") == 10_000 and 9 * len(small) < len(large) < 11 * len(small)


def random_box(rng: random.Random, depth: int) -> tuple[str, list[str]]:
    """Generate random markup and its expected lines. An empty line represents a margin."""
    kind = (
        rng.choice(["div", "blockquote", "hidden", "ol", "table"]) if depth else "text"
    )
    if kind == "text":
        word = "w" * rng.randint(1, 6)
        return f"<div> <b>{word}</b>\n z<br>y</div>", [f"{word} z", "y"]
    markups, boxes = zip(*(random_box(rng, rng.randrange(depth)) for _ in range(4)))
    if kind in ("div", "blockquote", "hidden"):
        tag, margin = ("blockquote", [""]) if kind == "blockquote" else ("div", [])
        lines = [] if kind == "hidden" else margin + sum(boxes, []) + margin
        return f"<{tag} {kind}>{''.join(markups)}</{tag}>", lines
    if kind == "ol":
        cells = (f"<li><table><td>{markup}<tr><td>.</table>" for markup in markups)
        items = (enumerate([*collapse_blank_lines(box), "."]) for box in boxes)
        lines = [
            (("   " if line_idx else f"{number}. ") + line).rstrip()
            for number, item in enumerate(items, 1)
            for line_idx, line in item
        ]
        return f"<ol>{''.join(cells)}</ol>", ["", *lines, ""]
    names = ["n" * rng.randint(1, 9) for _ in boxes]
    width = max(map(len, names))
    lines = [
        f"{name * (not line_idx):{width}} | {line}" if line else name * (not line_idx)
        for name, box in zip(names, boxes)
        for line_idx, line in enumerate(collapse_blank_lines(box) or [""])
    ]
    cells = (f"<tr><td>{name}<td>{markup}" for name, markup in zip(names, markups))
    return f"<table>{''.join(cells)}</table>", ["", *lines, ""]


def collapse_blank_lines(lines: list[str]) -> list[str]:
    return re.sub("\n\n+", "\n\n", "\n".join(lines)).strip("\n").splitlines()


def test_random_trees_render_expected_lines():
    for seed in range(300):
        markup, lines = random_box(random.Random(seed), 4)
        assert render_page(markup)[1].splitlines() == collapse_blank_lines(lines)


def test_edge_case_rows(spark):
    long_page = "<p>word" * 100_000 + f"&#{'9' * 9000};"
    pages = [
        (None, None),
        (1, ""),
        (2, "<title> T </title>"),
        (3, "a"),
        (3, "a"),
        (4, long_page),
    ]
    pages_df = frame(spark, pages, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    assert rows(with_visible_text(pages_df), "page_id", "title", "text") == [
        (None, None, ""),
        (1, None, ""),
        (2, "T", ""),
        (3, None, "a"),
        (3, None, "a"),
        (4, None, "\n\n".join(["word"] * 100_000) + "�"),
    ]
    assert rows(with_visible_text(pages_df.limit(0))) == []


def test_query_preserves_all_body_words_in_sample_pages(spark, sample_dir):
    texts = dict(rows(page_texts(spark, sample_dir), "page_id", "text"))
    for page_id, page in sample_rows(sample_dir, "pages", "page_id", "html"):
        body = re.sub(
            "<[^>]*>", " ", page.partition("<body>")[2].replace("<li>", " - ")
        )
        assert texts[page_id].split() == html.unescape(body).split()
