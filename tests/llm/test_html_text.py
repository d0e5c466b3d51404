"""Tests for HTML text extraction. Malformed markup is intentional."""

import re
from html import unescape
from random import Random

import pyarrow.parquet as pq
import pytest

from pledgeline.llm.html_text import extract_text, page_texts
from tests.llm.support import CONFLICTING_COLUMNS, table

CASES = {
    None: None,
    "": "",
    "<title>t</title><script>if (a<b) '</p>'</script><!-- <p>c --><noscript>n</noscript><template><p>t</template>": "",
    "<h1>Title</h1><p>One\n  <b>bo</b>ld<br>two<p>Next<div>a</div><div>b</div>": (
        "Title\n\nOne bold\ntwo\n\nNext\n\na\nb"
    ),
    "a < b &amp; c&nbsp;d &#x263A;<a title='x>y' href=z>link": "a < b & c\xa0d ☺link",
    "<ol start=9><li>nine<li><p>ten<br>more<ul><li>inner<li></ul><li value=20>last</ol>end": (
        "9. nine\n10. ten\n    more\n\n    * inner\n20. last\n\nend"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<pre>\n a  b\n\n  c</pre>d  e": " a  b\n\n  c\n\nd e",
    "<table><caption>Stock</caption><tr><th>Item<th>N<tr><td>long name<br>中文<td>12<tr hidden><td>no</table>": (
        "Stock\nItem       N\nlong name  12\n中文"
    ),
    "<table>stray<td rowspan=2>a<td colspan=2>bb<td>c<tr><td>d<td>eee<td>f</table>": (
        "stray\n\na  bb       c\n   d   eee  f"
    ),
    "<table><td>menu<td><table><td>x<td>y<tr><td>xxx<td>z</table></table>": "menu\n\nx    y\nxxx  z",
    "<p hidden>a<p style='DISPLAY: none'>b<p style='visibility:hidden'>c<i style='visibility:visible'>d</i>": "d",
    "<style>.ad,#x{display:none} @media print{p{display:none}}</style><p class='a ad'>a<p id=x>b<p>c": "c",
    "<style>P.a.b{display:none}</style><p class='b a'>no<p class=b>one<div class='a b'>two": "one\n\ntwo",
    "<style>.on{display:block} .off{display:none}</style><p class='off on'>no<p class=on>yes": "yes",
    "<style>#x{display:block} p.a{display:block} .a{display:none}</style><p class=a>1<div class=a id=x>2": "1\n\n2",
    "<style>.a{display:none!important} .b{display:none}</style><p class=a style=display:block>no"
    "<p class=b style=display:block>yes<p style='display:none ! important; display:block'>no": "yes",
    "<style media='print, Screen'>*{visibility:hidden} b{visibility:visible}</style><p>no<b>yes": "yes",
    "<style media=print>p{display:none}</style><style>nav p, p:hover, p[x], {display:none}</style><p>yes": "yes",
    "<style>b:not(:is(a), p, i), [x='a,p,b'], i + p, p >, i{display:none}</style><p>yes<i>no": "yes",
    "<style>nav p{display:none} p{display:block}</style><nav>one<div><p>no</div></nav><p>two": "one\n\ntwo",
    "<style>html > body > b, .a>i b{display:none}</style><b>no</b><p class=a><b>yes</b><i><i><b>no": "yes",
    "<style>[Data-Off], [state='a b']{display:none}</style><p data-off>no<p state='a b'>no<p state=a>yes": "yes",
    "<style>tbody>.a, table>tr{display:none}</style><table><tr class=a><td>n<td>o<tr><td>x<td>y": "x  y",
    "<style>@media screen{i{display:none} @media print{p{display:none}} b{display:none}} u{display:none}"
    "@media screen and (max-width:9px){p{display:none}}</style><p>yes<i>no</i><b>no</b><u>no": "yes",
    "<ol reversed><li>c<li>b<li>a</ol><ol type=A start=26><li>z<li>aa<li value=0>none</ol>": (
        "3. c\n2. b\n1. a\n\nZ. z\nAA. aa\n0. none"
    ),
    "<ol type=i start=1994><li>a<li value=4000>b</ol>": "mcmxciv. a\n4000. b",
    "<details><summary>shown</summary>no</details><details open>yes</details><dialog>no</dialog>": "shown\nyes",
    "<b><p>one</b>two</p>three</p>four<span style='display:block'>five</span>": "onetwo\n\nthree\n\nfour\nfive",
    "<svg><title/><path/></svg><span hidden><div>no</div></span>shown<input type=hidden value=no><a href='": "shown",
}


def extract_texts(spark, pages):
    text_df = extract_text(
        table(
            spark,
            [(n, html, "stale") for n, html in enumerate(pages)],
            "n int, html string, text string",
        )
    )
    assert text_df.columns == ["n", "text", *CONFLICTING_COLUMNS]
    return [row.text for row in sorted(text_df.collect())]


@pytest.fixture(scope="module")
def texts(spark):
    return dict(zip(CASES, extract_texts(spark, CASES)))


@pytest.mark.parametrize("html", CASES)
def test_extracted_text_matches_expected_layout(texts, html):
    assert texts[html] == CASES[html]


def test_random_malformed_html_does_not_drop_or_duplicate_visible_words(spark):
    rng = Random(13)
    tags = "p div b a ul ol li dl dd table tr td th tbody caption colgroup h1 h2 br pre select option span".split()
    pages = [
        "".join(
            rng.choice([f"<{tag}>", f"<{tag}>", f"</{tag}>", f" w{n} "])
            for n, tag in enumerate(rng.choices(tags, k=size))
        )
        for size in [60] * 1000 + [5000] * 5
    ]
    for html, text in zip(pages, extract_texts(spark, pages)):
        assert sorted(re.findall(r"w\d+", text)) == sorted(
            re.findall(r"w\d+", html)
        ), html


def test_deeply_nested_and_long_pages_are_not_truncated(spark):
    pages = [
        "<div>x" * 5000,
        "<p>x" * 50_000,
        "<table><td>x" * 2000,
        "<table>" + "<tr><td>x<td>y" * 5000,
        "<" * 10**5 + " x",
    ]
    pages.append(
        "<table>" + "<td colspan=99 rowspan=9999>x" * 2000 + "<tr><td>x" * 5000
    )
    assert [text.count("x") for text in extract_texts(spark, pages)] == [
        5000,
        50_000,
        2000,
        5000,
        1,
        7000,
    ]
    assert (
        extract_texts(spark, ["&#" + "9" * 5000 + ";"] * 2) == ["�"] * 2
        and extract_texts(spark, []) == []
    )


def test_long_selector_on_deeply_nested_page_does_not_backtrack(spark):
    pages = [
        f"<style>{ancestor} {'div ' * 30}{{display:none}}</style>" + "<div>x" * 500
        for ancestor in ("p", "body")
    ]
    assert [text.count("x") for text in extract_texts(spark, pages)] == [500, 29]


def test_sample_pages_preserve_all_body_words_in_order(spark, sample_data):
    text_by_page_id = {
        row.page_id: row.text
        for row in page_texts(spark, f"{sample_data}/sf0.01").collect()
    }
    for page in pq.read_table(sample_data / "sf0.01" / "pages.parquet").to_pylist():
        body = unescape(re.sub("<[^>]*>", " ", page["html"].partition("<body>")[2]))
        assert (
            re.sub(r"(?m)^\* ", "", text_by_page_id[page["page_id"]]).split()
            == body.split()
        )
