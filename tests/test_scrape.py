"""Test HTML parsing and scraping. All markup is synthetic, and much is deliberately malformed."""

from time import process_time

import pytest
from pyspark.sql.functions import count

from gleanery.jobs.forum.pages import (
    PAGE_SCHEMA,
    ForumSite,
    extract_articles,
    extract_search_results,
)
from gleanery.jobs.web_pages import extract_links, extract_table_rows
from gleanery.operators.markup import parse, parse_selector
from gleanery.operators.scrape import (
    LINES,
    LINK_TEXT,
    TEXT,
    Field,
    attribute_field,
    repeated_field,
    first,
    scrape,
    scrape_table,
    parse_table_rows,
    text_field_excluding,
)
from tests.samples import page
from tests.support import create_df, collect_sorted_tuples


def extract_texts(css, html, field=TEXT):
    """Return the value of `field` for each element matching the CSS selector."""
    return [
        value for (value,) in repeated_field(css, {"value": field}).read(parse(html))
    ]


def parse_table_grid(html):
    rows = [row[2:] for row in parse_table_rows(parse(html).first("table"))]
    return [
        (is_header, [text for text, width in runs for _ in range(width)])
        for is_header, runs in rows
    ]


@pytest.mark.parametrize(
    ("css", "expected"),
    [
        ("b", ["1", "2", "3"]),
        ("div b", ["1", "2"]),
        ("DIV > b", ["1"]),
        ("#top i>b", ["2"]),
        (".x.y", ["1"]),
        ("b[title]", ["3"]),
        (".X", []),
    ],
)
def test_selectors(css, expected):
    html = '<DIV id=top><b CLASS="y\nx">1</b><i><b class="x-y">2</b></i></div><b title>3</b>'
    assert extract_texts(css, html) == expected


@pytest.mark.parametrize("css", ["", "a, b", "a + b", "a:hover", "a[href=x]", "a >"])
def test_parse_selector_rejects_unsupported_syntax(css):
    with pytest.raises(ValueError, match="unsupported"):
        parse_selector(css)


def test_scripts_styles_and_comments_are_ignored():
    html = (
        "<p>a<script>x('<p>no</p>')</script><style>p{}</style><!-- <p>no --> &lt;b</p>"
    )
    assert extract_texts("p", html) == ["a <b"]
    assert extract_texts("p", html, LINES) == ["a\n<b"]


def test_unclosed_tags_close_with_parent_and_unmatched_end_tags_are_ignored():
    assert extract_texts("span", "<div><span>a</i>b<br/>c</div>d<span/>e<span>f") == [
        "abc",
        "",
        "f",
    ]
    nested_html = (
        "<html><body><div><html><body><p>a</body></html>b</div>c</body></html>"
    )
    assert extract_texts("div", nested_html) == ["ab"]


def test_parsing_continues_after_malformed_syntax():
    html = '<![odd[ x ]]><p title="a>b">1 < 2</p><p title="a>c">3'
    assert extract_texts("p", html, LINES) == ["1 < 2", "3"]


def test_unclosed_anchor_closes_at_next_anchor():
    assert extract_texts("a", "<p><a>1<b>2<a>3</b>4</p><a>5", LINK_TEXT) == [
        "12",
        "3",
        "5",
    ]


def test_attribute_extraction_and_text_exclusion():
    html = '<a href="1&amp;2" href=3><a href><a>'
    assert extract_texts("a", html, attribute_field("href")) == ["1&2", "", None]
    html = "<p>a <span>new<span>!</span></span>b <span>c</span></p>"
    assert extract_texts("p", html, text_field_excluding("span")) == ["a b c"]


def test_rowspan_and_colspan_repeat_cell_values():
    html = """<table><caption>c</caption>
        <tr><th rowspan=2>a</th><th colspan=2>b</th></tr>
        <tr><td>c</td><td rowspan=3 colspan=2>d</td></tr>
        <tr><td colspan=x>e</td><td colspan=0>f</td><td>g</td></tr>
        <tr><td>h</td></tr><tr></tr></table>"""
    expected = [
        (True, "abb"),
        (False, "acdd"),
        (False, "efddg"),
        (False, "hdd"),
        (True, ""),
    ]
    assert parse_table_grid(html) == [
        (is_header, list(cells)) for is_header, cells in expected
    ]


def test_large_colspan_is_fully_expanded_or_reported_as_error(spark):
    rows = [(n, f"<table class=t><tr><td colspan={n}>a<td>b") for n in (1200, 10**12)]
    pages_df = create_df(spark, "page_id bigint, html string", rows)
    wide_row, oversized_row = collect_sorted_tuples(
        extract_table_rows(pages_df, "page_id", "html", "t")
    )
    assert wide_row[3:] == (["a"] * 1200 + ["b"], None)
    assert "more cells" in oversized_row[-1]


def test_large_table_is_not_truncated(spark):
    html = "<table class=t><tr><td rowspan=7000 colspan=10000>a" + "<tr><td>b" * 6999
    pages_df = create_df(
        spark, "page_id bigint, html string", [(1, html), (2, "<p>no table")]
    )
    table_df = scrape_table(pages_df, "html", "table.t")
    assert collect_sorted_tuples(table_df.groupBy("page_id").agg(count("row_pos"))) == [
        (1, 7000),
        (2, 0),
    ]
    assert collect_sorted_tuples(table_df.filter("row_pos = 7000"), "cells") == [
        (["a"] * 10_000 + ["b"],)
    ]


def test_unmatched_tags_inside_unclosed_tags_parse_in_linear_time():
    def measure_parse_time(tag_count):
        start_time = process_time()
        parse("<div>" * tag_count + "</b><td>" * tag_count)
        return process_time() - start_time

    assert measure_parse_time(32_000) < 30 * measure_parse_time(4_000)


def test_nested_table_is_flattened_to_text_and_cell_end_tags_are_optional():
    html = "<table><tr><th>a<table><tr><td>b<td>c</table>d<th>e<tr><td>f</table>"
    assert parse_table_grid(html) == [(True, ["abcd", "e"]), (False, ["f"])]


def test_extraction_error_flags_only_affected_page(spark):
    pages_df = create_df(
        spark, "n int, html string", [(1, "<p>7"), (2, "<p>seven"), (3, None)]
    )
    number_field = first("p", Field(lambda element: int(TEXT.read(element)), "int"))
    rows = collect_sorted_tuples(
        scrape(pages_df, "html", {"number": number_field}), "n", "number", "error"
    )
    assert [(n, value, bool(error)) for n, value, error in rows] == [
        (1, 7, False),
        (2, None, True),
        (3, None, False),
    ]


def test_link_selector_and_table_class_are_configurable(spark):
    html = "<a href=1>a</a><nav><a href=2>b</a></nav><table class=own><tr><td> x&nbsp;\n y </table>"
    pages_df = create_df(spark, "page_id bigint, html string", [(1, html)])
    assert collect_sorted_tuples(extract_links(pages_df, "nav a")) == [
        (1, 1, "2", "b", None)
    ]
    table_df = extract_table_rows(pages_df, "page_id", "html", "own")
    assert collect_sorted_tuples(table_df) == [(1, 1, False, ["x y"], None)]


def test_forum_site_is_configurable(spark):
    site = ForumSite(
        address="https://other.example",
        active_pager="nav",
        item="li",
        item_link="a",
        title="h1",
    )
    rows = [
        page(1, "search", "<nav></nav><li><a href=/7></a></li>"),
        page(2, "post", "<h1> Hi "),
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, rows)
    assert collect_sorted_tuples(extract_search_results(pages_df, site), "url") == [
        ("https://other.example/7",)
    ]
    assert collect_sorted_tuples(
        extract_articles(pages_df, site), "title", "content", "like_count"
    ) == [("Hi", None, 0)]
