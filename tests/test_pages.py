"""Tests for parsing theme pages. All HTML here, including the malformed cases, is synthetic."""

from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketworks.operators import documents
from basketworks.sources import schemas
from basketworks.sources.pages import parse_first_column
from basketworks.sources.tables import MarketData
from basketworks.streaming.documents import MembershipChangeStream
from tests.builders import day, make_df, make_timestamp, page
from tests.compare import assert_rows

FRAGMENTS = "<table> </table> <tr> </tr> <td> </td> <td <tbody> <caption> <!-- <script> > ' = a".split()
MARKUP_CASES = {
    "no table": ("<p>a</p><tr><td>b", []),
    "later tables": ("<table><tr><td>a</table><table><tr><td>b</table>", ["a"]),
    "empty first table": ("<table></table><table><tr><td>b</table>", []),
    "case and omitted end tags": ("<TABLE><TR><TD>a<TD>x<tR><th>b<td>y", ["a", "b"]),
    "implied row": ("<table><td>a</td><td>x</td></tr><td>b</table>", ["a", "b"]),
    "empty and absent cells": (
        "<table><tr><td></td><td>x<tr></tr><tr><td> </table>",
        ["", "", ""],
    ),
    "comments": (
        "<!-- <table><tr><td>x --><!--><table><tr><td>a<!-- <tr> -->b</table>",
        ["ab"],
    ),
    "scripts": (
        "<script>'<table><td>x'</SCRIPT ><table><tr><td>a<style>td{}</style></table>",
        ["a"],
    ),
    "title": ("<title><table></title><table><tr><td>a", ["a"]),
    "attributes": ("""<table><tr><td><a title="q>7" x='>8' y=9>a</a></table>""", ["a"]),
    "line breaks and white space": (
        "<table><tr><td>\n a<br>b&nbsp;\t<BR/>c<b>d</b> </table>",
        ["a b cd"],
    ),
    "entities": (
        "<table><tr><td>&#40;1&#x29;&amp;lt;&lt;td&gt; 1 < 2",
        ["(1)&lt;<td> 1 < 2"],
    ),
    "row span": ("<table><tr><td rowspan=2>a<td>x<tr><td>y<tr><td>b", ["a", "a", "b"]),
    "row span elsewhere": (
        "<table><tr><td title='rowspan=2'>a<td rowspan='2'>x<tr><td>b",
        ["a", "b"],
    ),
    "row span past the end": (
        '<table><tr><td ROWSPAN="9">a<tr><td>y</table>',
        ["a", "a"],
    ),
    "row span of a group": (
        "<table><tbody><tr><td rowspan=0>a<tr><td>y<tbody><tr><td>b",
        ["a", "a", "b"],
    ),
    "nested table beside": (
        "<table><tr><td>a<td><table><tr><td>x<tr><td>y</table><tr><td>b",
        ["a", "b"],
    ),
    "nested table inside": (
        "<table><tr><td>a<table><tr><td>x</td></tr></table>z<tr><td>b",
        ["axz", "b"],
    ),
    "unclosed table": ("<table><tr><td>a</td></tr><table><tr><td>x</table>", ["a"]),
    "caption": ("<table><caption>x</caption><tr><td>a</td>y</tr></table>", ["a"]),
    "cut off in a tag": ("<table><tr><td>a<a href='1", ["a"]),
}


@pytest.mark.parametrize("case", MARKUP_CASES)
def test_parse_first_column(case):
    html, expected = MARKUP_CASES[case]
    assert parse_first_column(html) == expected


@given(st.lists(st.text(st.characters(exclude_categories=["Cc", "Cs"]))))
def test_escaped_text_round_trips_with_normalized_whitespace(cells):
    html = "<table>" + "".join(f"<tr><td>{escape(cell)}<td>x" for cell in cells)
    assert parse_first_column(html) == [" ".join(cell.split()) for cell in cells]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parser_does_not_raise_on_arbitrary_markup(fragments):
    assert all(isinstance(cell, str) for cell in parse_first_column("".join(fragments)))


def test_uses_latest_fetch_and_reports_failure_reasons(spark):
    earlier_ts = make_timestamp(day("2021-11-24"))
    later_ts = make_timestamp(day("2021-11-25"))
    fetches = [
        (9, "ok", earlier_ts, 200, page("old(000009)")),
        (1, "ok", later_ts, 200, page("tied(000008)")),
        (2, "ok", later_ts, 200, page("7Q(000001)", "none", "7Q(000001)")),
        (3, "down", earlier_ts, 200, page("a(000001)")),
        (4, "down", later_ts, 503, page("a(000001)")),
        (5, "timeout", later_ts, None, None),
        (6, "prose", later_ts, 200, "<p>moved</p>"),
        (7, "bare", later_ts, 200, page()),
        (8, "uncataloged", later_ts, 200, page("a(000001)")),
    ]
    theme_names = ["ok", "ok", "down", "timeout", "prose", "bare", "never"]
    themes_df = make_df(
        spark,
        schemas.THEMES,
        [(str(i), name, "page") for i, name in enumerate(theme_names)],
    )
    pages_df = documents.current_pages(
        themes_df, make_df(spark, schemas.THEME_PAGES, fetches)
    )

    assert_rows(
        documents.page_members(pages_df),
        [("ok", 1, "7000001"), ("ok", 2, ""), ("ok", 3, "7000001")],
    )
    assert_rows(
        documents.get_failed_themes(pages_df),
        [
            ("down", 503, "bad_status"),
            ("timeout", None, "bad_status"),
            ("prose", 200, "no_table"),
            ("bare", 200, "no_members"),
            ("never", None, "missing"),
        ],
    )


def test_malformed_pages_do_not_fail_batch_or_stream(spark, tmp_path):
    bodies = {
        "good": page("a(000001)").encode(),
        "other encoding": page("게임(000002)").encode("euc-kr"),
        "long reference": page("REF(000003)")
        .replace("REF", f"&#{'9' * 5000};")
        .encode(),
        "noise": bytes(range(128, 256)),
    }
    rows = [
        (i, theme, make_timestamp(day("2021-11-24")), 200, body)
        for i, (theme, body) in enumerate(bodies.items())
    ]
    raw_df = make_df(
        spark,
        "fetch_id long, theme string, fetched_at timestamp, status int, html binary",
        rows,
    )
    raw_df.withColumn("html", raw_df["html"].cast("string")).write.parquet(
        f"{tmp_path}/landing"
    )
    themes_df = make_df(
        spark, schemas.THEMES, [(theme, theme, "page") for theme in bodies]
    )
    expected = [
        ("good", "000001"),
        ("other encoding", "000002"),
        ("long reference", "000003"),
    ]

    pages_df = documents.current_pages(
        themes_df, spark.read.parquet(f"{tmp_path}/landing")
    )
    assert_rows(documents.page_members(pages_df).drop("position"), expected)
    assert_rows(documents.get_failed_themes(pages_df), [("noise", 200, "no_table")])
    stream = MembershipChangeStream(MarketData(spark, "unused"), f"{tmp_path}/output")
    stream.start(stream.deliveries(f"{tmp_path}/landing")).awaitTermination()
    assert_rows(stream.result().select("theme", "code"), expected)
