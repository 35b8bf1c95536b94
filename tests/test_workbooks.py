"""Tests for reading constituent workbooks. The corrupt files used here are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketworks.jobs import landing
from basketworks.operators import documents
from basketworks.plans.documents import theme_members, workbook_scan
from basketworks.sources import schemas
from basketworks.sources.workbooks import read_sheet
from tests.builders import day, make_df, make_member_workbook, workbook
from tests.compare import assert_rows
from tests.plain_workbooks import PARSED_HOLDINGS, sheet_cells

HEADER = {1: ["a", "b", "c", "d"]}
INVALID_FILES = {
    "empty": (b"", "unreadable"),
    "cut off": (make_member_workbook("1")[:-40], "unreadable"),
    "garbled": (
        make_member_workbook("1")[:60] + bytes(20) + make_member_workbook("1")[80:],
        "unreadable",
    ),
    "an error page": (b"<html>try again</html>", "unreadable"),
    "another sheet name": (workbook(HEADER, sheet_name="constituents"), "no_sheet"),
    "five columns": (
        workbook({**HEADER, 9: [None, None, None, None, "e"]}),
        "bad_layout",
    ),
    "three columns": (workbook({1: ["a", "b", "c", ""]}), "bad_layout"),
    "no cells": (workbook({}), "bad_layout"),
}
FLAGGED_UNION = f"SELECT *, false AS is_new FROM holdings UNION ALL SELECT *, true FROM ({PARSED_HOLDINGS})"
CODE_CELLS_QUERY = "SELECT DISTINCT col_c AS cell, split(cell, 'A')[2] AS code FROM sheet_cells WHERE row_no >= 8"
CELL_VALUE_STRATEGY = (
    st.none()
    | st.integers(0, 10**12)
    | st.text(st.characters(exclude_categories=["Cc", "Cs", "Cn"]))
)


@given(
    st.dictionaries(
        st.integers(2, 10**6),
        st.lists(CELL_VALUE_STRATEGY, min_size=4, max_size=4),
        max_size=5,
    ),
    st.sampled_from(["shared", "inline", "rich"]),
)
def test_round_trip_preserves_cell_values(rows, string_format):
    text_rows = {
        row_no: [None if value in (None, "") else str(value) for value in row]
        for row_no, row in (HEADER | rows).items()
    }
    expected = [(row_no, *row) for row_no, row in sorted(text_rows.items()) if any(row)]
    assert read_sheet(workbook(HEADER | rows, string_format)) == (expected, None)


def test_whole_numbers_are_read_as_integer_strings():
    assert read_sheet(workbook({1: [5930.0, 1e16, 0, 2.5]})) == (
        [(1, "5930", "1" + "0" * 16, "0", "2.5")],
        None,
    )


@pytest.mark.parametrize("case", INVALID_FILES)
def test_invalid_file_returns_error_and_no_rows(case):
    content, error = INVALID_FILES[case]
    assert read_sheet(content) == ([], error)


def test_holdings_keep_footnotes_and_duplicates_and_failed_themes_report_reason(spark):
    stock_row = ["s", "g", "A000001", "n"]
    valid_workbook = workbook(
        {
            **HEADER,
            7: stock_row,
            8: stock_row,
            9: stock_row,
            11: [None, None, 5930, None],
            20: ["footnote"],
        }
    )
    files = {
        "good": valid_workbook,
        "good (1)": valid_workbook,
        "broken": b"",
        "bare": make_member_workbook(),
    }
    themes_df = make_df(
        spark,
        schemas.THEMES,
        [(name, name, "workbook") for name in ("good", "broken", "bare", "a/b")],
    )
    landing_df = make_df(
        spark,
        schemas.WORKBOOKS,
        [(f"landing/{name}.xlsx", content) for name, content in files.items()],
    )
    current_df = documents.current_workbooks(themes_df, landing_df)
    as_of = day("2021-11-24")

    expected_rows = [("000001", "n", "s", "g")] * 2 + [
        (None, "0", None, "0"),
        (None, "0", "footnote", "0"),
    ]
    assert_rows(
        documents.workbook_holdings(current_df, as_of),
        [(as_of, "good", *row) for row in expected_rows],
    )
    assert_rows(
        documents.get_failed_themes(current_df),
        [("broken", "unreadable"), ("bare", "no_members"), ("a/b", "missing")],
    )


def test_directory_scan_matches_table_scan_format(spark, tmp_path):
    (tmp_path / "게임 & 5G+ (1) 100%.xlsx").write_bytes(workbook(HEADER))
    (tmp_path / "빈 a+b%20.xlsx").write_bytes(b"")
    assert_rows(
        workbook_scan(spark, "unused", workbook_dir=str(tmp_path)).select(
            "path", "row_no", "col_d", "error"
        ),
        [
            ("landing/게임 & 5G+ (1) 100%.xlsx", 1, "d", None),
            ("landing/빈 a+b%20.xlsx", 0, None, "unreadable"),
        ],
    )
