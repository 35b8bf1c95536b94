"""Tests for consecutive nightly workbook loads and the weights used to compute a single day's returns."""

import pytest

from basketworks.jobs import workbook_loads
from basketworks.plans.inputs_sql import CAP_SERIES
from basketworks.sinks.tables import AppendTable
from tests.builders import (
    day,
    make_timestamp,
    make_member_workbook,
    make_price_rows,
    report,
    workbook,
    write_market_data,
)
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.plain_workbooks import sheet_cells

THURSDAY, FRIDAY, SUNDAY, MONDAY = (day(f"2021-11-{n}") for n in (18, 19, 21, 22))
DOWNLOADS = [
    ("a", THURSDAY, 8, make_member_workbook("1")),
    ("a", FRIDAY, 23.9, make_member_workbook(*"122")),
    ("a", FRIDAY, 8, make_member_workbook("3")),
    ("a", SUNDAY, 8, make_member_workbook("1")),
    ("a", MONDAY, 0, make_member_workbook("2")),
    ("b", FRIDAY, 8, make_member_workbook("1")),
    ("b", FRIDAY, 8, b""),
    ("c", FRIDAY, 8, make_member_workbook(*"13")),
    ("c", MONDAY, 8, make_member_workbook("9")),
]
EXPECTED_LOG = [
    (FRIDAY, "a", 1, "ok", 3, 2, 0.025),
    (FRIDAY, "b", 6, "unreadable", 0, 0, None),
    (FRIDAY, "c", 7, "no_base", 2, 2, None),
    (MONDAY, "a", 4, "ok", 1, 1, 1.0),
    (MONDAY, "b", None, "missing", 0, 0, None),
    (MONDAY, "c", 8, "no_members", 1, 0, None),
]


@pytest.fixture
def market(tmp_path):
    rows = [
        ["s", "g", "A2", "first"],
        ["t", "g", "A2", "second"],
        [None, None, "A3"],
        ["s", "g", "A9", "x"],
        ["note"],
    ]
    return write_market_data(
        tmp_path / "data",
        trading_days=[(THURSDAY,), (FRIDAY,), (MONDAY,)],
        themes=[(theme, theme, "workbook") for theme in "abc"],
        workbooks=[
            ("landing/a.xlsx", workbook(dict(enumerate(rows, 8)))),
            ("landing/b.xlsx", make_member_workbook("1")),
        ],
        workbook_downloads=[
            (i, f"landing/{theme}.xlsx", make_timestamp(date, hour), content)
            for i, (theme, date, hour, content) in enumerate(DOWNLOADS)
        ],
        holdings=[(FRIDAY, theme, "old", None, None, None) for theme in "ab"],
        prices=make_price_rows(
            "123",
            {
                str(THURSDAY): [100, 50, None],
                str(FRIDAY): [110, 40, 10],
                str(MONDAY): [9, 80, 5],
            },
        ),
        market_snapshots=[
            report(code, date, 100 if code == "2" else 300)
            for code in "123"
            for date in (FRIDAY, MONDAY)
        ],
        stored_returns=[(THURSDAY, "a", None)],
    )


def test_consecutive_loads_match_reference_sql_on_sample_data(spark, sample_dir):
    sql = f"""
        WITH downloads AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS last_update FROM workbook_downloads),
        runs AS (
            SELECT DISTINCT last_update FROM downloads
            WHERE last_update IN (FROM trading_days) AND last_update > (SELECT max(last_update) FROM stored_returns)),
        files AS (
            SELECT last_update, theme, first(download_id ORDER BY fetched_at DESC, download_id DESC) AS download_id
            FROM (SELECT *, 'landing/' || theme || '.xlsx' AS path FROM runs, themes WHERE origin = 'workbook')
            LEFT JOIN downloads USING (last_update, path) GROUP BY ALL),
        sheets AS (SELECT *, string_split(col_c, 'A')[2] AS code FROM files LEFT JOIN cells USING (download_id)),
        holdings AS (SELECT last_update, theme, if(row_no >= 8, code, NULL) AS code FROM sheets), {CAP_SERIES}
        SELECT last_update, s.theme, download_id,
               if(download_id IS NULL, 'missing', coalesce(error, status, 'no_members')) AS status,
               count(*) FILTER (row_no >= 8) AS n_archived, coalesce(n_members, 0) AS n_members, rtn
        FROM sheets s LEFT JOIN cap_series c ON c.theme = s.theme AND trade_date = last_update GROUP BY ALL"""
    expected = run_sql(
        sql,
        sample_dir,
        cells=sheet_cells(sample_dir, "workbook_downloads", "download_id"),
    )
    assert_same_table(workbook_loads.consecutive_load_job(spark, sample_dir), expected)


def test_weights_keep_first_row_per_code_and_log_dropped_codes(spark, market, tmp_path):
    output_dir = str(tmp_path / "output")
    assert (
        workbook_loads.workbook_weights_job(spark, market, output_dir, FRIDAY).count()
        == 3
    )
    weights = workbook_loads.workbook_weights_job(
        spark, market, output_dir, FRIDAY, themes=["a"]
    )
    assert_rows(
        weights.select(
            "code", "name", "sector", "industry_group", "market_cap", "weight", "ret"
        ),
        [
            ("2", "first", "s", "g", 100, 0.25, -0.2),
            ("3", "0", None, "0", 300, 0.75, None),
        ],
    )
    dropped_df = AppendTable(spark, output_dir, workbook_loads.DROPPED_CODES).read()
    assert_rows(
        dropped_df, [(FRIDAY, "a", "9", "no_market_cap"), (FRIDAY, "a", "", "no_code")]
    )
