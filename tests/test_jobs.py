"""Test the jobs' side outputs, failure recovery and idempotency."""

import pytest

from basketworks.jobs import closes, landing, series, studies
from basketworks.plans.baskets_sql import EQUAL_WEIGHTED_SERIES
from basketworks.sinks.folders import read_published
from basketworks.sinks.tables import AppendTable
from basketworks.sources import schemas
from tests.builders import (
    make_edge_case_tables,
    day,
    make_df,
    make_timestamp,
    listed,
    page,
    price,
    make_price_rows,
    report,
    write_market_data,
)
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.faults import InjectedFailure, stop_midway

JANUARY = day("2021-01-29")
FEBRUARY = day("2021-02-26")
MARCH = day("2021-03-31")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def market(tmp_path):
    pages = {
        "up": page("a(1)", "a(1)", "b(2)", "delisted(9)", "no code"),
        "down": page("c(3)"),
        "moved": "<p>",
    }
    closes_by_date = {
        "2021-01-29": [100, 100, 100],
        "2021-02-26": [130, 110, 90],
        "2021-03-31": [130, 132, 45],
    }
    return write_market_data(
        tmp_path / "data",
        themes=[(theme, theme, "page") for theme in pages],
        theme_pages=[
            (i, theme, make_timestamp(MARCH), 200, html)
            for i, (theme, html) in enumerate(pages.items())
        ],
        listing=[listed(code, f"name {code}") for code in "1234"],
        prices=[
            *make_price_rows("123", closes_by_date),
            price("1", FEBRUARY, 0.0, 9),
            price("2", FEBRUARY, None, 9),
        ],
        market_snapshots=[
            report("1", JANUARY, 5),
            report("1", JANUARY, 5),
            report("1", MARCH, None),
        ],
        members=[("T", code) for code in ("1", "1", "4", "9", "", None)],
    )


def test_series_job_quarantines_invalid_rows_and_rerun_replaces_output(
    spark, market, output
):
    studies.theme_series_job(spark, market, output)
    studies.theme_series_job(spark, market, output, start=FEBRUARY)
    assert_rows(
        read_published(spark, f"{output}/theme_series").drop("cum_ret"),
        [
            ("up", FEBRUARY, 2, 0.0),
            ("up", MARCH, 2, 0.1),
            ("down", FEBRUARY, 1, 0.0),
            ("down", MARCH, 1, -0.5),
        ],
    )
    assert_rows(
        read_published(spark, f"{output}/page_quarantine").select(
            "theme", "code", "reason"
        ),
        [("moved", None, "no_table"), ("up", "9", "unlisted"), ("up", "", "no_code")],
    )


def test_studies_filter_to_single_theme(spark, market, output):
    performance_df = studies.constituent_performance_job(
        spark, market, output, end=FEBRUARY, themes=["down"]
    )
    assert_rows(
        performance_df.select("code", "trade_date", "cum_ret"),
        [("3", JANUARY, 0.0), ("3", FEBRUARY, -0.1)],
    )
    assert set(read_published(spark, f"{output}/constituents").columns) == {
        "theme",
        *schemas.LISTING.names,
    }
    matrix_df = studies.rank_month_matrix(
        spark, market, output, JANUARY, MARCH, n_picks=1, themes=["up"]
    )
    assert matrix_df.columns[2:] == [
        "name_202102",
        "name_202103",
        "ret_202102",
        "ret_202103",
    ]
    assert_rows(matrix_df, [("up", 1, "name 1", "name 2", 0.3, 0.2)])


def test_backtest_applies_parameters_and_writes_signal_and_holdings(
    spark, market, output
):
    backtest_df = studies.momentum_backtest_job(
        spark, market, output, lookback=2, top_n=1, benchmark="3"
    )
    assert_rows(
        backtest_df,
        [
            (JANUARY, 0, 0.0, 0.0, 0.0),
            (FEBRUARY, 0, 0.0, 0.0, -0.1),
            (MARCH, 1, 0.1, 0.1, -0.55),
        ],
    )
    for table, date_col in (
        ("monthly_signal", "month_end"),
        ("daily_holdings", "trade_date"),
    ):
        held_df = read_published(spark, f"{output}/{table}").filter("held = 1")
        assert_rows(held_df.select(date_col, "theme"), [(MARCH, "up")])


def test_price_scan_filters_by_date_and_code_and_quarantines_invalid_prices(
    spark, market, output
):
    scanned_df = landing.price_scan(
        spark, market, output, FEBRUARY, FEBRUARY, ["1", "3"]
    )
    assert_rows(
        scanned_df.select("code", "close", "n_unusable"),
        [("1", 130.0, 1), ("3", 90.0, 0)],
    )
    assert_rows(
        read_published(spark, f"{output}/unusable_prices").select("code", "reason"),
        [("1", "not_positive")],
    )


def test_snapshot_scan_deduplicates_and_partitions_by_trade_date(spark, market, output):
    landing.snapshot_scan(spark, market, output, end=JANUARY)
    landed_df = landing.snapshot_scan(spark, market, output)
    assert_rows(
        landed_df.select("trade_date", "marketcap", "usable"),
        [(JANUARY, 5, True), (MARCH, None, False)],
    )
    assert (
        spark.read.parquet(f"{output}/market_reports/trade_date={JANUARY}").count() == 1
    )


def test_member_validation_separates_listed_and_rejected_members(spark, market, output):
    landing.member_validation(spark, market, output)
    listed_df, rejected_df = (
        read_published(spark, f"{output}/{name}_members")
        for name in ("listed", "rejected")
    )
    assert_rows(
        listed_df.select("code", "n_rows", "verdict"),
        [("1", 2, "ok"), ("4", 1, "unpriced")],
    )
    assert_rows(
        rejected_df.select("code", "n_rows", "verdict"),
        [("9", 1, "unlisted"), ("", 2, "no_code")],
    )


def test_merge_deliveries_recovers_from_failure_and_is_idempotent(spark, output):
    closes.merge_deliveries(
        make_df(spark, schemas.PRICES, [price(code, MARCH, 10.0) for code in "abc"]),
        output,
    )
    updates = [
        price("a", MARCH, 9.0, 9),
        price("b", MARCH, 11.0, 7),
        price("c", MARCH, 0.0, 9),
        price("d", JANUARY, 1.0),
    ]
    with stop_midway("closes"), pytest.raises(InjectedFailure):
        closes.merge_deliveries(make_df(spark, schemas.PRICES, updates), output)
    for _ in range(2):
        merged_df = closes.merge_deliveries(
            make_df(spark, schemas.PRICES, updates), output
        )
        assert_rows(
            merged_df.select("code", "close"),
            [("a", 9.0), ("b", 10.0), ("c", 10.0), ("d", 1.0)],
        )
    rejected_df = AppendTable(spark, output, closes.REJECTED_DELIVERIES).read()
    assert_rows(rejected_df.select("code", "reason"), [("c", "not_positive")])


def test_extend_series_is_incremental_recoverable_and_idempotent(
    spark, tmp_path, awkward_dir, output
):
    tables = make_edge_case_tables()
    first_cutoff = day("2021-02-10")
    second_cutoff = day("2021-09-01")
    recent_prices = [row for row in tables["prices"] if row[1] > first_cutoff]
    recent_dir = write_market_data(
        tmp_path / "recent", **tables | {"prices": recent_prices}
    )

    series.extend_series(spark, awkward_dir, output, first_cutoff)
    series.extend_series(spark, recent_dir, output, first_cutoff)
    with stop_midway(series.SERIES.name), pytest.raises(InjectedFailure):
        series.extend_series(spark, recent_dir, output, second_cutoff)
    series.extend_series(spark, recent_dir, output, second_cutoff)
    extended_df = series.extend_series(spark, recent_dir, output)

    expected_sql = f"""
        SELECT * EXCLUDE n_members, 1 + (trade_date > '{first_cutoff}')::INT + (trade_date > '{second_cutoff}')::INT AS run_no
        FROM ({EQUAL_WEIGHTED_SERIES})"""
    assert_same_table(extended_df, run_sql(expected_sql, awkward_dir))


def test_first_run_with_no_closes_still_increments_run_number(spark, market, output):
    extended_df = series.series_extend_job(
        spark, market, output, first_through=day("2020-12-31"), through=FEBRUARY
    )
    assert_rows(
        extended_df.select("trade_date", "cum_ret", "run_no"),
        [(JANUARY, 0.0, 2), (FEBRUARY, 0.15, 2)],
    )
