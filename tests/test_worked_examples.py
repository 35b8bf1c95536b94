"""Tests for error-prone business rules, using examples small enough to verify by hand."""

import pytest

from basketworks.operators import (
    cap_weight,
    constituents,
    equal_weight,
    exposure,
    momentum,
    picks,
    prices,
)
from basketworks.operators.trading_calendar import create_day_table, with_trading_days
from basketworks.sources import schemas
from tests.builders import day, make_df, price, make_price_rows, report
from tests.compare import assert_rows

FRIDAY = day("2021-11-19")
MONDAY = day("2021-11-22")
VALIDITY_PERIOD_SCHEMA = "theme string, code string, valid_from date, valid_to date"


def basket(spark, codes):
    return make_df(spark, schemas.MEMBERS, [("T", code) for code in codes])


def test_deduplication_keeps_latest_valid_price_and_breaks_ties_by_highest_close(spark):
    price_updates = [
        (9.0, 1),
        (4.0, 2),
        (5.0, 2),
        (5.0, 2),
        (float("nan"), 3),
        (0.0, 4),
        (None, 5),
    ]
    rows = [price("A", FRIDAY, close, hours) for close, hours in price_updates] + [
        price("B", FRIDAY, -1.0)
    ]
    closes = prices.audit_closes(make_df(spark, schemas.PRICES, rows))
    assert_rows(
        closes.select("code", "close", "n_rows", "n_unusable"), [("A", 5.0, 7, 3)]
    )


def test_equal_weighted_series_handles_price_gap_and_late_listing(spark):
    closes_by_date = {
        "2021-01-04": [100, 200, None],
        "2021-01-05": [130, None, None],
        "2021-01-06": [130, 260, 50],
        "2021-01-07": [65, 260, 60],
    }
    members = basket(spark, "ABC")
    closes = prices.clean_closes(
        make_df(spark, schemas.PRICES, make_price_rows("ABC", closes_by_date))
    )

    series = equal_weight.theme_series(members, closes).selectExpr(
        "day(trade_date)", "n_members", "ret", "cum_ret"
    )
    assert_rows(
        series,
        [(4, 3, 0.0, 0.0), (5, 3, 0.1, 0.1), (6, 3, 0.1, 0.21), (7, 3, -0.1, 0.089)],
    )
    last_day_df = constituents.build_aligned_panel(members, closes).filter(
        "trade_date = '2021-01-07'"
    )
    assert_rows(
        last_day_df.select("code", "cum_ret"), [("A", -0.35), ("B", 0.3), ("C", 0.2)]
    )


@pytest.mark.parametrize(
    ("friday", "monday", "status", "rtn"),
    [
        ([100, 50, 10], [110, 40, 20], "ok", 0.025),
        ([100, 50, None], [110, None, 20], "ok", 0.075),
        ([100, None, 10], [110, 40, 20], "no_base", None),
        ([100, 50, 10], [None, None, 20], "no_close", None),
    ],
)
def test_cap_weighted_return_handles_missing_closes(spark, friday, monday, status, rtn):
    closes_by_date = {
        "2021-11-19": friday,
        "2021-11-21": [1, 1, 1],
        "2021-11-22": monday,
    }
    closes = prices.clean_closes(
        make_df(spark, schemas.PRICES, make_price_rows("ABC", closes_by_date))
    )
    snapshot_rows = [
        report("A", MONDAY, 300),
        report("B", MONDAY, 100),
        report("B", MONDAY, 100),
        report("C", MONDAY, 0),
    ]
    stock_returns = cap_weight.stock_moves(
        make_df(spark, schemas.MARKET_SNAPSHOTS, snapshot_rows),
        closes,
        [FRIDAY, MONDAY],
    )
    membership_periods = make_df(
        spark, VALIDITY_PERIOD_SCHEMA, [("T", code, FRIDAY, None) for code in "ABC"]
    )
    assert_rows(
        cap_weight.theme_returns(membership_periods, stock_returns),
        [("T", MONDAY, 2, status, rtn)],
    )


@pytest.mark.parametrize(
    ("caps", "weights"),
    [
        ([20, 20, 20, 20, 20], [0.2] * 5),
        ([60, 20, 8, 8, 4], [0.25, 0.25, 0.2, 0.2, 0.1]),
        ([9 * 10**18, 9 * 10**18, 3, 2, 1], [0.25, 0.25, 0.25, 1 / 6, 1 / 12]),
        ([90, 9, 1], [1 / 3] * 3),
    ],
)
def test_redistributing_excess_weight_can_push_next_member_over_weight_cap(
    spark, caps, weights
):
    membership_periods = make_df(
        spark,
        VALIDITY_PERIOD_SCHEMA,
        [("T", str(i), FRIDAY, None) for i in range(len(caps))],
    )
    snapshots = make_df(
        spark,
        schemas.MARKET_SNAPSHOTS,
        [report(str(i), FRIDAY, cap) for i, cap in enumerate(caps)],
    )
    capped_weights = exposure.compute_capped_weights(
        membership_periods, snapshots, create_day_table(spark, [FRIDAY])
    )
    assert_rows(
        capped_weights.select("code", "weight"),
        [(str(i), weight) for i, weight in enumerate(weights)],
    )


def test_missing_month_end_close_gives_zero_returns_for_two_months(spark):
    closes_by_date = {
        "2021-01-29": [100, 100, 100],
        "2021-02-25": [105, 150, 100],
        "2021-02-26": [110, None, 90],
        "2021-03-31": [121, 300, 108],
    }
    month_closes = prices.month_closes(
        make_df(spark, schemas.PRICES, make_price_rows("ABC", closes_by_date))
    )
    top_two = picks.top_picks(
        picks.monthly_returns(basket(spark, "ABC"), month_closes), 2
    )
    assert_rows(
        top_two.selectExpr("month(month_end)", "position", "code", "ret"),
        [(2, 1, "A", 0.1), (2, 2, "B", 0.0), (3, 1, "C", 0.2), (3, 2, "A", 0.1)],
    )


def test_buffered_pick_is_held_until_rank_falls_outside_buffer(spark):
    rankings = {
        "2021-01-29": "ABC",
        "2021-02-26": "BAC",
        "2021-03-31": "CBA",
        "2021-04-30": "ACB",
    }
    rows = [
        ("T", day(month_end), code, -rank)
        for month_end, codes in rankings.items()
        for rank, code in enumerate(codes)
    ]
    buffered_picks = picks.select_buffered_picks(
        make_df(spark, "theme string, month_end date, code string, ret double", rows),
        1,
        2,
    )
    assert_rows(
        buffered_picks.selectExpr(
            "month(month_end)", "code", "position", "months_held"
        ),
        [(1, "A", 1, 1), (2, "A", 2, 2), (3, "C", 1, 1), (4, "C", 2, 2)],
    )


def test_momentum_ranks_by_cumulative_return_difference_and_holds_next_month(spark):
    """Ranking by period return instead would hold Y and Z in March."""
    month_ends = ["2021-01-29", "2021-02-26", "2021-03-31", "2021-04-30"]
    rows = []
    for theme, returns in {
        "X": [1.0, 0.1, 0, 0.02],
        "Y": [0, 0.15, 0.1, 0.04],
        "Z": [0.1, 0.15, -0.1, 0.06],
    }.items():
        index_level = 1
        for month_end, ret in zip(month_ends, returns, strict=True):
            index_level *= 1 + ret
            rows.append((theme, day(month_end), ret, index_level - 1))
    series = make_df(
        spark, "theme string, trade_date date, ret double, cum_ret double", rows
    )
    rotation = momentum.Rotation(momentum.SeriesHistory(series))
    benchmark_closes = {
        "2021-01-28": [100],
        "2021-02-26": [110],
        "2021-03-31": [99],
        "2021-04-30": [99],
    }
    comparison_df = rotation.against_benchmark(
        prices.clean_closes(
            make_df(spark, schemas.PRICES, make_price_rows("F", benchmark_closes))
        )
    )

    held_themes = (
        rotation.signal().filter("held = 1").selectExpr("month(month_end)", "theme")
    )
    assert_rows(
        held_themes, [(2, "X"), (2, "Z"), (3, "X"), (3, "Z"), (4, "X"), (4, "Y")]
    )
    assert_rows(
        comparison_df,
        [
            (day("2021-01-28"), None, None, None, 0.0),
            (day("2021-01-29"), 0, 0.0, 0.0, None),
            (day("2021-02-26"), 2, 0.125, 0.125, 0.1),
            (day("2021-03-31"), 2, -0.05, 0.06875, -0.01),
            (day("2021-04-30"), 2, 0.03, 0.1008125, -0.01),
        ],
    )


def test_trading_calendar_lookback_is_limited_to_one_week(spark):
    dates_df = make_df(
        spark, "asked date", [(day(f"2021-11-{n}"),) for n in (19, 21, 22, 29, 30)]
    )
    result_df = with_trading_days(
        dates_df, create_day_table(spark, [FRIDAY, MONDAY]), "asked"
    )
    assert_rows(
        result_df.selectExpr(
            "day(asked)", "asof_day", "previous_day", "is_trading_day"
        ),
        [
            (19, FRIDAY, None, True),
            (21, FRIDAY, FRIDAY, False),
            (22, MONDAY, FRIDAY, True),
            (29, MONDAY, MONDAY, False),
            (30, None, MONDAY, False),
        ],
    )
