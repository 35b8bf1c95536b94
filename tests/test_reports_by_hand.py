"""Check reports against hand-computed results on three small synthetic datasets."""

import math
from datetime import timedelta

import pytest

from basketworks.jobs import series, watchlists
from basketworks.operators import performance
from basketworks.plans import baskets, quality, rotation, study_steps, weights
from basketworks.plans.inputs import Inputs, Scope
from basketworks.sinks.folders import read_published
from basketworks.sources import schemas
from tests.builders import (
    day,
    make_df,
    listed,
    price,
    make_price_rows,
    write_market_data,
)
from tests.compare import assert_rows

JAN, FEB, MAR, APR = MONTH_ENDS = [
    day(f"2021-{month_day}") for month_day in ("01-28", "02-26", "03-29", "04-29")
]
MON, TUE, WED = WEEK = [day("2021-11-22") + timedelta(days=n) for n in range(3)]
ANNUALIZATION_FACTOR = math.sqrt(252)


@pytest.fixture(scope="module")
def monthly(tmp_path_factory):
    """Monthly closes with a flat benchmark. Returns: a (0, 1, -0.5, 1), b (0, -0.2, missing, 0), c (0, 0.1, 0.1, 0.1)."""
    closes = [
        [100, 100, 100, None, 7],
        [200, 80, 120, None, 7],
        [100, None, 144, 50, 7],
        [200, 80, 144, 60, 7],
    ]
    return write_market_data(
        tmp_path_factory.mktemp("monthly"),
        trading_days=[(date,) for date in MONTH_ENDS],
        themes=[(theme, theme, "manual") for theme in "abc"],
        listing=[listed("A", "Alpha"), *map(listed, "BCD")],
        members=[("a", "A"), ("b", "B"), ("c", "C"), ("c", "D")],
        prices=make_price_rows(
            [*"ABCD", "000000"], dict(zip(map(str, MONTH_ENDS), closes))
        ),
    )


@pytest.fixture(scope="module")
def weekly(tmp_path_factory):
    """Theme T holds A and B, then A and C from Wednesday. Theme U holds A until a rebalance with no constituents."""
    closes = [[10, 10, 10], [11, 8, 10], [11, 8, 15]]
    snapshots = {
        "A": [(100, 10), (300, 10), (100, 0)],
        "B": [(100, 30), (100, 10), (0, 0)],
        "C": [(100, 60)] * 3,
    }
    holdings = [
        (MON, "T", "A", "x"),
        (MON, "T", "B", None),
        (WED, "T", "A", "x"),
        (WED, "T", "C", "x"),
    ]
    holdings += [(MON, "U", "A", "x"), (TUE, "U", None, None)]
    return write_market_data(
        tmp_path_factory.mktemp("weekly"),
        trading_days=[(date,) for date in WEEK],
        listing=[listed("A", sector="x"), listed("C", sector="x")],
        holdings=[
            (date, theme, code, None, sector, "g")
            for date, theme, code, sector in holdings
        ],
        prices=make_price_rows("ABC", dict(zip(map(str, WEEK), closes))),
        market_snapshots=[
            (code, date, 1.0, cap, 1, value, 1)
            for code in snapshots
            for date, (cap, value) in zip(WEEK, snapshots[code])
        ],
    )


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    """A's Tuesday close is corrected a day late, A splits on Wednesday, and B stops trading."""
    feed = make_price_rows(
        "AB", {str(MON): [10, 5], str(TUE): [99, None], str(WED): [12, None]}
    )
    return write_market_data(
        tmp_path_factory.mktemp("faulty"),
        trading_days=[(date,) for date in WEEK],
        listing=[listed("A")],
        members=[("T", "A")],
        holdings=[(MON, theme, "A", None, None, None) for theme in "TU"],
        prices=[*feed, price("A", TUE, 12.0, hours=30)],
        market_snapshots=[
            ("A", MON, 20.0, 200, 1, 1, 10),
            ("A", WED, 12.0, 240, 1, 1, 20),
        ],
        stored_returns=[(TUE, "T", None), (TUE, "retired", 0.1)],
    )


def stdev(*values: float) -> float:
    mean = sum(values) / len(values)
    return math.sqrt(sum((value - mean) ** 2 for value in values) / (len(values) - 1))


# Each case is (report, row filter, selected columns, expected rows).
# All three themes tie in January with an average rank of 2, so February holds all of them at a weight of 0.5 each.
MONTHLY_CASES = [
    (
        baskets.theme_scorecard,
        "theme = 'a'",
        "*",
        [
            (
                "a",
                3,
                1.0,
                stdev(1, -0.5, 1) * ANNUALIZATION_FACTOR,
                0.5 * ANNUALIZATION_FACTOR / stdev(1, -0.5, 1),
                -0.5,
                None,
            )
        ],
    ),
    (
        baskets.drawdown_episodes,
        "true",
        "*",
        [("a", FEB, MAR, APR, 1, -0.5), ("b", JAN, FEB, None, 2, -0.2)],
    ),
    (
        baskets.trailing_returns,
        "n_months = 1 OR theme = 'a'",
        "theme n_months base_date ret avg_rank",
        [
            ("a", 1, MAR, 1.0, 1.0),
            ("c", 1, MAR, 0.1, 2.0),
            ("b", 1, FEB, 0.0, 3.0),
            ("a", 3, JAN, 1.0, 1.0),
        ]
        + [("a", 6, None, None, None), ("a", 12, None, None, None)],
    ),
    (
        baskets.theme_breadth,
        "theme != 'b' AND month(trade_date) > 2",
        "*",
        [
            ("a", MAR, 1, 0, 1, 0, -0.5),
            ("a", APR, 1, 1, 0, 0, 1.0),
            ("c", MAR, 1, 1, 0, 1, 0.2),
        ]
        + [("c", APR, 2, 1, 0, 1, 0.1)],
    ),
    (
        baskets.wide_panel,
        "month(trade_date) = 3",
        "theme_names s01 s02 s03 s04",
        [([*"abc"], 0.0, None, 0.21, None)],
    ),
    (
        series.percent_series,
        "month(trade_date) = 2",
        "series label percent",
        [
            ("a", "a", 100.0),
            ("b", "b", -20.0),
            ("c", "c", 10.0),
            ("A", "Alpha", 100.0),
            ("B", "B", -20.0),
        ]
        + [("C", "C", 20.0)],
    ),
    (
        baskets.first_complete_row,
        "true",
        "*",
        [("a", 1, 4, 3, FEB, 1.0), ("b", 1, 3, 2, FEB, -0.2), ("c", 2, 4, 1, APR, 0.1)],
    ),
    (
        study_steps.complete_dates,
        "theme != 'a'",
        "*",
        [("b", FEB, -0.2), ("b", APR, 0.0), ("c", APR, 0.1)],
    ),
    (
        study_steps.align_series,
        "theme = 'b'",
        "trade_date ret cum_ret",
        [(JAN, 0.0, 0.0), (FEB, -0.2, -0.2), (MAR, None, None), (APR, 0.0, -0.2)],
    ),
    (quality.price_gap_runs, "true", "*", [("B", MAR, MAR, 1, True, 1)]),
    (
        quality.pending_dates,
        "month(trade_date) = 1",
        "*",
        [(JAN, None, True, 0, 0, 0, False)],
    ),
    (
        rotation.momentum_net_of_costs,
        "true",
        "n_bought n_sold gross_ret cost net_ret",
        [
            (0, 0, 0.0, 0.0, 0.0),
            (3, 0, 0.45, 0.0045, 0.443475),
            (0, 1, -0.2, 0.0015, -0.2012),
            (0, 0, 0.55, 0.0, 0.55),
        ],
    ),
    (
        rotation.momentum_quintiles,
        "month(month_end) < 3",
        "*",
        [
            (JAN, 2, 3, 3, 0.0, 0.3),
            (FEB, 1, 1, 1, 1.0, -0.5),
            (FEB, 2, 1, 1, 0.1, 0.1),
            (FEB, 4, 1, 0, -0.2, None),
        ],
    ),
    (
        rotation.momentum_stock_positions,
        "month(month_end) = 3",
        "code n_themes weight prev_weight",
        [
            ("A", 1, 0.5, 0.5),
            ("B", 0, 0.0, 0.5),
            ("C", 1, 0.25, 0.25),
            ("D", 1, 0.25, 0.25),
        ],
    ),
    (
        rotation.momentum_parameter_sweep,
        "lookback = 1 AND top_n < 3",
        "top_n total_ret volatility max_drawdown n_positions",
        [
            (1, -0.45, stdev(0, 0, -0.5, 0.1) * ANNUALIZATION_FACTOR, -0.5, 2),
            (2, 0.798, stdev(0, 0.45, -0.2, 0.55) * ANNUALIZATION_FACTOR, -0.2, 7),
        ],
    ),
]
DATA_QUALITY_CASES = [
    (
        quality.close_reconciliation,
        "true",
        "code trade_date issue ratio",
        [
            ("A", MON, "differs", 2.0),
            ("A", TUE, "feed_only", None),
            ("B", MON, "feed_only", None),
        ],
    ),
    (quality.price_gap_runs, "true", "*", [("B", TUE, WED, 2, False, 1)]),
    (quality.share_count_events, "true", "*", [("A", WED, MON, 2.0, 1.2, 2)]),
    (
        quality.late_price_restatement,
        "true",
        "*",
        [("T", TUE, 8.9, 0.2, -8.7), ("T", WED, 12 / 99 - 1, 0.0, 1 - 12 / 99)],
    ),
    (
        quality.pending_dates,
        "true",
        "*",
        [
            (MON, TUE, False, 0, 2, 2, True),
            (TUE, TUE, False, 2, 2, 1, True),
            (WED, TUE, True, 0, 2, 2, False),
        ],
    ),
]


@pytest.mark.parametrize(
    ("benchmark", "beta", "error"),
    [("000000", None, stdev(1, -0.5) * ANNUALIZATION_FACTOR), ("A", 1.0, 0.0)],
)
def test_rolling_risk_with_flat_or_identical_benchmark(
    spark, monthly, benchmark, beta, error
):
    inputs = Inputs(spark, monthly, scope=Scope(themes=["a"], benchmark=benchmark))
    risk = performance.compute_rolling_risk(
        inputs.series, inputs.benchmark_closes, n_days=2
    )
    assert_rows(
        risk,
        [
            ("a", date, stdev(1, -0.5) * ANNUALIZATION_FACTOR, error, beta)
            for date in (MAR, APR)
        ],
    )


def test_random_rotations_over_three_themes(spark, monthly):
    """Pairs ab, ac and bc have growth factors of 1.4, 1.55 and 0.95 in February, and 0.75, 0.8 and 1.05 in March."""
    february, march, _ = result = sorted(
        rotation.rotation_luck_test(spark, monthly).collect()
    )
    assert (february.p_value, march.p_value) == pytest.approx((1 / 3, 4 / 9), abs=0.01)
    assert (february.cum_ret, *february[3:]) == pytest.approx((0.45, -0.05, 0.4, 0.55))
    assert (march.cum_ret, *march[3:]) == pytest.approx(
        (0.16, 0.95 * 0.75 - 1, 1.4 * 0.8 - 1, 1.55 * 1.05 - 1)
    )
    assert sorted(rotation.rotation_luck_test(spark, monthly).collect()) == result
    assert rotation.rotation_luck_test(spark, monthly, Scope(themes=["a"])).isEmpty()


def test_backtest_uses_per_watchlist_date_range_strategy_and_benchmark(
    spark, monthly, tmp_path
):
    requests = [(1, theme, JAN, MAR, 1, 1, "B") for theme in ("a", "c", "nowhere")] + [
        (2, "b", FEB, APR, 2, 2, "C")
    ]
    result = watchlists.backtest_watchlists(
        Inputs(spark, monthly),
        make_df(spark, schemas.WATCHLISTS, requests),
        str(tmp_path),
    )
    expected_first = [
        (1, JAN, [], 0.0, 0.0, 0.0),
        (1, FEB, [], 0.0, 0.0, -0.2),
        (1, MAR, ["a"], -0.5, -0.5, None),
    ]
    expected_second = [
        (2, FEB, [], 0.0, 0.0, 0.0),
        (2, MAR, [], None, None, 0.2),
        (2, APR, ["b"], 0.0, 0.0, 0.2),
    ]
    assert_rows(result, expected_first + expected_second)
    quarantined = read_published(spark, f"{tmp_path}/watchlist_quarantine")
    assert_rows(quarantined.select("theme", "reason"), [("nowhere", "unknown_theme")])
    picks = read_published(spark, f"{tmp_path}/watchlist_picks").filter("list_no = 2")
    assert_rows(
        picks.select("theme", "month_end", "code", "ret"), [("b", APR, "B", 0.0)]
    )
