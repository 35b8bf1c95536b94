"""Tests that multi-watchlist backtests avoid unnecessary shuffles of closes and series, and handle edge cases."""

import re

import pytest
from pyspark.sql.functions import lit

from basketworks.operators import watchlists
from basketworks.operators.prices import clean_closes
from basketworks.operators.watchlists import WatchlistBacktest
from basketworks.sources import schemas
from tests.builders import day, make_df, listed, price, make_price_rows
from tests.compare import assert_rows

CLOSES = {
    "2021-01-04": [100.0, 10.0, 5.0],
    "2021-01-15": [110.0, 20.0, None],
    "2021-01-29": [120.0, None, None],
    "2021-02-15": [60.0, 30.0, None],
    "2021-02-26": [90.0, 60.0, None],
}
JAN_4, JAN_15, JAN_29, FEB_15, FEB_26 = map(day, CLOSES)
FEED = make_price_rows("abc", CLOSES)
FULL_RANGE_REQUESTS = [(1, theme, JAN_4, FEB_26, 1, 1, "a") for theme in "TU"]


def make_backtest(spark, requests: list[tuple], prices_df=None) -> WatchlistBacktest:
    members = make_df(spark, schemas.MEMBERS, [("T", "a"), ("U", "b"), ("U", "c")])
    closes = clean_closes(
        make_df(spark, schemas.PRICES, FEED) if prices_df is None else prices_df
    )
    return WatchlistBacktest(
        make_df(spark, schemas.WATCHLISTS, requests), members, closes
    )


def test_closes_are_aggregated_once_without_fetched_at(spark, monkeypatch, capsys):
    materialize = watchlists.materialize

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(watchlists, "materialize", explain_and_materialize)
    assert make_backtest(spark, FULL_RANGE_REQUESTS).series.count() == 9
    [aggregate_plan_line] = re.findall(
        r"partial_collect_list\(.*", capsys.readouterr().out
    )
    assert "fetched_at" not in aggregate_plan_line


def test_month_end_join_uses_only_last_day_per_theme_and_month(spark, monkeypatch):
    backtest = make_backtest(spark, FULL_RANGE_REQUESTS)
    salted_join = watchlists.salted_join
    join_inputs = []

    def salted_join_spy(large_df, *args, **kwargs):
        join_inputs.append(large_df.select("theme", "trade_date"))
        return salted_join(large_df, *args, **kwargs)

    monkeypatch.setattr(watchlists, "salted_join", salted_join_spy)
    scores = backtest.signal.select("theme", "month_end", "score")
    # U's January data stops before the watchlist's month end, so it has no January score and no baseline for February.
    assert_rows(
        scores,
        [("T", JAN_29, 0.2), ("T", FEB_26, -0.3), ("U", FEB_26, 1.5 * 1.25 * 1.5 - 1)],
    )
    assert_rows(
        *join_inputs, [("T", JAN_29), ("T", FEB_26), ("U", JAN_15), ("U", FEB_26)]
    )


@pytest.mark.usefixtures("tiny_slices")
def test_handles_nulls_duplicates_and_empty_or_overlapping_ranges(spark):
    prices_df = make_df(
        spark,
        schemas.PRICES,
        [*FEED, *FEED, price(None, JAN_15, 1.0), price("c", FEB_15, None)],
    )
    null_date_df = prices_df.withColumn("trade_date", lit(None).cast("date"))
    requests = [
        *[(1, theme, JAN_15, FEB_15, 1, 1, "a") for theme in ("T", "T", "U", None)],
        (2, "T", JAN_29, JAN_29, 1, 1, "b"),
        (3, "T", day("2021-01-16"), day("2021-01-28"), 1, 1, "a"),
        (4, None, FEB_15, day("9999-12-31"), 1, 1, "a"),
    ]
    backtest = make_backtest(spark, requests, prices_df.union(null_date_df))

    first_list_rows = [
        (1, JAN_15, [], 0.0, 0.0, 0.0),
        (1, JAN_29, [], 0.0, 0.0, 1 / 11),
        (1, FEB_15, ["T"], -0.5, -0.5, -5 / 11),
    ]
    other_list_rows = [
        (2, JAN_29, [], 0.0, 0.0, None),
        (4, FEB_15, [], None, None, 0.0),
        (4, FEB_26, [], None, None, 0.5),
    ]
    assert_rows(backtest.against_benchmarks(), first_list_rows + other_list_rows)
    top_picks = backtest.top_picks(
        make_df(spark, schemas.LISTING, list(map(listed, "abc")))
    )
    assert_rows(
        top_picks.select("list_no", "code", "ret"),
        [(1, "a", -0.5), (1, "b", 0.5), (1, "c", 0.0)],
    )
