"""Test the tracking funds against a day-by-day reference simulation."""

import math
from collections import defaultdict

import pandas as pd
import pytest

from basketworks.jobs.funds import tracking_fund_job
from basketworks.plans.inputs_sql import CLOSES, TRADING_MONTH_ENDS, WEIGHTS
from basketworks.sinks.folders import read_published
from tests.compare import assert_rows, run_sql

TARGETS = f"WITH {WEIGHTS} SELECT theme, trade_date, code, weight FROM weights WHERE trade_date IN {TRADING_MONTH_ENDS}"
LATEST_PRICES = f"""
    WITH {CLOSES}
    SELECT d.code, d.trade_date, close FROM (FROM trading_days, (SELECT DISTINCT code FROM closes)) d
    ASOF JOIN closes c ON c.code = d.code AND c.trade_date <= d.trade_date"""


def simulate_funds(
    data_dir: str, starting_cash: float
) -> tuple[list[tuple], list[tuple]]:
    """Simulate each fund and return the daily valuations and orders."""

    def fetch_rows(sql: str) -> list[tuple]:
        return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]

    prices = {
        (code, trade_date): close
        for code, trade_date, close in fetch_rows(LATEST_PRICES)
    }
    target_weights = defaultdict(dict)
    for theme, trade_date, code, weight in fetch_rows(TARGETS):
        target_weights[theme].setdefault(trade_date, {})[code] = weight
    trading_days = [
        trade_date for (trade_date,) in fetch_rows("FROM trading_days ORDER BY 1")
    ]
    valuations = []
    orders = []
    for theme, rebalances in target_weights.items():
        cash, holdings = starting_cash, {}
        for trade_date in trading_days[trading_days.index(min(rebalances)) :]:
            nav, prev_holdings = (
                cash
                + sum(
                    shares * prices[code, trade_date]
                    for code, shares in holdings.items()
                ),
                holdings,
            )
            if trade_date in rebalances:
                target_shares = {
                    code: nav * weight / prices.get((code, trade_date), math.inf)
                    for code, weight in rebalances[trade_date].items()
                }
                holdings = {
                    code: shares
                    for code, exact_shares in target_shares.items()
                    if (shares := math.floor(round(exact_shares, 6)))
                }
                cash = nav - sum(
                    shares * prices[code, trade_date]
                    for code, shares in holdings.items()
                )
            share_deltas = {
                code: shares
                for code in prev_holdings | holdings
                if (shares := holdings.get(code, 0) - prev_holdings.get(code, 0))
            }
            orders += [
                (theme, trade_date, code, shares, prices[code, trade_date])
                for code, shares in share_deltas.items()
            ]
            traded_value = sum(
                abs(shares) * prices[code, trade_date]
                for code, shares in share_deltas.items()
            )
            valuations.append(
                (theme, trade_date, nav, cash, len(holdings), traded_value)
            )
    return valuations, orders


@pytest.mark.parametrize(
    ("data", "starting_cash"), [("sample_dir", 1e9), ("awkward_dir", 1000.0)]
)
def test_valuations_and_orders_match_reference_simulation(
    spark, request, tmp_path, data, starting_cash
):
    if data == "awkward_dir":
        request.getfixturevalue("tiny_slices")
    data_dir = request.getfixturevalue(data)
    result_df = tracking_fund_job(spark, data_dir, str(tmp_path), starting_cash)
    valuations, orders = simulate_funds(data_dir, starting_cash)
    actual, expected = (
        pd.DataFrame(sorted(rows), columns=result_df.columns)
        for rows in (result_df.collect(), valuations)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=0, atol=1e-4
    )
    assert_rows(read_published(spark, f"{tmp_path}/orders"), orders)
    assert len(orders) > 50 and actual["cash"].min() > -1e-3
