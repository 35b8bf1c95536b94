"""Rolling risk uses sliding windows over packed histories, avoids sorting the aggregates, and matches NumPy."""

import re
from datetime import timedelta

import numpy as np

from basketworks.operators import performance
from tests.builders import day, make_df
from tests.compare import assert_rows


def test_rolling_risk_avoids_theme_sort_and_ignores_outlier_outside_window(
    spark, capsys
):
    rng = np.random.default_rng(3)
    dates = [day("2021-01-04") + timedelta(days=i) for i in range(14)]
    returns = rng.normal(0, 0.02, len(dates))
    closes = rng.uniform(90, 110, len(dates))
    returns[1] = 1e9
    traded_idx = [i for i in range(len(dates)) if i != 7]
    rows = [("T", date, float(ret)) for date, ret in zip(dates, returns, strict=True)]
    series = make_df(
        spark,
        "theme string, trade_date date, ret double",
        rows + [("new", date, 0.1) for date in dates[-4:]],
    )
    benchmark = [("000000", dates[i], float(closes[i])) for i in traded_idx]
    risk = performance.compute_rolling_risk(
        series,
        make_df(spark, "code string, trade_date date, close double", benchmark),
        4,
    )

    risk.explain()
    assert not re.search(r"Sort \[theme", capsys.readouterr().out)

    aligned_idx = traded_idx[1:]
    market_returns = closes[traded_idx[1:]] / closes[traded_idx[:-1]] - 1
    expected = []
    for stop in range(5, len(aligned_idx) + 1):
        r = returns[aligned_idx[stop - 4 : stop]]
        m = market_returns[stop - 4 : stop]
        metrics = (
            r.std(ddof=1) * 252**0.5,
            (r - m).std(ddof=1) * 252**0.5,
            np.cov(r, m)[0, 1] / m.var(ddof=1),
        )
        expected.append(("T", dates[aligned_idx[stop - 1]], *map(float, metrics)))
    assert risk.count() == len(expected) + 1
    assert_rows(risk.filter(risk.trade_date > dates[4]), expected)
