"""Test split and dividend adjustments against hand-calculated values."""

import pytest

from basketworks.jobs import adjustments
from basketworks.sinks.folders import read_published
from tests.builders import (
    day,
    make_timestamp,
    listed,
    make_price_rows,
    write_market_data,
)
from tests.compare import assert_rows


@pytest.fixture
def market(tmp_path):
    notices = [
        ("split", 6, 5.0, None, False),
        ("split", 6, 2.0, None, None),
        ("split", 7, 9.0, None, False),
        ("split", 7, 9.0, None, True),
        ("dividend", 4, None, 7.0, False),
        ("dividend", 5, None, 20.0, False),
        ("dividend", 6, None, 10.0, False),
        ("dividend", 7, None, 50.0, False),
        ("dividend", 7, None, 0.0, False),
        ("merger", 5, 3.0, 3.0, False),
    ]
    exchange_closes = {4: 200.4, 5: 210.0, 6: 110.0, 7: 55.0, 8: 0.0}
    return write_market_data(
        tmp_path / "data",
        members=[("T", "A"), ("T", "B")],
        listing=[listed("A"), listed("B")],
        prices=make_price_rows(
            "A", {"2021-01-04": [100], "2021-01-06": [110], "2021-01-07": [110]}
        ),
        market_snapshots=[
            ("A", day(f"2021-01-0{day_of_month}"), close, 1, 1, 1, 1)
            for day_of_month, close in exchange_closes.items()
        ]
        * 2,
        corporate_actions=[
            (
                notice_id,
                "A",
                action_type,
                day(f"2021-01-0{day_of_month}"),
                *details,
                make_timestamp(day("2021-01-01")),
            )
            for notice_id, (action_type, day_of_month, *details) in enumerate(notices)
        ],
    )


def test_dividends_are_split_adjusted_and_credited_at_next_close(
    spark, market, tmp_path
):
    series_df = adjustments.total_return_job(spark, market, str(tmp_path)).drop(
        "theme", "trade_date"
    )
    assert_rows(
        series_df,
        [(0.0, 0.0, 0.0, 0.0), (0.05, 0.15, 0.05, 0.15), (0.0, 0.0, 0.05, 0.15)],
    )
    quarantined_df = read_published(spark, f"{tmp_path}/notice_quarantine")
    assert_rows(quarantined_df.select("notice_id", "reason"), [(8, "unusable_cash")])


def test_close_reconciliation_uses_only_latest_split_notice(spark, market, tmp_path):
    assert_rows(
        adjustments.split_adjustment_job(spark, market, str(tmp_path)).drop(
            "code", "trade_date"
        ),
        [
            (200.4, 1, 2.0, 100.2, 100.0, "split"),
            (210.0, 1, 2.0, 105.0, None, "no_feed"),
            (110.0, 0, 1.0, 110.0, 110.0, "agrees"),
            (55.0, 0, 1.0, 55.0, 110.0, "unexplained"),
        ],
    )
    assert read_published(spark, f"{tmp_path}/unexplained_closes").count() == 1
