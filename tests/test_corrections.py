"""Test that historical price corrections rewrite only the affected months and keep cumulative returns correct."""

import pytest
from pyspark.sql.functions import col, element_at, lit, raise_error

from basketworks.jobs import corrections
from basketworks.jobs.corrections import CorrectableSeries
from basketworks.operators import histories, month_blocks
from basketworks.plans import baskets_sql
from basketworks.sources.schemas import PRICES
from basketworks.sources.tables import MarketData
from tests.builders import (
    day,
    make_df,
    listed,
    price,
    make_price_rows,
    write_market_data,
)
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.faults import InjectedFailure, stop_midway

FEED = make_price_rows(
    "abc",
    {
        "2021-01-04": [100, 10, 1],
        "2021-01-15": [110, 12, 2],
        "2021-01-29": [120, 11, 3],
        "2021-02-15": [None, 14, 4],
        "2021-03-15": [90, 7, 5],
        "2021-04-15": [99, 7, 6],
    },
)
MARKET = {
    "members": [tuple(pair) for pair in ("Ta", "Tb", "Ua", "Vc")],
    "listing": list(map(listed, "abc")),
}
DAILY_SERIES_SQL = (
    f"SELECT theme, trade_date, ret, cum_ret FROM ({baskets_sql.EQUAL_WEIGHTED_SERIES})"
)


def test_corrections_rewrite_only_affected_blocks_and_match_full_recompute(
    spark, tmp_path
):
    data = MarketData(spark, write_market_data(tmp_path / "data", **MARKET))
    series = CorrectableSeries(spark, str(tmp_path))

    def apply_prices(*rows: tuple):
        """Apply the price rows and return the (theme, month) pairs written in the latest version."""
        series.apply(data, make_df(spark, PRICES, list(rows)))
        latest_path = series.themes.folder.version_path(
            next(series.themes.folder.versions())
        )
        return spark.read.parquet(latest_path).selectExpr("theme", "month(month_start)")

    apply_prices(*FEED)
    mid_month_update = price("a", day("2021-01-15"), 150.0, hours=2000)
    assert_rows(apply_prices(mid_month_update), [("T", 1), ("U", 1)])

    # January's last close is the base price for the stock's next return, which is not until March.
    month_end_update = price("a", day("2021-01-29"), 60.0, hours=2000)
    with stop_midway("stock_months"), pytest.raises(InjectedFailure):
        apply_prices(month_end_update)
    assert_rows(
        apply_prices(month_end_update), [("T", 1), ("U", 1), ("T", 3), ("U", 3)]
    )

    versions = list(series.themes.folder.versions())
    apply_prices(
        month_end_update,
        price("a", day("2021-01-15"), 1.0, hours=1000),
        price("c", day("2021-01-15"), 2.0, hours=1000),
    )
    assert list(series.themes.folder.versions()) == versions

    full_data_dir = write_market_data(
        tmp_path / "whole", prices=[*FEED, mid_month_update, month_end_update], **MARKET
    )
    assert_same_table(series.daily(), run_sql(DAILY_SERIES_SQL, full_data_dir))
    assert_same_table(
        series.daily(day("2021-03-10")),
        run_sql(f"{DAILY_SERIES_SQL} WHERE trade_date >= '2021-03-10'", full_data_dir),
    )
    assert_rows(
        series.monthly().filter("theme = 'U'").drop("theme", "month_start"),
        [(3, -0.4, -0.4, 0.2, 3), (1, 0.5, -0.1, -0.25, 3), (1, 0.1, -0.01, 0.1, 1)],
    )


def test_correction_job_is_idempotent_and_matches_batch_series(
    spark, awkward_dir, tmp_path
):
    first_result = corrections.series_correction_job(
        spark, awkward_dir, str(tmp_path), delay_limits=[0]
    ).toArrow()
    assert_same_table(
        corrections.series_correction_job(
            spark, awkward_dir, str(tmp_path), delay_limits=[0]
        ),
        first_result,
    )
    assert_same_table(
        corrections.corrected_series(spark, str(tmp_path)),
        run_sql(DAILY_SERIES_SQL, awkward_dir),
    )


def test_member_history_is_pruned_and_joined_once_per_affected_month_range(
    spark, tmp_path, monkeypatch
):
    data = MarketData(spark, write_market_data(tmp_path / "data", **MARKET))
    series = CorrectableSeries(spark, str(tmp_path))
    original_member_histories = histories.member_histories
    history_lengths = []

    def spy_member_histories(*args):
        joined_df = original_member_histories(*args)
        history_lengths.append(
            sorted(len(row.trade_date) for row in joined_df.collect())
        )
        return joined_df

    monkeypatch.setattr(histories, "member_histories", spy_member_histories)
    updates = [
        price("a", day("2021-01-29"), 60.0, hours=2000),
        price("a", day("2021-03-15"), 80.0, hours=2000),
    ]
    for delivery in (FEED, updates[:1], updates[1:]):
        series.apply(data, make_df(spark, PRICES, delivery))

    # U's only stock has no close in February, so its first delivery splits into two contiguous month ranges.
    assert history_lengths == [[2, 3, 5, 6, 6], [1, 1, 1, 3, 3, 3], [2, 2, 2]]
    assert_same_table(
        series.daily(),
        run_sql(
            DAILY_SERIES_SQL,
            write_market_data(tmp_path / "whole", prices=FEED + updates, **MARKET),
        ),
    )


def test_delivery_is_scanned_once(spark, tmp_path):
    data = MarketData(spark, write_market_data(tmp_path / "data", **MARKET))
    series = CorrectableSeries(spark, str(tmp_path))
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    for delivery in (FEED, [price("a", day("2021-01-29"), 60.0, hours=2000)]):
        n_read.value = 0
        series.apply(
            data, make_df(spark, PRICES, delivery).mapInArrow(count_rows, PRICES)
        )
        assert n_read.value == len(delivery)


def test_empty_invalid_undated_and_duplicate_input_leaves_series_unchanged(
    spark, tmp_path
):
    data = MarketData(spark, write_market_data(tmp_path / "data", **MARKET))
    series = CorrectableSeries(spark, str(tmp_path))
    feed_df = make_df(spark, PRICES, FEED)
    null_dates_df = feed_df.withColumn("trade_date", lit(None).cast("date"))
    noop_deliveries = [
        feed_df.limit(0),
        feed_df.withColumn("close", -col("close")),
        null_dates_df,
    ]
    duplicates_and_null_codes_df = feed_df.union(feed_df).union(
        feed_df.withColumn("code", lit(None).cast("string"))
    )
    for delivery_df in (
        *noop_deliveries,
        duplicates_and_null_codes_df,
        *noop_deliveries,
    ):
        series.apply(data, delivery_df)

    assert next(series.runs.versions()) == 7
    assert (
        list(series.stocks.folder.versions())
        == list(series.themes.folder.versions())
        == [1]
    )
    assert_rows(
        series.monthly().select("first_month_ret", "changed_in").distinct(), [(None, 4)]
    )
    assert_same_table(
        series.daily(),
        run_sql(
            DAILY_SERIES_SQL,
            write_market_data(tmp_path / "whole", prices=FEED, **MARKET),
        ),
    )


def test_merge_skips_return_computation_for_new_and_unchanged_blocks(
    spark, monkeypatch
):
    blocks_df = month_blocks.build_stock_blocks(make_df(spark, PRICES, FEED))
    stored_df = blocks_df.filter("month(month_start) < 4").withColumn(
        "last_close", element_at("days.close", -1)
    )
    monkeypatch.setattr(
        month_blocks,
        "simple_return",
        lambda close, base: raise_error("computed").cast("double"),
    )

    changed_df = month_blocks.merge_stock_blocks(
        blocks_df.filter("month(month_start) >= 3"), stored_df, stored_df.limit(0)
    )
    assert_rows(
        changed_df.selectExpr("code", "month(month_start)", "moved"),
        [(code, 4, True) for code in "abc"],
    )


def test_changed_blocks_are_rescanned_only_if_returns_are_unchanged(
    spark, tmp_path, monkeypatch
):
    data = MarketData(spark, write_market_data(tmp_path / "data", **MARKET))
    series = CorrectableSeries(spark, str(tmp_path))
    feed_df = make_df(spark, PRICES, FEED)
    checked_columns = []
    original_is_empty = type(feed_df).isEmpty

    def spy_is_empty(df):
        checked_columns.extend(df.columns)
        return original_is_empty(df)

    monkeypatch.setattr(type(feed_df), "isEmpty", spy_is_empty)
    series.apply(data, feed_df)
    assert "moved" not in checked_columns

    series.apply(
        data, make_df(spark, PRICES, [price("a", day("2021-01-15"), 110.0, hours=2000)])
    )
    assert (
        list(series.stocks.folder.versions()),
        list(series.themes.folder.versions()),
    ) == ([2, 1], [1])
