"""Data quality checks on the feeds and the return store, to catch bad input before it reaches a series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    when,
)

from basketworks.functions.returns import before, by_date, zero_if_null, so_far
from basketworks.operators.cap_weight import STOCK_DAY_KEYS, deduplicate_reports
from basketworks.operators.holdings import count_spell_changes
from basketworks.operators.prices import filter_valid_prices
from basketworks.operators.trading_calendar import build_calendar


def reconcile_closes(closes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return stock days where feed and exchange closes disagree. A constant `ratio` indicates a split adjustment."""
    feed = closes.select(*STOCK_DAY_KEYS, col("close").alias("feed_close"))
    exchange = deduplicate_reports(filter_valid_prices(snapshots)).select(
        *STOCK_DAY_KEYS, col("close").alias("exchange_close")
    )
    feed_close = col("feed_close")
    exchange_close = col("exchange_close")
    issue = (
        when(exchange_close.isNull(), "feed_only")
        .when(feed_close.isNull(), "exchange_only")
        .otherwise("differs")
    )
    mismatches = feed.join(exchange, STOCK_DAY_KEYS, "full").filter(
        ~feed_close.eqNullSafe(exchange_close)
    )
    return mismatches.select(
        *STOCK_DAY_KEYS,
        issue.alias("issue"),
        feed_close,
        exchange_close,
        (exchange_close / feed_close).alias("ratio"),
    )


def find_price_gaps(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find intervals of consecutive trading days with no close, after each stock's first close.

    Gaps are derived from the distance between adjacent priced days, so rows for missing days are never generated.
    """
    is_month_end = (col("trade_date") == col("month_end")).cast("int")
    calendar = build_calendar(trading_days).select(
        "trade_date",
        "day_no",
        F.max("day_no").over(Window.partitionBy()).alias("final_no"),
        zero_if_null(F.sum(is_month_end).over(before(by_date()))).alias("ends_before"),
        F.sum(is_month_end).over(so_far(by_date())).alias("ends_through"),
    )
    priced_days = (
        filter_valid_prices(prices)
        .select(*STOCK_DAY_KEYS)
        .distinct()
        .join(broadcast(calendar), "trade_date")
    )
    gaps = priced_days.withColumn(
        "next_no", lead("day_no").over(by_date("code"))
    ).select(
        "code",
        (col("day_no") + 1).alias("first_no"),
        coalesce(col("next_no") - 1, "final_no").alias("last_no"),
        col("next_no").isNotNull().alias("resumed"),
    )
    starts = calendar.select(
        col("day_no").alias("first_no"),
        col("trade_date").alias("gap_start"),
        "ends_before",
    )
    ends = calendar.select(
        col("day_no").alias("last_no"),
        col("trade_date").alias("gap_end"),
        "ends_through",
    )
    gaps_with_dates = (
        gaps.filter("first_no <= last_no")
        .join(broadcast(starts), "first_no")
        .join(broadcast(ends), "last_no")
    )
    return gaps_with_dates.select(
        "code",
        "gap_start",
        "gap_end",
        (col("last_no") - col("first_no") + 1).cast("long").alias("n_days"),
        "resumed",
        (col("ends_through") - col("ends_before")).alias("n_month_ends"),
    )


def find_share_count_changes(snapshots: DataFrame, spells: DataFrame) -> DataFrame:
    """Return reports where a stock's share count changed, with `n_themes`, the number of themes holding it that day.

    Memberships are pre-aggregated per stock and date to avoid skew from stocks that belong to many themes.
    """
    stock_window = by_date("code")
    shares = col("shares")
    market_cap = when(col("market_cap") > 0, col("market_cap"))
    with_ratios = deduplicate_reports(snapshots.filter(shares > 0)).select(
        *STOCK_DAY_KEYS,
        lag("trade_date").over(stock_window).alias("prev_date"),
        (shares / lag(shares).over(stock_window)).alias("share_ratio"),
        (market_cap / lag(market_cap).over(stock_window)).alias("cap_ratio"),
        (shares != lag(shares).over(stock_window)).alias("changed"),
    )
    events = with_ratios.filter("changed").drop("changed")
    membership_deltas = count_spell_changes(spells, "code").select(
        "code",
        col("last_update").alias("trade_date"),
        (col("n_added") - col("n_removed")).alias("n_gained"),
    )
    timeline = events.unionByName(membership_deltas, allowMissingColumns=True)
    cumulative_window = stock_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_theme_counts = timeline.select(
        *events.columns,
        zero_if_null(F.sum("n_gained").over(cumulative_window)).alias("n_themes"),
    )
    return with_theme_counts.filter(col("prev_date").isNotNull())


def get_load_status(
    trading_days: DataFrame, stored: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Report, per trading day, whether the daily load would run and how many expected themes are not yet stored."""
    theme_starts = holdings.groupBy("theme").agg(
        F.min("last_update").alias("first_update")
    )
    new_theme_counts = theme_starts.groupBy(
        col("first_update").alias("trade_date")
    ).agg(count("*").alias("n_starting"))
    loaded = stored.join(theme_starts, "theme", "left").groupBy(
        col("last_update").alias("trade_date")
    )
    loaded = loaded.agg(
        count("*").alias("n_stored"),
        count_if(col("first_update") <= col("last_update")).alias("n_met"),
    )
    days = trading_days.withColumn("is_open", lit(True))
    days = days.join(new_theme_counts, "trade_date", "full").join(
        loaded, "trade_date", "full"
    )
    days = days.withColumns(
        {
            "high_water": F.max(when(col("n_stored") > 0, col("trade_date"))).over(
                Window.partitionBy()
            ),
            "n_expected": zero_if_null(F.sum("n_starting").over(so_far(by_date()))),
        }
    )
    would_run = col("high_water").isNull() | (col("high_water") < col("trade_date"))
    n_missing = col("n_expected") - zero_if_null("n_met")
    return days.filter("is_open").select(
        "trade_date",
        "high_water",
        would_run.alias("would_run"),
        zero_if_null("n_stored").alias("n_stored"),
        "n_expected",
        n_missing.alias("n_missing"),
        (~would_run & (n_missing > 0)).alias("needs_backfill"),
    )
