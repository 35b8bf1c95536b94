"""Validate split and dividend notices and apply them to closes and returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from basketworks.functions.returns import (
    by_date,
    cumulative,
    is_usable,
    zero_if_null,
    so_far,
)
from basketworks.operators.cap_weight import (
    STOCK_DAY_KEYS,
    THEME_DAY_KEYS,
    deduplicate_reports,
)
from basketworks.operators.equal_weight import theme_days
from basketworks.operators.histories import pack_histories
from basketworks.operators.prices import daily_returns, filter_valid_prices

# Rounding tolerance: the exchange reports prices in whole currency units.
EXCHANGE_ROUNDING = 0.5


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest notice per split or dividend unless cancelled, with a `reason` if its ratio or cash is invalid.

    There is no fallback to an earlier notice when the latest one is cancelled or invalid.
    """
    notice_fields = struct("notice_id", "ratio", "cash", "cancelled")
    by_event = notices.filter(col("kind").isin("split", "dividend")).groupBy(
        "code", "kind", "ex_date"
    )
    latest_notices = by_event.agg(
        max_by(notice_fields, struct("announced_at", "notice_id")).alias("notice")
    )
    active_notices = (
        latest_notices.select("code", "kind", "ex_date", "notice.*")
        .filter("cancelled IS NOT TRUE")
        .drop("cancelled")
    )
    is_split = col("kind") == "split"
    reason = when(is_split & ~is_usable(col("ratio")), "unusable_ratio")
    return active_notices.withColumn(
        "reason", reason.when(~is_split & ~is_usable(col("cash")), "unusable_cash")
    )


def filter_valid_events(latest_notices: DataFrame) -> DataFrame:
    """Return the valid rows from `get_latest_notices`: at most one split and one dividend per stock and date."""
    return latest_notices.filter("reason IS NULL").drop("reason")


def with_split_factor(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add `n_splits` and `split_factor`: the count and combined ratio of the stock's splits after `trade_date`."""
    splits_by_stock = events.filter("kind = 'split'").groupBy("code")
    split_histories = splits_by_stock.agg(
        sort_array(collect_list(struct("ex_date", "ratio"))).alias("splits")
    )
    later_splits = F.filter(
        coalesce("splits", array()), lambda split: split["ex_date"] > col("trade_date")
    )
    return df.join(split_histories, "code", "left").select(
        *df.columns,
        size(later_splits).cast("long").alias("n_splits"),
        aggregate(
            later_splits, lit(1.0), lambda factor, split: factor * split["ratio"]
        ).alias("split_factor"),
    )


def adjust_for_splits(
    snapshots: DataFrame, closes: DataFrame, events: DataFrame
) -> DataFrame:
    """Split-adjust the exchange's closes and reconcile them with the feed, recording the result in `verdict`."""
    exchange_closes = deduplicate_reports(filter_valid_prices(snapshots)).select(
        *STOCK_DAY_KEYS, col("close").alias("exchange_close")
    )
    adjusted_close = try_divide("exchange_close", "split_factor")
    adjusted = with_split_factor(exchange_closes, events).withColumn(
        "adjusted_close", adjusted_close
    )
    abs_diff = F.abs(col("exchange_close") - col("feed_close") * col("split_factor"))
    verdict = (
        when(col("feed_close").isNull(), "no_feed")
        .when(abs_diff > EXCHANGE_ROUNDING, "unexplained")
        .when(col("n_splits") > 0, "split")
        .otherwise("agrees")
    )
    feed_closes = closes.select(*STOCK_DAY_KEYS, col("close").alias("feed_close"))
    return adjusted.join(feed_closes, STOCK_DAY_KEYS, "left").withColumn(
        "verdict", verdict
    )


def compute_dividend_yields(closes: DataFrame, events: DataFrame) -> DataFrame:
    """Return `daily_returns` with `dividend_yield`: dividends credited that day divided by the previous close, or 0.

    Cash amounts are split-adjusted to match the feed. Dividends are credited at the first close on or after the ex-date.
    """
    dividends = events.filter("kind = 'dividend'").select(
        "code", col("ex_date").alias("trade_date"), "cash"
    )
    adjusted_dividends = with_split_factor(dividends, events).selectExpr(
        *STOCK_DAY_KEYS, "try_divide(cash, split_factor) AS paid"
    )
    timeline = closes.select(*STOCK_DAY_KEYS, "close").unionByName(
        adjusted_dividends, allowMissingColumns=True
    )
    backfill_window = so_far(
        Window.partitionBy("code").orderBy(desc("trade_date"), desc_nulls_last("close"))
    )
    credit_date = F.min(when(col("close").isNotNull(), col("trade_date"))).over(
        backfill_window
    )
    by_stock_day = (
        timeline.withColumn("trade_date", credit_date)
        .filter("trade_date IS NOT NULL")
        .groupBy(*STOCK_DAY_KEYS)
    )
    returns = daily_returns(
        by_stock_day.agg(F.max("close").alias("close"), F.sum("paid").alias("paid"))
    )
    return returns.withColumn(
        "dividend_yield", zero_if_null(col("paid") / col("prev_close"))
    )


def compute_total_return_series(
    members: DataFrame, closes: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each theme's equal-weighted price return and total return (dividends reinvested)."""
    histories = pack_histories(
        compute_dividend_yields(closes, events), "ret", "dividend_yield"
    )
    daily_totals = theme_days(
        members,
        histories,
        F.sum("ret").alias("ret"),
        F.sum("dividend_yield").alias("yields"),
    )
    price_ret = col("ret") / col("n_members")
    total_ret = price_ret + col("yields") / col("n_members")
    return daily_totals.select(
        *THEME_DAY_KEYS,
        price_ret.alias("price_ret"),
        total_ret.alias("total_ret"),
        cumulative(price_ret, by_date("theme")).alias("price_cum_ret"),
        cumulative(total_ret, by_date("theme")).alias("total_cum_ret"),
    )
