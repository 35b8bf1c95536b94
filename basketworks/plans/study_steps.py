"""Intermediate tables of the series, top pick and momentum studies, for tracing a result step by step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode

from basketworks.functions.returns import (
    by_date,
    cumulative,
    finite,
    zero_if_null,
    round_for_display,
)
from basketworks.operators import (
    constituents,
    equal_weight,
    membership,
    momentum,
    picks,
    prices,
    ranking,
)
from basketworks.plans.inputs import Inputs


def _read_stored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stored_returns.withColumn("rtn", finite(col("rtn")))


def theme_filter(
    spark: SparkSession, data_dir: str, theme: str | None = None
) -> DataFrame:
    """Filter the archived holdings to one theme, defaulting to the theme with the most rows."""
    holdings = Inputs(spark, data_dir).holdings
    largest_theme = (
        holdings.groupBy("theme")
        .count()
        .orderBy(desc("count"), "theme")
        .limit(1)
        .select("theme")
        .scalar()
    )
    return holdings.filter(col("theme") == (largest_theme if theme is None else theme))


def listed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the curated series, deduplicated and filtered to codes in the listing."""
    return Inputs(spark, data_dir).listed_members


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the company name to every curated membership row. The name is null for unlisted codes."""
    inputs = Inputs(spark, data_dir)
    return membership.with_listing(inputs.members, inputs.listing, "name").select(
        "theme", "code", "name"
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns, excluding rows with no previous close."""
    returns = prices.compute_observed_returns(Inputs(spark, data_dir).closes)
    return returns.select("code", "trade_date", "prev_close", "close", "ret")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each theme's panel whose close was forward-filled from an earlier date."""
    inputs = Inputs(spark, data_dir)
    forward_filled = constituents.build_aligned_panel(
        inputs.listed_members, inputs.closes
    ).filter("filled_from < trade_date")
    return forward_filled.select(
        "theme", "code", "trade_date", "filled_close", "filled_from"
    )


def equal_weight_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's equal-weighted daily return and count the members in the denominator that have a close."""
    inputs = Inputs(spark, data_dir)
    return equal_weight.theme_returns(
        inputs.listed_members, prices.build_return_histories(inputs.closes)
    )


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each theme's series to the dates on which every member has a return."""
    inputs = Inputs(spark, data_dir)
    return (
        equal_weight.compute_series_completeness(inputs.listed_members, inputs.closes)
        .filter("complete")
        .drop("complete")
    )


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all themes to the union of their dates, with nulls where a theme has no row."""
    return Inputs(spark, data_dir).series_history.aligned()


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing stored returns with 0 and flag those rows in `was_missing`."""
    return _read_stored_returns(spark, data_dir).withColumns(
        {"rtn": zero_if_null("rtn"), "was_missing": col("rtn").isNull()}
    )


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound the stored returns per theme. A missing return yields null, and compounding resumes after it."""
    cum_ret = cumulative(col("rtn"), by_date("theme", day="last_update"))
    return _read_stored_returns(spark, data_dir).withColumn("cum_ret", cum_ret)


def round_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the stored returns to three decimals (half to even), as displayed in reports."""
    return _read_stored_returns(spark, data_dir).withColumn(
        "rtn", round_for_display(col("rtn"))
    )


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored returns across themes for each date. Ties get their average rank."""
    stored_returns = _read_stored_returns(spark, data_dir)
    return ranking.with_average_rank(
        stored_returns, ["last_update"], col("rtn"), spread_by="theme"
    ).drop("group_size")


def selection_flag(
    spark: SparkSession, data_dir: str, n_picks: int = picks.N_PICKS
) -> DataFrame:
    """Flag each stored theme return with 1 if it ranks in the top `n_picks` for its date, otherwise 0."""
    selected = ranking.selection_flag(col("avg_rank"), n_picks)
    return average_rank(spark, data_dir).select(
        "last_update", "theme", selected.alias("selected")
    )


def top_k_per_period(
    spark: SparkSession, data_dir: str, n_picks: int = picks.N_PICKS
) -> DataFrame:
    """Select the top stored theme returns for each date without computing a full ranking."""
    return ranking.filter_top_ranked(
        _read_stored_returns(spark, data_dir), ["last_update"], "rtn", "theme", n_picks
    )


def month_end_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's close at its theme's month ends, or null if there is no close on that exact date."""
    inputs = Inputs(spark, data_dir)
    closes = picks.get_month_end_closes(
        inputs.listed_members, prices.month_closes(inputs.prices)
    )
    return closes.select("theme", "month_end", "code", "close")


def drop_first_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's monthly ranking periods, excluding the first month, which has no previous month end."""
    return (
        Inputs(spark, data_dir)
        .member_months.select("theme", "prev_month_end", "month_end")
        .distinct()
    )


def monthly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's return between its theme's consecutive month ends, or 0 if either close is missing."""
    return Inputs(spark, data_dir).member_months.select(
        "theme", "month_end", "code", "ret"
    )


def order_winners(
    spark: SparkSession, data_dir: str, n_picks: int = picks.N_PICKS
) -> DataFrame:
    """Collect each theme's monthly top picks into an array of codes, highest return first."""
    leaderboards = picks.build_leaderboards(
        Inputs(spark, data_dir).member_months, n_picks
    )
    return leaderboards.select("theme", "month_end", col("leaders.code").alias("codes"))


def momentum_score(
    spark: SparkSession,
    data_dir: str,
    lookback: int = momentum.DEFAULT_STRATEGY.lookback,
) -> DataFrame:
    """Compute the change in each theme's cumulative return over `lookback`, at every month end where it has a row."""
    levels = Inputs(spark, data_dir).series_history.month_end_levels
    return levels.select(
        "month_end", "theme", momentum.momentum_score(lookback).alias("score")
    )


def lag_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the themes held each month, which are the previous month's top-ranked themes."""
    portfolios = momentum.Rotation(Inputs(spark, data_dir).series_history).portfolios()
    return portfolios.select("month_end", explode("themes").alias("theme"))


def daily_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each theme and date with 1 if the rotation strategy holds the theme, otherwise 0."""
    return (
        momentum.Rotation(Inputs(spark, data_dir).series_history)
        .allocation()
        .select("trade_date", "theme", "held")
    )


def signal_returns_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each held theme's contribution to the rotation strategy's daily return."""
    return (
        momentum.Rotation(Inputs(spark, data_dir).series_history)
        .contributions()
        .drop(*momentum.STRATEGY_KEYS)
    )


def portfolio_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return of every strategy in the parameter sweep."""
    daily_returns = momentum.Backtest(
        Inputs(spark, data_dir).series_history
    ).daily_returns()
    return daily_returns.select(*momentum.STRATEGY_KEYS, "trade_date", "ret")
