"""Reports on the top-performing members of the curated themes."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import picks
from basketworks.plans.inputs import DEFAULT_SCOPE, Inputs, Scope


def monthly_top_picks(
    spark: SparkSession,
    data_dir: str,
    n_picks: int = picks.N_PICKS,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the top-performing members per theme and month, with their names and rounded returns."""
    data = Inputs(spark, data_dir, scope=scope)
    return picks.build_picks_report(data.member_months, data.listing, n_picks)


def member_monthly_ranks(
    spark: SparkSession,
    data_dir: str,
    n_picks: int = picks.N_PICKS,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return each member's month-end close, monthly return and rank within its theme."""
    return picks.rank_members(
        Inputs(spark, data_dir, scope=scope).member_months, n_picks
    )


def top_picks_follow_through(
    spark: SparkSession,
    data_dir: str,
    n_picks: int = picks.N_PICKS,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Backtest holding each theme's top picks from the previous month against holding all its members."""
    return picks.compute_pick_forward_returns(
        Inputs(spark, data_dir, scope=scope).member_months, n_picks
    )


def buffered_top_picks(
    spark: SparkSession,
    data_dir: str,
    n_picks: int = picks.N_PICKS,
    keep_within: int = picks.BUFFER_RANK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Select top picks per theme, retaining last month's picks that rank within `keep_within` to reduce turnover."""
    return picks.select_buffered_picks(
        Inputs(spark, data_dir, scope=scope).member_months, n_picks, keep_within
    )
