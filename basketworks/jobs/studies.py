"""Analysis jobs for page-sourced themes that turn raw pages and the price feed into published tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketworks.jobs.defaults import BACKTEST_END, STUDY_END, STUDY_START
from basketworks.operators import (
    constituents,
    documents,
    equal_weight,
    layouts,
    membership,
    momentum,
    picks,
    prices,
)
from basketworks.operators.histories import materialize_unless_bucketed
from basketworks.operators.skew import filter_join
from basketworks.sinks.folders import publish
from basketworks.sources.study_prices import StudyPrices
from basketworks.sources.tables import MarketData
from basketworks.workspace import materialize, new_scratch_path


def extract_members(
    data: MarketData, output_dir: str, themes: Sequence[str] | None = None
) -> DataFrame:
    """Return the listed members from each theme's latest page.

    Failed pages and unlisted codes are written to `page_quarantine`.
    """
    catalog = membership.filter_themes(data.themes, themes)
    pages = membership.filter_themes(data.theme_pages, themes)
    latest_pages = materialize(documents.current_pages(catalog, pages))
    listed, unlisted = membership.split_members(
        documents.get_distinct_page_members(latest_pages), data.listing
    )
    quarantined = documents.get_failed_themes(latest_pages).unionByName(
        unlisted, allowMissingColumns=True
    )
    publish(quarantined, f"{output_dir}/page_quarantine")
    return listed


def _load_member_prices(
    data: MarketData,
    members: DataFrame,
    start: date,
    end: date,
    themes: Sequence[str] | None,
    history_dir: str | None,
) -> StudyPrices:
    """Load prices for the study period. If `themes` is set, the feed is filtered to member stocks before cleaning."""
    if history_dir:
        return StudyPrices.stored(data.spark, history_dir, start, end)
    feed = prices.filter_prices(data.prices, start, end)
    if themes is not None:
        feed = filter_join(
            feed, members.select("code").distinct(), ["code"], "trade_date", "left_semi"
        )
    return StudyPrices.of_feed(feed)


def theme_series_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = STUDY_START,
    end: date = STUDY_END,
    themes: Sequence[str] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Publish daily and cumulative equal-weighted returns for page-sourced themes to `theme_series`."""
    output_dir = output_dir or new_scratch_path(spark, "series")
    data = MarketData(spark, data_dir)
    members = extract_members(data, output_dir, themes)
    closes = _load_member_prices(
        data, members, start, end, themes, history_dir
    ).packable
    return publish(
        equal_weight.theme_series(members, closes), f"{output_dir}/theme_series"
    )


def panel_export_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = STUDY_START,
    end: date = STUDY_END,
    themes: Sequence[str] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Publish daily theme returns and each theme's cumulative member returns to `sheets`, partitioned by kind."""
    output_dir = output_dir or new_scratch_path(spark, "sheets")
    data = MarketData(spark, data_dir)
    members = extract_members(data, output_dir, themes)
    closes = materialize_unless_bucketed(
        _load_member_prices(data, members, start, end, themes, history_dir).packable
    )
    member_panels = layouts.build_member_panels(
        membership.with_listing(members, data.listing, "name"), closes
    )
    theme_panels = layouts.build_theme_panels(
        equal_weight.theme_series(members, closes), "ret"
    ).withColumns(
        {"theme": lit(""), "series": col("theme_names"), "labels": col("theme_names")}
    )
    panels_by_kind = {"themes": theme_panels, "members": member_panels}
    sheets = [
        df.select(lit(kind).alias("kind"), *member_panels.columns)
        for kind, df in panels_by_kind.items()
    ]
    return publish(
        sheets[0].unionByName(sheets[1]), f"{output_dir}/sheets", partition_by=["kind"]
    )


def constituent_performance_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = STUDY_START,
    end: date = STUDY_END,
    themes: Sequence[str] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Publish members with listing details to `constituents` and their cumulative returns to `constituent_returns`."""
    output_dir = output_dir or new_scratch_path(spark, "constituents")
    data = MarketData(spark, data_dir)
    members = extract_members(data, output_dir, themes)
    enriched = membership.with_listing(
        members, data.listing, *data.listing.drop("code").columns
    )
    labelled = publish(enriched, f"{output_dir}/constituents").select(
        "theme", "code", "name", "market", "sector"
    )
    closes = _load_member_prices(
        data, members, start, end, themes, history_dir
    ).packable
    panel = constituents.build_aligned_panel(labelled, closes)
    cumulative_returns = panel.select(
        "theme", "code", "trade_date", "name", "market", "sector", "cum_ret"
    )
    return publish(cumulative_returns, f"{output_dir}/constituent_returns")


def monthly_top_picks_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = STUDY_START,
    end: date = STUDY_END,
    n_picks: int = picks.N_PICKS,
    themes: Sequence[str] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Publish each page-sourced theme's monthly top performers to `top_picks`, with names and rounded returns."""
    output_dir = output_dir or new_scratch_path(spark, "picks")
    data = MarketData(spark, data_dir)
    members = extract_members(data, output_dir, themes)
    feed = _load_member_prices(data, members, start, end, themes, history_dir).feed
    monthly_returns = picks.monthly_returns(members, prices.month_closes(feed))
    return publish(
        picks.build_picks_report(monthly_returns, data.listing, n_picks),
        f"{output_dir}/top_picks",
    )


def rank_month_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = STUDY_START,
    end: date = STUDY_END,
    n_picks: int = picks.N_PICKS,
    themes: Sequence[str] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Publish `top_picks` and return them pivoted into position-by-month matrices of names and returns."""
    top_picks = monthly_top_picks_job(
        spark, data_dir, output_dir, start, end, n_picks, themes, history_dir
    )
    return layouts.build_pick_matrix(top_picks, layouts.months_after(start, end))


def momentum_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = STUDY_START,
    end: date = BACKTEST_END,
    lookback: int = momentum.DEFAULT_STRATEGY.lookback,
    top_n: int = momentum.DEFAULT_STRATEGY.top_n,
    benchmark: str = prices.BENCHMARK_CODE,
    themes: Sequence[str] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Backtest momentum rotation over page-sourced themes; publish `monthly_signal`, `daily_holdings` and `backtest`."""
    output_dir = output_dir or new_scratch_path(spark, "backtest")
    data = MarketData(spark, data_dir)
    members = extract_members(data, output_dir, themes)
    feed, _, closes = _load_member_prices(data, members, start, end, None, history_dir)
    series = equal_weight.theme_series(members, closes)
    history = momentum.SeriesHistory(series)
    strategy = momentum.Strategy(lookback, top_n)
    signal = publish(
        momentum.Rotation(history, strategy).signal(), f"{output_dir}/monthly_signal"
    )
    rotation = momentum.RecordedRotation(history, strategy, signal)
    publish(rotation.allocation(), f"{output_dir}/daily_holdings")
    return publish(
        rotation.against_benchmark(prices.benchmark_closes(feed, benchmark)),
        f"{output_dir}/backtest",
    )
