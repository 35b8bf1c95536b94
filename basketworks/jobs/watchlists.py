"""Momentum rotation backtests over watchlists of page-sourced and manually curated themes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from basketworks.operators import documents, membership, prices
from basketworks.operators.skew import filter_join
from basketworks.operators.watchlists import WatchlistBacktest
from basketworks.sinks.folders import publish
from basketworks.sinks.tables import validate_unique_key
from basketworks.sources.schemas import WATCHLISTS, validate_schema
from basketworks.sources.tables import MarketData, read_table
from basketworks.workspace import materialize, new_scratch_path


def watchlist_backtest_job(
    spark: SparkSession, data_dir: str, watchlists: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest momentum rotation for each watchlist in the Parquet table at `watchlists`.

    The table has one row per watchlist and theme: list_no, theme, start, end, lookback, top_n and benchmark.
    """
    configs = read_table(spark, watchlists, WATCHLISTS)
    return backtest_watchlists(
        MarketData(spark, data_dir),
        configs,
        output_dir or new_scratch_path(spark, "watchlists"),
    )


def backtest_watchlists(
    data: MarketData, configs: DataFrame, output_dir: str
) -> DataFrame:
    """Publish `watchlist_series`, `watchlist_signal`, `watchlist_picks` and `watchlist_backtest` for `configs`.

    Raises an error if any watchlist has missing, invalid or conflicting settings.
    """
    validate_schema(configs.schema, WATCHLISTS, "watchlists")
    configs = materialize(configs.select(*WATCHLISTS.names))
    validate_unique_key(configs.drop("theme").distinct(), ("list_no",))
    is_invalid = expr(
        "(start <= end AND lookback > 0 AND top_n > 0 AND benchmark IS NOT NULL) IS NOT TRUE"
    )
    n_invalid, start, end = configs.agg(
        count_if(is_invalid), F.min("start"), F.max("end")
    ).first()
    if n_invalid:
        raise ValueError(
            "every list needs a date range, a benchmark, and a lookback and top_n of at least 1"
        )

    closes = prices.clean_closes(prices.filter_prices(data.prices, start, end))
    backtest = WatchlistBacktest(
        configs, _members(data, configs.select("theme").distinct(), output_dir), closes
    )
    publish(backtest.series, f"{output_dir}/watchlist_series")
    publish(backtest.signal, f"{output_dir}/watchlist_signal")
    publish(backtest.top_picks(data.listing), f"{output_dir}/watchlist_picks")
    return publish(backtest.against_benchmarks(), f"{output_dir}/watchlist_backtest")


def _members(data: MarketData, theme_names: DataFrame, output_dir: str) -> DataFrame:
    """The named themes' listed members. Unknown names, failed pages and other codes go to `watchlist_quarantine`."""
    known_themes = data.themes.filter(col("origin").isin("page", "manual")).join(
        theme_names, "theme", "left_semi"
    )
    pages = materialize(documents.current_pages(known_themes, data.theme_pages))
    curated_members = filter_join(
        data.members, known_themes, ["theme"], "code", "left_semi"
    )
    all_members = (
        documents.get_distinct_page_members(pages)
        .unionByName(curated_members)
        .distinct()
    )
    listed, unlisted = membership.split_members(all_members, data.listing)

    quarantined = theme_names.join(known_themes, "theme", "left_anti").withColumn(
        "reason", lit("unknown_theme")
    )
    for rejects in (documents.get_failed_themes(pages), unlisted):
        quarantined = quarantined.unionByName(rejects, allowMissingColumns=True)
    publish(quarantined, f"{output_dir}/watchlist_quarantine")
    return listed
