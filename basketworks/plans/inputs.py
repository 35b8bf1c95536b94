"""Cleaned and derived input tables shared by several reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from basketworks.operators import (
    cap_weight,
    equal_weight,
    holdings,
    membership,
    momentum,
    picks,
    prices,
)
from basketworks.sources.study_prices import StudyPrices
from basketworks.sources.tables import MarketData
from basketworks.workspace import materialize


@dataclass(frozen=True)
class Scope:
    """Date range, curated themes and benchmark for a study. Defaults to all dates, all themes and the benchmark fund.

    If `history_dir` is set, prices are read from the histories stored there instead of the raw feed.
    """

    start: date | None = None
    end: date | None = None
    themes: Sequence[str] | None = None
    benchmark: str = prices.BENCHMARK_CODE
    history_dir: str | None = None


DEFAULT_SCOPE = Scope()


@dataclass(frozen=True)
class Inputs(MarketData):
    """The raw tables in a data directory, plus the cleaned and derived tables built from them."""

    scope: Scope = DEFAULT_SCOPE

    @cached_property
    def study_prices(self) -> StudyPrices:
        """Prices within the scope's date range."""
        scope = self.scope
        if scope.history_dir:
            return StudyPrices.stored(
                self.spark, scope.history_dir, scope.start, scope.end
            )
        return StudyPrices.of_feed(
            prices.filter_prices(self.prices, scope.start, scope.end)
        )

    @property
    def feed(self) -> DataFrame:
        """The price feed, filtered to the scope's date range."""
        return self.study_prices.feed

    @property
    def closes(self) -> DataFrame:
        """Cleaned closing prices, deduplicated by stock and date."""
        return self.study_prices.closes

    @cached_property
    def benchmark_closes(self) -> DataFrame:
        """Cleaned closing prices of the benchmark fund."""
        return prices.benchmark_closes(self.feed, self.scope.benchmark)

    @cached_property
    def listed_members(self) -> DataFrame:
        """Deduplicated members of the curated themes, restricted to listed stocks."""
        scoped_members = membership.filter_themes(self.members, self.scope.themes)
        return materialize(membership.listed_members(scoped_members, self.listing))

    @cached_property
    def series(self) -> DataFrame:
        """Equal-weighted return series of the curated themes over all dates in scope."""
        return equal_weight.theme_series(
            self.listed_members, self.study_prices.packable
        )

    @cached_property
    def series_history(self) -> momentum.SeriesHistory:
        """The materialized `series` and its trading calendar."""
        return momentum.SeriesHistory(self.series)

    @cached_property
    def member_months(self) -> DataFrame:
        """Monthly returns of the curated themes' members."""
        return picks.monthly_returns(
            self.listed_members, prices.month_closes(self.feed)
        )

    @cached_property
    def spells(self) -> DataFrame:
        """Membership intervals of each stock in each provider theme."""
        return materialize(holdings.spells(self.holdings).drop("n_reviews"))

    @cached_property
    def stock_moves(self) -> DataFrame:
        """Each stock's market cap and its change since the previous trading day."""
        return cap_weight.stock_moves(
            self.market_snapshots, self.closes, self.open_days
        )
