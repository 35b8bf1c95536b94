"""Batched rotation backtests, each with its own watchlist of themes, date range, strategy and benchmark.

Composite keys pair each theme with its watchlist and each stock with a date range. The standard operators can then
process all watchlists in one query plan, and watchlists with the same date range share price histories.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    dense_rank,
    explode_outer,
    expr,
    last_day,
    lead,
    lit,
    size,
    sort_array,
    struct,
)

from basketworks.functions.dates import month_start
from basketworks.functions.returns import (
    by_date,
    round_for_comparison,
    cumulative,
    zero_if_null,
    round_for_display,
)
from basketworks.operators import equal_weight, picks
from basketworks.operators.histories import (
    pack_histories,
    explode_member_histories,
    join_spell_histories,
    unpack_histories,
)
from basketworks.operators.membership import with_listing
from basketworks.operators.prices import daily_returns, month_closes
from basketworks.operators.ranking import with_average_rank
from basketworks.operators.skew import mark_bucketed, salted_join, spread, tiled_join
from basketworks.workspace import materialize

LIST_DAY = ["list_no", "trade_date"]
THEME_MONTH = ["list_no", "theme", "month_no"]


def _join_range_histories(ranges: DataFrame, closes: DataFrame) -> DataFrame:
    """Join `ranges` to the price history for the stock and date range in each `code`, dropping rows with no closes.

    The closes are shuffled only once. The ranges are joined to them and slice the histories without exploding them.
    """
    dated_closes = closes.filter(col("trade_date").isNotNull())
    histories = pack_histories(
        mark_bucketed(spread(dated_closes, "code"), "code"), "close"
    )
    range_cols = {
        "code": col("theme.code"),
        "valid_from": col("theme.start"),
        "valid_to": date_add("theme.end", 1),
    }
    sliced_df = join_spell_histories(
        ranges.withColumnRenamed("code", "theme").withColumns(range_cols), histories
    )
    return materialize(
        sliced_df.drop("code").withColumnRenamed("theme", "code")
    ).filter(size("trade_date") > 0)


class WatchlistBacktest:
    """Rotation backtest for a batch of watchlists.

    `requests` has one row per watchlist and theme, as in `schemas.WATCHLISTS`. `members` must be deduplicated and
    contain only listed stocks.
    """

    def __init__(self, requests: DataFrame, members: DataFrame, closes: DataFrame):
        self.lists = materialize(requests.drop("theme").distinct())
        watchlist_members = tiled_join(
            members, requests.distinct(), ["theme"], "code", "list_no"
        )
        stock_key = struct("code", "start", "end").alias("code")
        self._members = materialize(
            watchlist_members.select(
                struct("list_no", "theme").alias("theme"), stock_key
            )
        )
        self._benchmarks = self.lists.selectExpr(
            "list_no AS theme", "struct(benchmark AS code, start, end) AS code"
        )

        codes = self._members.selectExpr("code", "false AS is_fund").union(
            self._benchmarks.selectExpr("code", "true")
        )
        ranges = materialize(
            codes.groupBy("code").agg(bool_or("is_fund").alias("is_fund"))
        )
        histories = _join_range_histories(ranges, closes)
        self._histories = histories.drop("is_fund")
        self._fund_histories = histories.filter("is_fund").drop("is_fund")

    @cached_property
    def _series(self) -> DataFrame:
        """`series` with an `ends_month` flag marking each theme's last row in a calendar month."""
        series = equal_weight.theme_series(self._members, self._histories)
        next_day = lead("trade_date").over(by_date("theme"))
        flagged_df = series.withColumn(
            "ends_month", next_day.isNull() | (next_day > last_day("trade_date"))
        )
        return materialize(
            flagged_df.select("theme.*", *flagged_df.drop("theme").columns)
        )

    @property
    def series(self) -> DataFrame:
        """Equal-weighted returns of each watchlist's themes over its date range."""
        return self._series.drop("ends_month")

    @cached_property
    def _days(self) -> DataFrame:
        """Each watchlist's trading calendar, joined to its settings."""
        month = month_start("trade_date")
        days_df = self.series.select(*LIST_DAY).distinct().join(self.lists, "list_no")
        month_cols = {
            "month_no": dense_rank().over(Window.partitionBy("list_no").orderBy(month)),
            "month_end": F.max("trade_date").over(Window.partitionBy("list_no", month)),
        }
        return materialize(days_df.withColumns(month_cols))

    @cached_property
    def signal(self) -> DataFrame:
        """Each theme's month-end `score` and `avg_rank` in its watchlist, and its `selected` flag for next month."""
        # Only a theme's last date in a month can be its watchlist's month end, so filter to those before the join.
        last_days = self._series.filter("ends_month").select(
            *LIST_DAY, "theme", "cum_ret"
        )
        month_ends = self._days.filter("trade_date = month_end").drop(
            "start", "end", "benchmark"
        )
        cum_returns = materialize(
            salted_join(last_days, month_ends, LIST_DAY, spread_by="theme")
        )
        base_returns = cum_returns.selectExpr(
            "list_no", "theme", "month_no + lookback AS month_no", "cum_ret AS base"
        )
        score = col("cum_ret") - zero_if_null("base")
        joined_df = cum_returns.join(base_returns, THEME_MONTH, "left")
        scores = joined_df.select(
            *THEME_MONTH, "month_end", "top_n", score.alias("score")
        )
        ranked_df = with_average_rank(
            scores,
            ["list_no", "month_no"],
            round_for_comparison("score"),
            spread_by="theme",
        )
        return materialize(
            ranked_df.withColumn("selected", expr("avg_rank <= top_n")).drop(
                "top_n", "group_size"
            )
        )

    def top_picks(self, listing: DataFrame, n_picks: int = picks.N_PICKS) -> DataFrame:
        """Return each requested theme's top-performing members for every month in its watchlist's date range."""
        # The closes are already deduplicated, so `fetched_at` is not needed as a tiebreaker.
        closes = unpack_histories(self._histories).withColumn(
            "fetched_at", lit(None).cast("timestamp")
        )
        top_members = picks.top_picks(
            picks.monthly_returns(self._members, month_closes(closes)), n_picks
        )
        rounded_ret = round_for_display(col("ret")).alias("ret")
        flattened_df = top_members.select(
            "theme.*", "month_end", "position", "code.code", rounded_ret
        )
        return with_listing(materialize(flattened_df), listing, "name")

    def against_benchmarks(self) -> DataFrame:
        """Return each watchlist's `held_themes` and returns alongside its benchmark's cumulative return.

        This is a full outer join, so either side's returns are null on dates that only the other has.
        """
        grouped_themes = self.signal.filter("selected").groupBy(
            "list_no", (col("month_no") + 1).alias("month_no")
        )
        portfolios = grouped_themes.agg(
            sort_array(collect_list("theme")).alias("held_themes")
        )
        days_df = materialize(
            self._days.join(portfolios, ["list_no", "month_no"], "left")
        )
        positions = days_df.select(
            *LIST_DAY, "top_n", explode_outer("held_themes").alias("theme")
        )
        grouped_returns = positions.join(
            self.series, [*LIST_DAY, "theme"], "left"
        ).groupBy(*LIST_DAY)
        strategy = grouped_returns.agg(
            zero_if_null(F.sum(col("ret") / col("top_n"))).alias("ret")
        )
        strategy = strategy.withColumn(
            "cum_ret", cumulative(col("ret"), by_date("list_no"))
        )

        fund_returns = daily_returns(unpack_histories(self._fund_histories))
        benchmarks = explode_member_histories(
            self._benchmarks, pack_histories(fund_returns, "cum_ret")
        )
        benchmarks = benchmarks.selectExpr(
            "theme AS list_no", "trade_date", "cum_ret AS benchmark_cum_ret"
        )
        joined_df = strategy.join(benchmarks, LIST_DAY, "full").withColumn(
            "month", month_start("trade_date")
        )
        month_ends = days_df.filter("trade_date = month_end")
        monthly_holdings = month_ends.select(
            "list_no", month_start("month_end").alias("month"), "held_themes"
        )
        return joined_df.join(monthly_holdings, ["list_no", "month"], "left").select(
            *LIST_DAY,
            coalesce("held_themes", array()).alias("held_themes"),
            "ret",
            "cum_ret",
            "benchmark_cum_ret"
        )
