"""A monthly rotation into the themes with the best recent momentum."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    inline,
    lag,
    lit,
    map_from_entries,
    map_values,
    max_by,
    posexplode,
    product,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from basketworks.functions.dates import is_in_dates
from basketworks.functions.returns import (
    annualize_volatility,
    before,
    by_date,
    round_for_comparison,
    compound_return,
    cumulative,
    drawdown,
    zero_if_null,
    period_return,
)
from basketworks.operators.membership import count_theme_members
from basketworks.operators.prices import daily_returns
from basketworks.operators.ranking import (
    top_n_per_group,
    selection_flag,
    filter_top_ranked,
    with_average_rank,
)
from basketworks.operators.trading_calendar import (
    create_day_table,
    collect_distinct_days,
    cross_join_days,
)
from basketworks.workspace import materialize, materialize_table


class Strategy(NamedTuple):
    """Hold the `top_n` themes that gained most over the last `lookback` month ends, each weighted 1 / `top_n`."""

    lookback: int = 1
    top_n: int = 2


STRATEGY_KEYS = list(Strategy._fields)
DEFAULT_STRATEGY = Strategy()
STRATEGY_GRID = tuple(
    Strategy(lookback, top_n) for lookback in (1, 2, 3, 6) for top_n in (1, 2, 3, 5, 10)
)
COST_RATE = 0.003
WARM_UP_MONTHS = 3


class SeriesHistory:
    """A theme series and its calendar, computed once and reused across backtest passes."""

    def __init__(self, series: DataFrame):
        self.series = materialize(
            series.select("theme", "trade_date", "ret", "cum_ret")
        )

    @cached_property
    def dates(self) -> list[date]:
        """The sorted distinct dates across all themes."""
        return collect_distinct_days(self.series)

    @cached_property
    def month_ends(self) -> list[date]:
        """The last of the `dates` in each month."""
        return list({(day.year, day.month): day for day in self.dates}.values())

    @cached_property
    def days(self) -> DataFrame:
        """A calendar table of `dates` with `trade_date`, 1-based `month_no` and `month_end`."""
        month_no = (
            size(F.filter(self._month_end_array, lambda end: end < col("trade_date")))
            + 1
        )
        days = create_day_table(self.series.sparkSession, self.dates).select(
            "trade_date", month_no.alias("month_no")
        )
        return days.withColumn(
            "month_end", get(self._month_end_array, col("month_no") - 1)
        )

    @cached_property
    def _month_end_array(self) -> Column:
        return lit(self.month_ends).cast("array<date>")

    @property
    def months(self) -> DataFrame:
        """One row per month: `month_no` and `month_end`, the month's last date across all themes."""
        return self.days.filter(col("trade_date") == col("month_end")).drop(
            "trade_date"
        )

    @property
    def themes(self) -> DataFrame:
        """The distinct themes in the series."""
        return self.series.select("theme").distinct()

    def month_no(self, month_end_col: str) -> Column:
        """Map a column of month-end dates to `month_no`."""
        return (
            array_position(self._month_end_array, col(month_end_col))
            .cast("int")
            .alias("month_no")
        )

    @property
    def month_end_levels(self) -> DataFrame:
        """Each theme's `cum_ret` on the month ends where it has a row. Gaps are not forward-filled."""
        levels = self.series.filter(is_in_dates("trade_date", self.month_ends))
        return levels.select(
            col("trade_date").alias("month_end"),
            "theme",
            "cum_ret",
            self.month_no("trade_date"),
        )

    def month_grid(self) -> DataFrame:
        """Return `month_end_levels` for every theme and month end, with null `cum_ret` for missing rows."""
        level = when(
            is_in_dates("trade_date", self.month_ends), struct("trade_date", "cum_ret")
        )
        theme_levels = self.series.groupBy("theme").agg(
            map_from_entries(collect_list(level)).alias("levels")
        )
        grid = theme_levels.select(
            "*", posexplode(self._month_end_array).alias("offset", "month_end")
        )
        return grid.selectExpr(
            "month_end",
            "theme",
            "levels[month_end] AS cum_ret",
            "offset + 1 AS month_no",
        )

    def aligned(self) -> DataFrame:
        """Align every theme to the full calendar, with null returns on missing dates."""
        grid = cross_join_days(self.themes, self.days.select("trade_date"))
        return grid.join(self.series, ["theme", "trade_date"], "left")


def cum_return_at_offset(month_offset: int) -> Column:
    """Return the theme's `cum_ret` in `month_end_levels` at an exact signed month offset, or null if missing."""
    window = (
        Window.partitionBy("theme")
        .orderBy("month_no")
        .rangeBetween(month_offset, month_offset)
    )
    return F.max("cum_ret").over(window)


def momentum_score(lookback: int) -> Column:
    """Compute the change in cumulative return over `lookback` month ends, treating a missing earlier value as 0.

    This is a difference rather than a period return, so it favors themes that have already risen.
    """
    if lookback < 1:
        raise ValueError("the lookback must be at least one month")
    return col("cum_ret") - zero_if_null(cum_return_at_offset(-lookback))


def _explode_strategies(strategies: Sequence[Strategy]) -> Column:
    """Generate the columns `lookback` and `top_n`, one row per strategy."""
    structs = ", ".join(
        f"named_struct('lookback', {s.lookback:d}, 'top_n', {s.top_n:d})"
        for s in sorted(set(strategies))
    )
    return expr(f"inline(array({structs}))")


def held_themes(history: SeriesHistory, strategies: Sequence[Strategy]) -> DataFrame:
    """Select the themes that each strategy holds, returning lookback, top_n, month_no and theme.

    Each month's holdings are the top-ranked themes at the previous month end. Ties get their average rank, which
    leaves fewer than 2 x `top_n` themes per strategy and month, so this table can always be broadcast.
    """
    lookbacks = sorted({strategy.lookback for strategy in strategies})
    score_structs = [
        struct(
            lit(n).alias("scored_over"),
            round_for_comparison(momentum_score(n)).alias("score"),
        )
        for n in lookbacks
    ]
    scores = history.month_end_levels.withColumn("scores", array(*score_structs))
    scores = scores.select("month_no", "theme", inline("scores"))
    top_ranked = filter_top_ranked(
        scores,
        ["scored_over", "month_no"],
        "score",
        "theme",
        max(s.top_n for s in strategies),
    )
    selected = top_ranked.select("*", _explode_strategies(strategies)).filter(
        "scored_over = lookback AND avg_rank <= top_n"
    )
    return materialize(
        selected.select(
            *STRATEGY_KEYS, (col("month_no") + 1).alias("month_no"), "theme"
        )
    )


class Backtest:
    """A backtest of one or more strategies over the same series."""

    def __init__(
        self, history: SeriesHistory, strategies: Sequence[Strategy] = STRATEGY_GRID
    ):
        if any(min(strategy) < 1 for strategy in strategies):
            raise ValueError(
                "a strategy must look back at least one month and hold at least one theme"
            )
        self.history = history
        self.strategies = strategies

    @cached_property
    def held(self) -> DataFrame:
        """The result of `held_themes` for these strategies."""
        return held_themes(self.history, self.strategies)

    def portfolios(self) -> DataFrame:
        """Return one row per strategy and month with the array of held `themes`, which is empty in the first month."""
        grouped = self._positions(self.history.months).groupBy(
            *STRATEGY_KEYS, "month_no", "month_end"
        )
        return grouped.agg(collect_list("theme").alias("themes"))

    def _positions(self, calendar: DataFrame) -> DataFrame:
        """Expand each calendar row by strategy and held `theme`. The theme is null if the strategy holds nothing."""
        grid = calendar.select("*", _explode_strategies(self.strategies))
        return grid.join(broadcast(self.held), [*STRATEGY_KEYS, "month_no"], "left")

    def contributions(self) -> DataFrame:
        """Compute each held theme's daily contribution per strategy: `ret` / `top_n`, regardless of the number held."""
        held_days = self.held.join(broadcast(self.history.days), "month_no")
        held_returns = self.history.series.join(
            broadcast(held_days), ["theme", "trade_date"]
        )
        return held_returns.select(
            *STRATEGY_KEYS,
            "trade_date",
            "theme",
            (col("ret") / col("top_n")).alias("contribution"),
        )

    @cached_property
    def _ledger(self) -> DataFrame:
        """One row per strategy and date with its month, the held `themes` and their return contributions (`earned`).

        The table is only calendar-sized, so it is materialized once and read as one partition to avoid more shuffles.
        """
        positions = self._positions(self.history.days)
        held_returns = self.history.series.drop("cum_ret").join(
            broadcast(positions), ["theme", "trade_date"]
        )
        contribution = when(
            col("ret").isNotNull(), struct("theme", col("ret") / col("top_n"))
        )
        entries = positions.unionByName(
            held_returns, allowMissingColumns=True
        ).repartition(*STRATEGY_KEYS)
        daily = entries.groupBy(*STRATEGY_KEYS, *self.history.days.columns).agg(
            collect_set("theme").alias("themes"),
            map_from_entries(sort_array(collect_list(contribution))).alias("earned"),
        )
        return materialize_table(daily).coalesce(1)

    def daily_returns(self) -> DataFrame:
        """Return one row per strategy and date with `month_no`, `month_end`, `n_held`, `ret` and `cum_ret`."""
        ret = aggregate(map_values("earned"), lit(0.0), lambda acc, x: acc + x)
        daily = self._ledger.withColumns(
            {"n_held": size("themes").cast("long"), "ret": ret}
        ).drop("themes", "earned")
        return daily.withColumn(
            "cum_ret", cumulative(col("ret"), by_date(*STRATEGY_KEYS))
        )

    def monthly_returns(self) -> DataFrame:
        """Return one row per strategy and month with its compounded `ret`."""
        grouped = self.daily_returns().groupBy(*STRATEGY_KEYS, "month_no", "month_end")
        return grouped.agg(compound_return(col("ret")).alias("ret"))

    def summary(self) -> DataFrame:
        """Summarize each strategy: total return, volatility, maximum drawdown and (month, theme) position count."""
        daily = self.daily_returns().withColumn(
            "drawdown", drawdown(col("cum_ret"), by_date(*STRATEGY_KEYS))
        )
        return daily.groupBy(*STRATEGY_KEYS).agg(
            max_by("cum_ret", "trade_date").alias("total_ret"),
            annualize_volatility(stddev_samp("ret")).alias("volatility"),
            F.min("drawdown").alias("max_drawdown"),
            F.sum(when(col("trade_date") == col("month_end"), col("n_held"))).alias(
                "n_positions"
            ),
        )

    def walk_forward(self, warm_up_months: int = WARM_UP_MONTHS) -> DataFrame:
        """For each month after the warm-up, select the strategy with the highest return over all prior months."""
        past_ret = (
            product(1 + col("ret")).over(
                before(by_date(*STRATEGY_KEYS, day="month_end"))
            )
            - 1
        )
        monthly = (
            self.monthly_returns()
            .withColumn("past_ret", past_ret)
            .filter(col("month_no") > warm_up_months)
        )
        selected = top_n_per_group(
            monthly,
            ["month_end"],
            [round_for_comparison("past_ret").desc(), *STRATEGY_KEYS],
            1,
        )
        cum_ret = cumulative(col("ret"), by_date(day="month_end"))
        return selected.select(
            "month_end", *STRATEGY_KEYS, "past_ret", "ret", cum_ret.alias("cum_ret")
        )


class Rotation(Backtest):
    """A single-strategy backtest with detailed reports."""

    def __init__(self, history: SeriesHistory, strategy: Strategy = DEFAULT_STRATEGY):
        super().__init__(history, [strategy])
        self.strategy = strategy
        self.themes = history.themes

    def signal(self) -> DataFrame:
        """Return one row per theme and month end with its `score`, `avg_rank` and `held` flag for that month."""
        score = momentum_score(self.strategy.lookback)
        scores = self.history.month_grid().select(
            "month_no", "month_end", "theme", score.alias("score")
        )
        ranked = with_average_rank(
            scores, ["month_no"], round_for_comparison("score"), spread_by="theme"
        )
        held_flag = selection_flag(
            lag("avg_rank").over(by_date("theme", day="month_end")), self.strategy.top_n
        )
        return ranked.select(
            "month_end", "theme", "score", "avg_rank", held_flag.alias("held")
        )

    def allocation(self) -> DataFrame:
        """Return one row per theme and date with its `held` flag, stacked-chart upper bound and return contribution."""
        return cross_join_days(
            self.themes, self._ledger.select("trade_date", "themes", "earned")
        ).select(
            "trade_date",
            "theme",
            array_contains("themes", col("theme")).cast("int").alias("held"),
            size(F.filter("themes", lambda held_theme: held_theme <= col("theme")))
            .cast("long")
            .alias("stack_top"),
            zero_if_null(try_element_at("earned", "theme")).alias("contribution"),
        )

    def against_benchmark(self, benchmark_closes: DataFrame) -> DataFrame:
        """Full outer join the strategy and benchmark returns on date, leaving nulls where either has no row."""
        # coalesce(1) would run all upstream cleaning in one task; repartition(1) sends it just one row per date.
        closes = benchmark_closes.repartition(1)
        benchmark = daily_returns(closes).selectExpr(
            "trade_date", "cum_ret AS benchmark_cum_ret"
        )
        strategy = self.daily_returns().select("trade_date", "n_held", "ret", "cum_ret")
        return strategy.join(benchmark, "trade_date", "full")

    def held_series(self) -> DataFrame:
        """Return the full series history of every theme held at any point."""
        return self.history.series.join(broadcast(self.held), "theme", "left_semi")

    def standing_aside(self, pauses: DataFrame) -> DataFrame:
        """Compare the strategy with a variant that holds a theme's weight in cash on the (theme, trade_date) `pauses`."""
        paused = (
            self.contributions()
            .join(pauses, ["theme", "trade_date"], "left_semi")
            .groupBy("trade_date")
        )
        paused_totals = paused.agg(
            count("*").alias("n_aside"), F.sum("contribution").alias("forgone")
        )
        guarded_ret = col("ret") - zero_if_null("forgone")
        daily = self.daily_returns().join(
            broadcast(paused_totals), "trade_date", "left"
        )
        return daily.select(
            "trade_date",
            "n_held",
            zero_if_null("n_aside").alias("n_aside"),
            "ret",
            guarded_ret.alias("guarded_ret"),
            "cum_ret",
            cumulative(guarded_ret, by_date(*STRATEGY_KEYS)).alias("guarded_cum_ret"),
        )

    def net_of_costs(self, cost_rate: float = COST_RATE) -> DataFrame:
        """Compute monthly counts of themes bought and sold, and returns net of `cost_rate` on the traded value."""
        window = by_date(*STRATEGY_KEYS, day="month_end")
        prev_themes = coalesce(lag("themes").over(window), array())
        trades = self.portfolios().select(
            "month_no",
            size(array_except("themes", prev_themes)).cast("long").alias("n_bought"),
            size(array_except(prev_themes, "themes")).cast("long").alias("n_sold"),
        )
        cost = (col("n_bought") + col("n_sold")) * (cost_rate / self.strategy.top_n)
        net_ret = (1 + col("ret")) * (1 - cost) - 1
        monthly = self.monthly_returns().join(broadcast(trades), "month_no")
        return monthly.select(
            "month_end",
            "n_bought",
            "n_sold",
            col("ret").alias("gross_ret"),
            cost.alias("cost"),
            net_ret.alias("net_ret"),
            cumulative(net_ret, window).alias("net_cum_ret"),
        )

    def stock_positions(self, members: DataFrame) -> DataFrame:
        """Compute each stock's current and previous monthly target weights, so exited positions are included."""
        weights = count_theme_members(members).join(broadcast(self.held), "theme")
        weights = weights.select(
            "theme", "month_no", (1 / (col("top_n") * col("n_members"))).alias("stake")
        )
        member_weights = members.join(broadcast(weights), "theme").withColumn(
            "months_ago", explode(lit([0, 1]))
        )
        is_current = col("months_ago") == 0
        positions = member_weights.groupBy(
            (col("month_no") + col("months_ago")).alias("month_no"), "code"
        ).agg(
            count_if(is_current).alias("n_themes"),
            zero_if_null(F.sum(when(is_current, col("stake")))).alias("weight"),
            zero_if_null(F.sum(when(~is_current, col("stake")))).alias("prev_weight"),
        )
        return positions.join(broadcast(self.history.months), "month_no").drop(
            "month_no"
        )


class RecordedRotation(Rotation):
    """A rotation that reads its themes and holdings from a stored `signal` to avoid recomputing scores."""

    def __init__(self, history: SeriesHistory, strategy: Strategy, signal: DataFrame):
        super().__init__(history, strategy)
        self.held = signal.filter("held = 1").select(
            _explode_strategies([strategy]), history.month_no("month_end"), "theme"
        )
        self.themes = signal.filter(
            is_in_dates("month_end", history.month_ends[:1])
        ).select("theme")


def compute_quintile_returns(
    history: SeriesHistory, lookback: int = DEFAULT_STRATEGY.lookback
) -> DataFrame:
    """Compute next month's mean theme return by current score quintile. Quintile 1 is best; ties share a quintile."""
    observations = history.month_end_levels.select(
        "month_end",
        "theme",
        momentum_score(lookback).alias("score"),
        period_return(cum_return_at_offset(1), col("cum_ret")).alias("next_ret"),
    ).filter(col("month_end") < history.days.agg(F.max("trade_date")).scalar())
    ranked = with_average_rank(
        observations, ["month_end"], round_for_comparison("score"), spread_by="theme"
    )
    quintile = 1 + floor(5 * (col("avg_rank") - 1) / col("group_size"))
    return ranked.groupBy("month_end", quintile.cast("int").alias("quintile")).agg(
        count("*").alias("n_themes"),
        count("next_ret").alias("n_followed"),
        avg("score").alias("mean_score"),
        avg("next_ret").alias("mean_next_ret"),
    )
