"""Return and risk metrics for theme series. Each window spans one theme's dates, so work is balanced across themes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    count,
    get,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    regr_slope,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from basketworks.functions.returns import (
    TRADING_DAYS_PER_YEAR,
    annualize_volatility,
    by_date,
    round_for_comparison,
    drawdown,
    period_return,
    simple_return,
    so_far,
)
from basketworks.operators.histories import pack_histories
from basketworks.operators.prices import compute_observed_returns
from basketworks.operators.ranking import with_average_rank
from basketworks.workspace import materialize

TRAILING_MONTHS = (1, 3, 6, 12)
RISK_WINDOW_DAYS = 60
# A sum of squared deviations below this fraction of the sum of squares is rounding error: the series is constant.
RELATIVE_ROUNDING_TOLERANCE = 1e-13
# Terms summed over each window: theme return r, market return m, excess return e = r - m, and pairwise products.
RISK_TERMS = ("r", "m", "e", "rr", "mm", "ee", "rm")
THEMES_PER_BATCH = 128


def _join_benchmark_returns(
    series: DataFrame, benchmark_closes: DataFrame
) -> DataFrame:
    """Add `benchmark_ret`, which is null on the benchmark's first date and on dates with no benchmark close."""
    benchmark = compute_observed_returns(benchmark_closes).select(
        "trade_date", col("ret").alias("benchmark_ret")
    )
    return series.join(broadcast(benchmark), "trade_date", "left")


def _with_paired_returns(series: DataFrame, benchmark_closes: DataFrame) -> DataFrame:
    """Add `benchmark_ret` and set both returns to null on each theme's first row, where 0 is only a placeholder."""
    is_observed = row_number().over(by_date("theme")) > 1
    paired = _join_benchmark_returns(series, benchmark_closes)
    return paired.withColumns(
        {name: when(is_observed, col(name)) for name in ("ret", "benchmark_ret")}
    )


def build_scorecard(series: DataFrame, benchmark_closes: DataFrame) -> DataFrame:
    """Compute total return, annualized volatility, Sharpe ratio, maximum drawdown and beta for each theme."""
    daily = _with_paired_returns(series, benchmark_closes)
    daily = daily.withColumn("drawdown", drawdown(col("cum_ret"), by_date("theme")))
    volatility = annualize_volatility(stddev_samp("ret"))
    return daily.groupBy("theme").agg(
        count("ret").alias("n_returns"),
        max_by("cum_ret", "trade_date").alias("total_ret"),
        volatility.alias("volatility"),
        try_divide(TRADING_DAYS_PER_YEAR * avg("ret"), volatility).alias("sharpe"),
        F.min("drawdown").alias("max_drawdown"),
        regr_slope("ret", "benchmark_ret").alias("beta"),
    )


def compute_rolling_risk(
    series: DataFrame, benchmark_closes: DataFrame, n_days: int = RISK_WINDOW_DAYS
) -> DataFrame:
    """Compute volatility, tracking error and beta over the trailing `n_days` dates with theme and benchmark returns."""
    histories = pack_histories(
        _join_benchmark_returns(series, benchmark_closes),
        "ret",
        "benchmark_ret",
        key="theme",
    )
    sums = _compute_rolling_sums(histories, n_days)

    def covariance(pair: str) -> Column:
        return (col(pair) - col(pair[0]) * col(pair[1]) / n_days) / (n_days - 1)

    def annualized_stddev(pair: str) -> Column:
        return annualize_volatility(sqrt(greatest(covariance(pair), lit(0.0))))

    has_benchmark_variance = covariance("mm") * (
        n_days - 1
    ) > RELATIVE_ROUNDING_TOLERANCE * col("mm")
    return sums.select(
        "theme",
        "trade_date",
        annualized_stddev("rr").alias("volatility"),
        annualized_stddev("ee").alias("tracking_error"),
        when(has_benchmark_variance, covariance("rm") / covariance("mm")).alias("beta"),
    )


def _compute_rolling_sums(histories: DataFrame, window_size: int) -> DataFrame:
    """Sum `RISK_TERMS` over each theme's trailing `window_size` return pairs, emitting only full windows.

    Each theme's first date is excluded. The windows slide over the history arrays, so the wide output rows are never
    sorted or buffered. Each window is summed independently, so values outside it cannot affect its precision.
    """

    def sum_windows(
        dates: pa.Array, theme_rets: pa.Array, benchmark_rets: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        valid_indices = 1 + np.flatnonzero(benchmark_rets[1:].is_valid())
        if len(valid_indices) < window_size:
            return dates[:0], np.zeros((len(RISK_TERMS), 0))
        r, m = (
            values.fill_null(0.0).to_numpy()[valid_indices]
            for values in (theme_rets, benchmark_rets)
        )
        e = np.where(np.asarray(theme_rets.is_valid())[valid_indices], r - m, 0.0)
        terms = np.stack([r, m, e, r * r, m * m, e * e, r * m])
        return dates.take(valid_indices[window_size - 1 :]), sliding_window_view(
            terms, window_size, axis=1
        ).sum(axis=2)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), THEMES_PER_BATCH):
                themes, *arrays = batch.slice(start, THEMES_PER_BATCH).columns
                results = [
                    sum_windows(*(cell.values for cell in row))
                    for row in zip(*arrays, strict=True)
                ]
                dates, sums = zip(*results, strict=True)
                repeated_themes = themes.take(
                    np.repeat(np.arange(len(themes)), list(map(len, dates)))
                )
                output_columns = [
                    repeated_themes,
                    pa.concat_arrays(dates),
                    *np.hstack(sums),
                ]
                yield pa.record_batch(
                    output_columns, names=["theme", "trade_date", *RISK_TERMS]
                )

    schema_template = histories.select(
        "theme", get("trade_date", 0).alias("trade_date")
    )
    return histories.mapInArrow(
        process_batches,
        schema_template.withColumns(dict.fromkeys(RISK_TERMS, lit(0.0))).schema,
    )


def find_drawdowns(series: DataFrame) -> DataFrame:
    """Return one row per theme and drawdown (consecutive dates below a prior peak), with trough and recovery dates."""
    theme_window = by_date("theme")
    level = col("level")
    daily = series.withColumn(
        "level", round_for_comparison(1 + col("cum_ret"))
    ).withColumns(
        {
            "peak": F.max(level).over(so_far(theme_window)),
            "next_date": lead("trade_date").over(theme_window),
        }
    )
    below_peak = level < col("peak")
    daily = daily.withColumn(
        "peak_date",
        F.max(when(~below_peak, col("trade_date"))).over(so_far(theme_window)),
    )
    episodes = daily.filter(below_peak).groupBy("theme", "peak_date")
    return episodes.agg(
        F.min(struct(level, "trade_date"))["trade_date"].alias("trough_date"),
        max_by("next_date", "trade_date").alias("recovery_date"),
        count("*").alias("n_days"),
        simple_return(F.min(level), F.max("peak")).alias("depth"),
    )


def compute_trailing_performance(
    series: DataFrame, horizons: Sequence[int] = TRAILING_MONTHS
) -> DataFrame:
    """Compute each theme's trailing return and rank per horizon in calendar months; null if history is too short."""
    levels = materialize(series.select("theme", "trade_date", "cum_ret"))
    levels = levels.withColumn("as_of", levels.agg(F.max("trade_date")).scalar())
    periods = []
    for n_months in horizons:
        candidate_date = when(
            col("trade_date") <= add_months("as_of", -n_months), col("trade_date")
        )
        ret = period_return(
            max_by("cum_ret", "trade_date"), max_by("cum_ret", candidate_date)
        )
        base_date = F.max(candidate_date).alias("base_date")
        periods.append(
            struct(lit(n_months).alias("n_months"), base_date, ret.alias("ret"))
        )
    themes = levels.groupBy("theme", "as_of").agg(array(*periods).alias("periods"))
    returns = themes.select("theme", "as_of", inline("periods"))
    ranked = with_average_rank(
        returns, ["n_months"], round_for_comparison("ret"), spread_by="theme"
    )
    return ranked.select("theme", "n_months", "as_of", "base_date", "ret", "avg_rank")
