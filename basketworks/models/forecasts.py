"""Forecast next-month theme returns and next-day stock volatility."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, count, expr

from basketworks.functions.returns import before, by_date, period_return
from basketworks.models.vectors import to_list_array, to_matrix, to_padded_matrix
from basketworks.operators.momentum import SeriesHistory, cum_return_at_offset
from basketworks.operators.prices import build_return_histories
from basketworks.workspace import materialize

N_LAGS = 3
MIN_TRAINING_CASES = 20

DECAYS = tuple(percent / 100 for percent in range(90, 100))
WARM_UP_RETURNS = 20
MIN_RETURNS = 40


def monthly_return_forecasts(
    history: SeriesHistory, n_lags: int = N_LAGS, min_samples: int = MIN_TRAINING_CASES
) -> DataFrame:
    """Regress a theme's next monthly return on its last `n_lags` returns, refitting monthly on all earlier samples.

    The normal equations are aggregated by month and summed over an expanding window, so all fits need only one pass.
    """
    lag_cols = [f"ret_{lag}" for lag in range(n_lags)]
    samples = history.month_end_levels.select(
        "month_end",
        "theme",
        period_return(cum_return_at_offset(1), cum_return_at_offset(0)).alias("actual"),
        *[
            period_return(
                cum_return_at_offset(-lag), cum_return_at_offset(-lag - 1)
            ).alias(name)
            for lag, name in enumerate(lag_cols)
        ],
    )
    samples = materialize(samples.dropna(subset=lag_cols))
    features = ["1D", *lag_cols]
    products = [
        f"{left} * {right}" for left in features for right in [*features, "actual"]
    ]

    @arrow_udf("array<double>")
    def solve_normal_equations(sums: pa.Array) -> pa.Array:
        monthly_equations = to_matrix(sums).reshape(len(sums), len(features), -1)
        return to_list_array(
            np.array([_least_squares(equations) for equations in monthly_equations])
        )

    monthly_sums = samples.groupBy("month_end").agg(
        count("actual").alias("n_cases"),
        *[
            expr(f"sum({product}) FILTER (WHERE actual IS NOT NULL) AS sum_{i}")
            for i, product in enumerate(products)
        ],
    )
    training_window = before(by_date(day="month_end"))
    cum_sums = monthly_sums.select(
        "month_end",
        F.sum("n_cases").over(training_window).alias("n_train"),
        array(
            *[F.sum(f"sum_{i}").over(training_window) for i in range(len(products))]
        ).alias("sums"),
    )
    models = cum_sums.filter(col("n_train") >= max(min_samples, 1)).withColumn(
        "coefficients", solve_normal_equations("sums")
    )
    forecast = expr(
        " + ".join(
            f"coefficients[{i}] * {feature}" for i, feature in enumerate(features)
        )
    )
    with_coefficients = samples.join(broadcast(models), "month_end")
    return with_coefficients.select(
        "month_end", "theme", "n_train", forecast.alias("forecast"), "actual"
    )


def _least_squares(equations: np.ndarray) -> np.ndarray:
    """Solve the normal equations [X'X | X'y], scaling the features so that large ones do not cause precision loss."""
    moments = equations[:, :-1]
    targets = equations[:, -1]
    scale = np.sqrt(np.where(moments.diagonal() > 0, moments.diagonal(), 1))
    return (
        np.linalg.lstsq(moments / np.outer(scale, scale), targets / scale, rcond=None)[
            0
        ]
        / scale
    )


def volatility_forecasts(
    closes: DataFrame, decays: Sequence[float] = DECAYS
) -> DataFrame:
    """Forecast each stock's volatility using the EWMA variance decay factor that best fits its returns.

    The loss is the Gaussian negative log-likelihood after a warm-up period, and ties go to the slowest decay. Stocks
    with too few returns, or only zero returns during warm-up, are excluded.
    """
    decays_desc = np.array(sorted(decays, reverse=True))[:, None]

    def fit_ewma(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squared_returns = to_padded_matrix(batch["ret"])[1:] ** 2
            n_returns = np.count_nonzero(~np.isnan(squared_returns), axis=0)
            is_eligible = (n_returns >= MIN_RETURNS) & squared_returns[
                :WARM_UP_RETURNS
            ].any(axis=0)
            if is_eligible.any():
                loss, variance = _compute_ewma_variance(
                    squared_returns[:, is_eligible], decays_desc
                )
                best_decay_idx = loss.argmin(axis=0)
                stock_idx = np.arange(is_eligible.sum())
                yield pa.record_batch(
                    {
                        "code": batch["code"].filter(is_eligible),
                        "n_returns": n_returns[is_eligible],
                        "decay": decays_desc[best_decay_idx, 0],
                        "loss": loss[best_decay_idx, stock_idx],
                        "next_volatility": np.sqrt(variance[best_decay_idx, stock_idx]),
                    }
                )

    schema = (
        "code string, n_returns long, decay double, loss double, next_volatility double"
    )
    return (
        build_return_histories(closes).drop("trade_date").mapInArrow(fit_ewma, schema)
    )


def _compute_ewma_variance(
    squared_returns: np.ndarray, decays: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and final variance, shaped (decay, stock), from NaN-padded squared returns (day, stock)."""
    variance = np.tile(squared_returns[:WARM_UP_RETURNS].mean(axis=0), (len(decays), 1))
    loss = np.zeros_like(variance)
    for squared_return in squared_returns[WARM_UP_RETURNS:]:
        is_observed = ~np.isnan(squared_return)
        loss += np.where(is_observed, np.log(variance) + squared_return / variance, 0)
        variance = np.where(
            is_observed, decays * variance + (1 - decays) * squared_return, variance
        )
    return loss, variance
