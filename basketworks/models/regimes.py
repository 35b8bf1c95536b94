"""Calm, rally and crash regime detection with a three-state hidden Markov model (HMM) of daily theme returns.

Each theme gets its own model, refitted every few weeks by expectation maximization (EM) on an expanding window of
returns. Fitting is vectorized across several hundred themes, with one array operation per day.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketworks.models.vectors import to_padded_matrix
from basketworks.operators.histories import pack_histories

REGIMES = ("calm", "rally", "crash")
REFIT_DAYS = 20
# EM convergence threshold: absolute for probabilities, relative to the RMS return for means and standard deviations.
TOLERANCE = 2e-3
THEMES_PER_BATCH = 500
CRASH_PROBABILITY_THRESHOLD = 0.5

# Regime priors, with means and standard deviations in units of the theme's RMS daily return. The prior counts as
# PRIOR_DAYS pseudo-observations per regime, and the bounds on the means prevent label switching.
PRIOR_MEANS = np.array([0.0, 0.6, -0.8])
PRIOR_STDDEVS = np.array([0.8, 1.0, 1.4])
PRIOR_TRANSITIONS = np.array(
    [[0.96, 0.02, 0.02], [0.06, 0.92, 0.02], [0.06, 0.04, 0.90]]
)
PRIOR_REGIME_PROBS = np.array([0.6, 0.25, 0.15])
PRIOR_DAYS = 15
MEAN_BOUNDS = (np.array([-0.1, 0.25, -np.inf]), np.array([0.1, np.inf, -0.25]))
MIN_TRANSITION_PROB = 1e-4


class RegimeModel(NamedTuple):
    """HMM parameters per theme: regime `means`, standard deviations (`spreads`) and transition matrix (`moves`)."""

    means: np.ndarray
    spreads: np.ndarray
    moves: np.ndarray


def filter_regimes(returns: np.ndarray, model: RegimeModel) -> np.ndarray:
    """Compute forward-filtered probabilities (day, theme, regime) from returns (day, theme). NaN marks a missing day."""
    log_likelihood = np.nan_to_num(
        -(((returns[:, :, None] - model.means) / model.spreads) ** 2) / 2
        - np.log(model.spreads)
    )
    probs = np.exp(log_likelihood - log_likelihood.max(axis=2, keepdims=True))
    predicted = PRIOR_REGIME_PROBS
    for day_probs in probs:
        day_probs *= predicted
        day_probs /= day_probs.sum(axis=1, keepdims=True)
        predicted = np.einsum("ti,tij->tj", day_probs, model.moves)
    return probs


def smooth_regimes(
    returns: np.ndarray, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward-backward smoothed regime probabilities and each theme's expected transition counts."""
    filtered = filter_regimes(returns, model)
    predicted = np.einsum("dti,tij->dtj", filtered[:-1], model.moves)
    smoothed = filtered.copy()
    for day in reversed(range(len(predicted))):
        smoothed[day] *= np.einsum(
            "tij,tj->ti", model.moves, smoothed[day + 1] / predicted[day]
        )
    ratios = smoothed[1:] / predicted * ~np.isnan(returns[1:, :, None])
    return smoothed, model.moves * np.einsum("dti,dtj->tij", filtered[:-1], ratios)


def fit_regimes(
    returns: np.ndarray, initial_model: RegimeModel | None = None
) -> RegimeModel:
    """Run EM to `TOLERANCE`, starting from `initial_model` or the prior. Each theme converges independently."""
    n_observations = np.maximum((~np.isnan(returns)).sum(axis=0), 1)
    scale = np.maximum(
        np.sqrt(np.nansum(returns**2, axis=0) / n_observations), MIN_TRANSITION_PROB
    )[:, None]
    prior = RegimeModel(
        scale * PRIOR_MEANS,
        scale * PRIOR_STDDEVS,
        np.tile(PRIOR_TRANSITIONS, (len(scale), 1, 1)),
    )
    model, active = RegimeModel(*map(np.copy, initial_model or prior)), np.arange(
        len(scale)
    )
    while len(active):
        old = RegimeModel(*(param[active] for param in model))
        new = _run_em_step(returns[:, active], old, scale[active])
        for param, values in zip(model, new, strict=True):
            param[active] = values
        delta = (
            np.maximum(abs(new.means - old.means), abs(new.spreads - old.spreads))
            / scale[active]
        )
        active = active[
            np.maximum(delta, abs(new.moves - old.moves).max(axis=2)).max(axis=1)
            >= TOLERANCE
        ]
    return model


def _run_em_step(
    returns: np.ndarray, model: RegimeModel, scale: np.ndarray
) -> RegimeModel:
    """Run one EM iteration and return the updated model."""
    values = np.nan_to_num(returns)[:, :, None]
    probs, transition_counts = smooth_regimes(returns, model)
    probs *= ~np.isnan(returns)[:, :, None]
    effective_days = probs.sum(axis=0) + PRIOR_DAYS
    means = (
        (probs * values).sum(axis=0) + PRIOR_DAYS * scale * PRIOR_MEANS
    ) / effective_days
    means = np.clip(means / scale, *MEAN_BOUNDS) * scale
    sum_squares = (probs * (values - means) ** 2).sum(axis=0) + PRIOR_DAYS * (
        scale * PRIOR_STDDEVS
    ) ** 2
    transition_counts += PRIOR_DAYS * PRIOR_TRANSITIONS
    return RegimeModel(
        means,
        np.sqrt(sum_squares / effective_days),
        transition_counts / transition_counts.sum(axis=2, keepdims=True),
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), THEMES_PER_BATCH):
            yield _label_histories(batch.slice(offset, THEMES_PER_BATCH))


def _compute_walk_forward_probs(returns: np.ndarray) -> np.ndarray:
    """Compute each day's regime probabilities using the latest model fitted before that day."""
    probs = np.full((*returns.shape, len(REGIMES)), np.nan)
    model = None
    for refit_day in range(REFIT_DAYS, len(returns), REFIT_DAYS):
        model = fit_regimes(returns[:refit_day], model)
        probs[refit_day : refit_day + REFIT_DAYS] = filter_regimes(
            returns[: refit_day + REFIT_DAYS], model
        )[refit_day:]
    return probs


def _label_histories(histories: pa.RecordBatch) -> pa.RecordBatch:
    returns = to_padded_matrix(histories["ret"])
    theme_idx, day_idx = np.nonzero(
        np.arange(len(returns)) < histories["ret"].value_lengths().to_numpy()[:, None]
    )
    returns[0] = (
        np.nan
    )  # The first return of a series is a placeholder, so treat it as missing.

    smoothed, _ = smooth_regimes(returns, fit_regimes(returns))
    walk_forward = _compute_walk_forward_probs(returns)
    stand_aside = np.zeros(returns.shape, bool)
    stand_aside[1:] = (
        walk_forward[:-1, :, REGIMES.index("crash")] > CRASH_PROBABILITY_THRESHOLD
    )
    return pa.record_batch(
        {
            "theme": histories["theme"].take(theme_idx),
            "trade_date": histories["trade_date"].flatten(),
            "ret": histories["ret"].flatten(),
            "regime": pa.array(REGIMES).take(
                smoothed[day_idx, theme_idx].argmax(axis=1)
            ),
            **{
                f"p_{name}": pa.array(
                    walk_forward[day_idx, theme_idx, i], from_pandas=True
                )
                for i, name in enumerate(REGIMES)
            },
            "stand_aside": stand_aside[day_idx, theme_idx],
        }
    )


def label_regimes(series: DataFrame) -> DataFrame:
    """Return one row per theme and date with `ret`, a regime label, regime probabilities and a risk-off signal.

    `regime` is the most likely state given the full history, so it is descriptive only. `p_calm`, `p_rally` and
    `p_crash` are point-in-time probabilities as of that day's close; they are null until the first fit. `stand_aside`
    is true if `p_crash` exceeded 0.5 at the previous close, so a backtest can use it without look-ahead bias.
    """
    return pack_histories(series, "ret", key="theme").mapInArrow(
        _label_batches,
        "theme string, trade_date date, ret double, regime string, "
        "p_calm double, p_rally double, p_crash double, stand_aside boolean",
    )
