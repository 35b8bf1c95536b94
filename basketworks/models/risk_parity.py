"""Risk parity weights, under which every member contributes equally to its theme's risk.

Off-diagonal covariances are shrunk by half, which keeps the solution unique even with more members than days.
Let z be a member's unit return vector, y its weight times its volatility, and p = sum(y z) the portfolio's return
series. Equal risk contributions then mean y (y + z.p) = 1 up to scale, so each y follows from p alone, and p
minimizes a strictly convex function with one variable per trading day. Newton's method needs only sums over the
members, so the covariance matrix is never built and a large theme can be aggregated across many tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from basketworks.models.vectors import to_list_array, to_matrix, vector_sum
from basketworks.operators.skew import (
    lookup_join,
    salted_join,
    get_max_slice_rows,
    with_slices,
)
from basketworks.workspace import IterationCheckpointer, materialize

# Themes of up to this many slices (by default 20,000 members, or about 45 MB) are solved in a single task.
SLICES_PER_TASK = 10
STEP_TOLERANCE = 1e-5
MAX_STEPS = 200
SOLVER_STATE_SCHEMA = (
    "trial array<double>, best array<double>, best_value double, done boolean"
)


class SolverState(NamedTuple):
    """The next portfolio series to evaluate, the best one so far with its objective value, and a convergence flag."""

    trial: np.ndarray
    best: np.ndarray
    best_value: float
    done: bool


def _solve_raw_weights(exposures: np.ndarray) -> np.ndarray:
    """Solve y (y + exposure) = 1 for the positive root y."""
    return np.exp(-np.arcsinh(exposures / 2))


def _init_solver_state(vector_total: np.ndarray, n_members: int) -> SolverState:
    """Initialize with equal raw weights, scaled so that the mean risk contribution is 1."""
    trial = vector_total * np.sqrt(
        n_members / (n_members + vector_total @ vector_total)
    )
    return SolverState(trial, trial, np.inf, False)


def _compute_newton_sums(vectors: np.ndarray, trial: np.ndarray) -> np.ndarray:
    """Return these members' partial sums of the objective, gradient and Hessian as one flat array for aggregation."""
    raw_weights = _solve_raw_weights(vectors @ trial)
    squares = raw_weights * raw_weights
    hessian = (vectors.T * (squares / (1 + squares))) @ vectors
    return np.concatenate(
        [
            [np.sum(squares / 2 + np.log(raw_weights))],
            raw_weights @ vectors,
            hessian.ravel(),
        ]
    )


def _take_newton_step(state: SolverState, sums: np.ndarray) -> SolverState:
    """Take a Newton step, or backtrack by halving the previous step if it increased the objective."""
    trial = np.asarray(state.trial)
    size = len(state.trial)
    objective = trial @ trial / 2 + sums[0]
    if objective > state.best_value + 1e-11 * (
        1 + abs(state.best_value) + trial @ trial
    ):
        return state._replace(trial=(trial + state.best) / 2)
    step = np.linalg.solve(
        np.eye(size) + sums[1 + size :].reshape(size, size), sums[1 : 1 + size] - trial
    )
    return SolverState(
        trial + step,
        trial,
        float(objective),
        bool(np.linalg.norm(step) < STEP_TOLERANCE),
    )


def _solve_theme(members: pa.Table) -> pa.Table:
    vectors = to_matrix(members["vector"])
    if len(vectors) < vectors.shape[1]:
        # Reduce to one dimension per member. The QR decomposition preserves pairwise dot products.
        vectors = np.linalg.qr(vectors.T, mode="r").T
    state = _init_solver_state(vectors.sum(axis=0), len(vectors))
    for _ in range(MAX_STEPS):
        state = _take_newton_step(state, _compute_newton_sums(vectors, state.trial))
        if state.done:
            weights = (
                _solve_raw_weights(vectors @ state.trial)
                / members["volatility"].to_numpy()
            )
            return members.drop_columns("vector").append_column(
                "weight", pa.array(weights / weights.sum())
            )
    raise ArithmeticError(f"the weights of {members['theme'][0]} did not converge")


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        themes = batch["theme"].dictionary_encode()
        vectors = to_matrix(batch["vector"])
        trials = to_matrix(batch["trial"])
        for theme_idx, theme in enumerate(themes.dictionary.to_pylist()):
            row_idx = np.flatnonzero(themes.indices.to_numpy() == theme_idx)
            sums = _compute_newton_sums(vectors[row_idx], trials[row_idx[0]])
            yield pa.record_batch({"theme": [theme], "sums": to_list_array(sums[None])})


def _solve_sliced_themes(members: DataFrame) -> DataFrame:
    """Run Newton's method with one Spark pass per step. The state is small, with one row per sliced theme."""

    @arrow_udf(SOLVER_STATE_SCHEMA)
    def init_states(totals: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _init_solver_state(*args)._asdict()
                for args in zip(to_matrix(totals), counts.to_pylist(), strict=True)
            ]
        )

    @arrow_udf(SOLVER_STATE_SCHEMA)
    def update_states(states: pa.Array, sums: pa.Array) -> pa.Array:
        step_inputs = zip(states.to_pylist(), to_matrix(sums), strict=True)
        return pa.array(
            [
                _take_newton_step(SolverState(**theme_state), total)._asdict()
                for theme_state, total in step_inputs
            ]
        )

    @arrow_udf("double")
    def compute_raw_weights(vectors: pa.Array, trials: pa.Array) -> pa.Array:
        return pa.array(
            _solve_raw_weights((to_matrix(vectors) * to_matrix(trials)).sum(axis=1))
        )

    def with_trial(state: DataFrame) -> DataFrame:
        return lookup_join(
            members, state.select("theme", "search.trial"), ["theme"], spread_by="code"
        )

    totals = members.groupBy("theme").agg(
        vector_sum("vector").alias("total"), count("*").alias("n_members")
    )
    checkpointer = IterationCheckpointer(members.sparkSession)
    state = materialize(
        totals.select("theme", init_states("total", "n_members").alias("search"))
    )
    for _ in range(MAX_STEPS):
        unconverged = state.filter("NOT search.done")
        if unconverged.isEmpty():
            break
        partial_sums = with_trial(unconverged).mapInArrow(
            _compute_partial_sums, "theme string, sums array<double>"
        )
        sums = (
            partial_sums.groupBy("theme")
            .agg(vector_sum("sums").alias("sums"))
            .join(unconverged, "theme")
        )
        state = checkpointer.save(
            state.filter("search.done").union(
                sums.select("theme", update_states("search", "sums"))
            )
        )
    else:
        raise ArithmeticError("the weights of a wide theme did not converge")

    unnormalized = with_trial(state).withColumn(
        "raw", compute_raw_weights("vector", "trial") / col("volatility")
    )
    unnormalized = materialize(unnormalized.drop("vector", "trial"))
    with_totals = salted_join(
        unnormalized,
        unnormalized.groupBy("theme").agg(F.sum("raw").alias("total")),
        ["theme"],
        spread_by="code",
    )
    return with_totals.select(
        "theme", "code", "volatility", (col("raw") / col("total")).alias("weight")
    )


def compute_equal_risk_weights(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return theme, code, volatility and risk parity weight for each theme member that has a return vector."""
    max_task_rows = SLICES_PER_TASK * get_max_slice_rows(members.sparkSession)
    sliced = materialize(
        with_slices(members, ["theme"], spread_by="code", size=max_task_rows)
    )

    def with_vectors(df: DataFrame) -> DataFrame:
        return salted_join(df, vectors, ["code"], spread_by="theme")

    input_cols = ["theme", "code", "volatility", "vector"]
    small_themes = (
        with_vectors(sliced.filter("n_slices = 1")).select(*input_cols).groupBy("theme")
    )
    weights = small_themes.applyInArrow(
        _solve_theme, "theme string, code string, volatility double, weight double"
    )
    large_themes = sliced.filter("n_slices > 1")
    if large_themes.isEmpty():
        return weights
    partitioned = (
        with_vectors(large_themes)
        .repartition("theme", "slice")
        .sortWithinPartitions("theme")
    )
    return weights.unionByName(
        _solve_sliced_themes(materialize(partitioned.select(*input_cols)))
    )
