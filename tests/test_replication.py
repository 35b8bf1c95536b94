"""Check sparse theme-replicating baskets against a NumPy reference on the dense panel."""

from itertools import combinations

import numpy as np
import pytest

from basketworks.models.replication import build_replicating_baskets
from basketworks.operators.prices import build_return_histories
from basketworks.plans import learning
from basketworks.plans.inputs import Inputs
from basketworks.plans.inputs_sql import CLOSES, LISTED, PANEL
from tests.builders import make_edge_case_tables, listed, write_market_data
from tests.compare import run_sql

GAPS = f"""
    WITH {CLOSES}, {LISTED}, {PANEL}
    SELECT theme, code, list(gap ORDER BY trade_date) AS gaps
    FROM (SELECT *, ret - avg(ret) OVER (PARTITION BY theme, trade_date) AS gap FROM panel) GROUP BY ALL"""


def error(deviation: np.ndarray) -> float:
    return float(np.sqrt(np.mean(deviation**2)))


def compute_min_tracking_error(
    deviations: list[np.ndarray], max_size: int = 5
) -> float:
    """Fit each subset of up to max_size stocks by least squares and return the lowest long-only tracking error."""
    errors = []
    for first, *rest in (
        subset
        for size in range(1, max_size + 1)
        for subset in combinations(deviations, size)
    ):
        design_matrix = (np.array(rest).reshape(-1, len(first)) - first).T
        weights = np.linalg.lstsq(design_matrix, -first, rcond=None)[0]
        if (weights >= 0).all() and weights.sum() <= 1:
            errors.append(error(first + design_matrix @ weights))
    return min(errors)


def validate_baskets(baskets: list, data_dir: str) -> dict[str, dict[str, np.ndarray]]:
    themes = {}
    for row in run_sql(GAPS, data_dir).to_pylist():
        themes.setdefault(row["theme"], {})[row["code"]] = np.array(row["gaps"])
    assert sorted((row.theme, row.n_members) for row in baskets) == sorted(
        (name, len(themes[name])) for name in themes
    )
    for row in baskets:
        deviations = themes[row.theme]
        selected = [deviations[code] for code in row.codes]
        closest = sorted(
            deviations, key=lambda code: (round(error(deviations[code]), 10), code)
        )[:5]
        assert (
            row.codes == sorted(set(row.codes))[:5]
            and min(row.weights) > 0
            and sum(row.weights) == pytest.approx(1)
        )
        assert row.tracking_error == pytest.approx(
            error(np.dot(row.weights, selected)), abs=1e-12
        )
        assert row.baseline_error == pytest.approx(
            error(np.mean([deviations[code] for code in closest], axis=0)), abs=1e-12
        )
        assert (
            row.tracking_error
            <= min(row.baseline_error, compute_min_tracking_error(selected)) + 1e-7
        )
    return themes


def test_baskets_beat_baseline_and_are_near_optimal(spark, large_sample_dir):
    baskets = learning.sparse_replication(spark, large_sample_dir).collect()
    themes = validate_baskets(baskets, large_sample_dir)
    nontrivial = [row for row in baskets if row.n_members > 5]
    assert sum(row.tracking_error for row in nontrivial) < 0.85 * sum(
        row.baseline_error for row in nontrivial
    )
    tractable = [row for row in nontrivial if row.n_members <= 10]
    optimal_error = sum(
        compute_min_tracking_error(list(themes[row.theme].values()))
        for row in tractable
    )
    assert (
        0 < optimal_error
        and sum(row.tracking_error for row in tractable) < 1.02 * optimal_error
    )


def test_three_level_tournament_builds_valid_baskets_on_edge_cases(
    spark, tmp_path, tiny_slices
):
    tables = make_edge_case_tables()
    unpriced_codes = [f"unpriced {n}" for n in range(30)]
    tables["members"] += [("wide", code) for code in unpriced_codes]
    tables["listing"] += map(listed, unpriced_codes)
    inputs = Inputs(spark, write_market_data(tmp_path, **tables))
    baskets = build_replicating_baskets(
        inputs.listed_members, build_return_histories(inputs.closes), elimination=2
    )
    validate_baskets(baskets.collect(), inputs.folder)
