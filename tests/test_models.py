"""Tests for models and approximations against full-data NumPy references and synthetic data with known structure."""

import itertools
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from basketworks.models import clusters, peers, regimes, risk_parity
from basketworks.plans import baskets, learning, similarity, weights
from basketworks.plans.inputs_sql import CLOSES, CURATED_SERIES, LISTED, STOCK_RETURNS
from basketworks.plans.rotation_sql import CURATED_ROTATION
from basketworks.sources import schemas
from tests.builders import day, make_df, listed
from tests.compare import assert_rows, assert_same_table, run_sql

STOCK_SERIES = f"""
    WITH {CLOSES}, {STOCK_RETURNS}
    SELECT code AS name, trade_date, ret FROM stock_returns SEMI JOIN listing USING (code)"""
THEME_SERIES = (
    f"WITH {CURATED_SERIES} SELECT theme AS name, trade_date, ret, cum_ret FROM series"
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)


def load_non_constant_series(sql: str, data_dir: str) -> pd.DataFrame:
    """Pivot returns to one row per trading day and one column per series, fill gaps with 0 and drop constant series."""
    trading_days = run_sql("FROM trading_days", data_dir)["trade_date"].to_pylist()
    panel = (
        run_sql(sql, data_dir)
        .to_pandas()
        .pivot(index="trade_date", columns="name", values="ret")
    )
    panel = panel.reindex(trading_days).fillna(0)
    return panel.loc[:, panel.nunique() > 1]


def normalize_rows(series: np.ndarray) -> np.ndarray:
    centered = series - series.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def make_vector_df(spark, key_col: str, series: np.ndarray):
    rows = zip(
        (f"{i:03d}" for i in itertools.count()),
        series.std(axis=1, ddof=1),
        normalize_rows(series),
        strict=False,
    )
    return make_df(
        spark, f"{key_col} string, volatility double, vector array<double>", list(rows)
    )


def assert_equal_risk(series: np.ndarray, weight: np.ndarray) -> None:
    covariance = np.atleast_2d(np.cov(series))
    contributions = weight * (
        (covariance + np.diag(covariance.diagonal())) / 2 @ weight
    )
    assert weight.min() > 0
    assert weight.sum() == pytest.approx(1)
    np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-6)


def test_factor_loadings_match_svd(spark, data_dir):
    series = load_non_constant_series(STOCK_SERIES, data_dir)
    left_vectors, singular_values, _ = np.linalg.svd(
        normalize_rows(series.T.to_numpy()), full_matrices=False
    )
    loadings = (
        left_vectors[:, 0] * singular_values[0] * np.sign(left_vectors[:, 0].sum())
    )
    expected = pd.DataFrame(
        {
            "code": series.columns,
            "loading": loadings,
            "explained_share": np.mean(loadings**2),
        }
    )
    assert_same_table(
        learning.market_factor_loadings(spark, data_dir), pa.table(expected)
    )


def test_nearly_all_stocks_are_assigned_to_nearest_centroid(spark, data_dir):
    series = load_non_constant_series(STOCK_SERIES, data_dir)
    result = learning.theme_discovery(spark, data_dir).toPandas().sort_values("code")
    vectors = normalize_rows(series.T.to_numpy())
    k = math.ceil(math.sqrt(series.shape[1]))
    centroids = pd.DataFrame(vectors).groupby(result["cluster"].to_numpy()).mean()
    min_distance = np.linalg.norm(vectors[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )

    assert list(result["code"]) == list(series.columns)
    assert set(centroids.index) <= set(range(k))
    assert len(centroids) >= k / 2
    assert (
        result["cluster_size"] == result.groupby("cluster")["code"].transform("size")
    ).all()
    assigned_distance = np.linalg.norm(
        vectors - centroids.loc[result["cluster"]], axis=1
    )
    np.testing.assert_allclose(result["distance"], assigned_distance, atol=1e-12)
    assert np.mean(result["distance"] <= min_distance + 1e-9) >= 0.97


def test_sector_classifier_is_accurate_on_held_out_stocks(spark, large_sample_dir):
    predictions = learning.sector_classifier(spark, large_sample_dir).toPandas()
    held_out = predictions[predictions["role"] == "test"]
    assert set(predictions["code"]) == set(
        load_non_constant_series(STOCK_SERIES, large_sample_dir).columns
    )
    assert set(predictions["predicted_sector"]) <= set(
        predictions[predictions["role"] == "train"]["sector"]
    )
    assert len(held_out) >= 100
    assert (held_out["sector"] == held_out["predicted_sector"]).mean() > 0.9


@pytest.mark.parametrize(("sector", "role"), [("known", "train"), (None, "unlabeled")])
def test_held_out_labels_do_not_leak_into_training(spark, sector, role):
    vectors_df = make_vector_df(
        spark, "code", np.random.default_rng(1).normal(size=(2, 9))
    )
    listing_df = make_df(
        spark,
        schemas.LISTING,
        [listed("000", sector="held out"), listed("001", sector=sector)],
    )
    expected = [("000", "test", "held out", sector), ("001", role, sector, sector)]
    assert_rows(clusters.predict_sectors(vectors_df, listing_df), expected)


def test_approximate_peers_have_exact_correlations_and_high_recall(spark, data_dir):
    correlations = load_non_constant_series(THEME_SERIES, data_dir).corr()
    top5_cutoff = correlations.apply(
        lambda column: column.drop(column.name).nlargest(5).min()
    )
    result = similarity.correlated_peers_approx(spark, data_dir).toPandas()
    result = result.assign(order=-result["correlation"].round(10)).sort_values(
        ["theme", "order", "peer"]
    )

    assert list(result["position"]) == [1, 2, 3, 4, 5] * len(correlations)
    assert (result["theme"] != result["peer"]).all()
    assert not result.duplicated(["theme", "peer"]).any()
    expected = [
        correlations.at[pair]
        for pair in zip(result["theme"], result["peer"], strict=True)
    ]
    np.testing.assert_allclose(result["correlation"], expected, atol=1e-12)
    assert (
        np.mean(result["correlation"] >= result["theme"].map(top5_cutoff) - 1e-9) >= 0.9
    )


def make_synthetic_returns(
    kind: str, n_themes: int = 3000, n_days: int = 272
) -> np.ndarray:
    rng = np.random.default_rng(8)
    systematic_returns = {
        "clustered": rng.normal(size=(n_themes // 20, n_days)).repeat(20, axis=0),
        "ten factors": rng.normal(size=(n_themes, 10)) @ rng.normal(size=(10, n_days)),
        "unclustered": 0,
    }
    return systematic_returns[kind] + 0.5 * rng.normal(size=(n_themes, n_days))


def compute_recall(result: pd.DataFrame, series: np.ndarray) -> float:
    top5_cutoff = np.sort(np.corrcoef(series), axis=1)[:, -6]
    assert len(result) == 5 * len(series)
    return np.mean(
        result["correlation"] >= top5_cutoff[result["theme"].astype(int)] - 1e-9
    )


@pytest.mark.parametrize("kind", ["clustered", "ten factors", "unclustered"])
def test_recall_is_high_across_correlation_structures(spark, kind):
    series = make_synthetic_returns(kind)
    assert (
        compute_recall(
            peers.find_correlated_peers(
                make_vector_df(spark, "theme", series)
            ).toPandas(),
            series,
        )
        >= 0.93
    )


def test_target_recall_of_one_finds_all_peers(spark):
    series = make_synthetic_returns("ten factors", 600)
    assert (
        compute_recall(
            peers.find_correlated_peers(
                make_vector_df(spark, "theme", series), recall=1
            ).toPandas(),
            series,
        )
        == 1
    )


def test_shuffled_rows_per_vector_are_bounded_regardless_of_cells_probed(
    spark, monkeypatch
):
    series = make_synthetic_returns("unclustered", 900, n_days=40)
    search = peers.PeerSearch(make_vector_df(spark, "theme", series), recall=1)
    original_cogroup = GroupedData.cogroup
    shuffled_counts = []

    def cogroup_spy(probes: GroupedData, candidates: GroupedData):
        shuffled_counts.extend(
            row["count"]
            for side in (probes, candidates)
            for row in side.count().collect()
        )
        return original_cogroup(probes, candidates)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    assert compute_recall(search.peers().toPandas(), series) == 1
    assert len(search.centers) > 20
    assert len(series) < sum(shuffled_counts) <= 6 * len(series)


def test_small_tiles_preserve_full_recall(spark, tiny_slices):
    series = make_synthetic_returns("ten factors", 400, n_days=40)
    result = peers.find_correlated_peers(
        make_vector_df(spark, "theme", series), recall=1
    ).toPandas()
    assert not result.duplicated(["theme", "peer"]).any()
    assert compute_recall(result, series) == 1


def test_ties_between_duplicate_series_are_broken_by_name(spark):
    series = np.random.default_rng(2).normal(size=(60, 30))
    series[20:] = series[20]
    peers_df = peers.find_correlated_peers(
        make_vector_df(spark, "theme", series), n_peers=2
    ).where("theme IN ('020', '059')")
    expected = [
        ("020", 1, "021", 1.0),
        ("020", 2, "022", 1.0),
        ("059", 1, "020", 1.0),
        ("059", 2, "021", 1.0),
    ]
    assert_rows(peers_df, expected)


def test_fraction_of_pairs_compared_decreases_with_theme_count(spark):
    def get_compared_fraction(n_themes: int) -> float:
        rng = np.random.default_rng(5)
        sector_returns = rng.normal(size=(n_themes // 20, 60)) + rng.normal(size=60)
        series = sector_returns[
            np.arange(n_themes) % len(sector_returns)
        ] + 0.5 * rng.normal(size=(n_themes, 60))
        return peers.PeerSearch(make_vector_df(spark, "theme", series)).compared_share()

    assert get_compared_fraction(3000) < 0.75 * get_compared_fraction(300) < 0.25


def test_members_contribute_equally_to_risk(spark, data_dir):
    series = load_non_constant_series(STOCK_SERIES, data_dir)
    members = run_sql(f"WITH {LISTED} FROM listed", data_dir).to_pandas()
    result = learning.risk_parity_weights(spark, data_dir).toPandas()

    assert (
        len(result)
        == len(result.merge(members))
        == members["code"].isin(series.columns).sum()
    )
    np.testing.assert_allclose(result["volatility"], result["code"].map(series.std()))
    for _, theme_rows in result.groupby("theme"):
        assert_equal_risk(
            series[theme_rows["code"]].T.to_numpy(), theme_rows["weight"].to_numpy()
        )


@pytest.mark.usefixtures("tiny_slices")
def test_distributed_risk_parity_handles_large_themes_with_hedges_and_duplicates(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(150, 12))
    betas = rng.uniform(-1, 3, (150, 1))
    market = rng.normal(size=12)
    series = (noise + betas * market) * rng.lognormal(size=(150, 1))
    series[100:] = series[0]
    sizes = {"widest": 150, "wide": 40, "narrow": 20}
    members_df = make_df(
        spark,
        schemas.MEMBERS,
        [(theme, f"{i:03d}") for theme, n in sizes.items() for i in range(n)],
    )
    result = (
        risk_parity.compute_equal_risk_weights(
            members_df, make_vector_df(spark, "code", series)
        )
        .toPandas()
        .sort_values("code")
    )
    for theme, n in sizes.items():
        assert_equal_risk(
            series[:n], result[result["theme"] == theme]["weight"].to_numpy()
        )


def test_return_forecasts_match_monthly_least_squares_fit(spark, data_dir):
    levels = 1 + run_sql(THEME_SERIES, data_dir).to_pandas().pivot(
        index="trade_date", columns="name", values="cum_ret"
    )
    levels = (
        levels.groupby(lambda dt: (dt.year, dt.month))
        .tail(1)
        .rename_axis(index="month_end", columns="theme")
    )
    monthly_returns = levels / levels.shift() - 1
    lags = {"actual": -1, "a": 0, "b": 1, "c": 2}
    samples = pd.DataFrame(
        {name: monthly_returns.shift(lag).unstack() for name, lag in lags.items()}
    ).assign(one=1.0)
    features = ["one", "a", "b", "c"]
    samples = samples.dropna(subset=features).reset_index()
    expected = []
    for month_end, month_samples in samples.groupby("month_end"):
        train = samples[samples["month_end"] < month_end].dropna()
        if len(train) >= 20:
            coefficients = np.linalg.lstsq(train[features], train["actual"])[0]
            expected.append(
                month_samples.assign(
                    n_train=len(train), forecast=month_samples[features] @ coefficients
                )
            )
    expected = pd.concat(expected, ignore_index=True)[
        ["month_end", "theme", "n_train", "forecast", "actual"]
    ]
    assert_same_table(
        learning.theme_return_forecast(spark, data_dir), pa.table(expected)
    )


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    sql = f"WITH {CLOSES}, {STOCK_RETURNS}, {LISTED} FROM listed JOIN stock_returns USING (code) WHERE prev_close > 0"
    sorted_returns = (
        run_sql(sql, data_dir).to_pandas().groupby("theme")["ret"].apply(np.sort)
    )
    result = baskets.return_quantiles_approx(spark, data_dir).collect()
    assert {row["theme"]: row["n_returns"] for row in result} == sorted_returns.map(
        len
    ).to_dict()
    for row, (column, q) in itertools.product(
        result, {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items()
    ):
        ranks = np.flatnonzero(sorted_returns[row["theme"]] == row[column]) + 1
        assert (
            np.abs(ranks - q * row["n_returns"]).min() <= 0.002 * row["n_returns"] + 1
        )


def test_coverage_estimates_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        WITH months AS (
            SELECT coalesce(sector, 'unknown') AS sector, date_trunc('month', last_update)::DATE AS month_start,
                   code, theme
            FROM holdings)
        SELECT sector, month_start, count(*) AS n_rows, count(DISTINCT code) AS n_codes,
               count(DISTINCT theme) AS n_themes,
               (SELECT count(DISTINCT code) FROM months WHERE sector = m.sector AND month_start <= m.month_start)
                   AS n_codes_to_date
        FROM months m GROUP BY sector, month_start"""
    assert_same_table(
        weights.holdings_coverage_approx(spark, data_dir), run_sql(exact_sql, data_dir)
    )


@pytest.fixture(scope="module")
def planted_phases(spark):
    """Return synthetic themes with known regimes and varying lengths and volatilities, plus one with zero returns."""
    rng, rows = np.random.default_rng(4), []
    regime_params = {
        "calm": (0, 0.005),
        "rally": (0.008, 0.007),
        "crash": (-0.015, 0.015),
    }
    regime_sequence = (
        ["calm"] * 60
        + ["rally"] * 40
        + ["crash"] * 25
        + ["calm"] * 60
        + ["crash"] * 25
        + ["rally"] * 40
    )
    for theme in range(12):
        for n, regime in enumerate(regime_sequence[theme:]):
            ret = rng.normal(*regime_params[regime]) * (1 + theme / 4)
            rows.append(
                (str(theme), day("2021-01-01") + timedelta(days=theme + n), ret, regime)
            )
    rows += [
        ("flat", day("2021-01-01") + timedelta(days=n), 0.0, "calm") for n in range(50)
    ]
    return make_df(
        spark, "theme string, trade_date date, ret double, phase string", rows
    )


def test_recovers_synthetic_regimes_and_flags_crash_days(planted_phases):
    result = (
        regimes.label_regimes(planted_phases)
        .toPandas()
        .merge(planted_phases.toPandas())
    )
    probabilities = result[["p_calm", "p_rally", "p_crash"]].dropna()

    assert (
        len(result)
        == planted_phases.count()
        == len(probabilities) + 13 * regimes.REFIT_DAYS
    )
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (result["regime"] == result["phase"]).mean() > 0.9
    assert set(result[result["theme"] == "flat"]["regime"]) == {"calm"}
    assert result[result["phase"] == "crash"]["stand_aside"].mean() > 0.7
    assert result[result["phase"] != "crash"]["stand_aside"].mean() < 0.1


def test_regime_signals_have_no_lookahead_bias(planted_phases):
    cutoff_filter = "trade_date < '2021-05-07'"
    expected_df = (
        regimes.label_regimes(planted_phases).where(cutoff_filter).drop("regime")
    )
    assert_same_table(
        regimes.label_regimes(planted_phases.where(cutoff_filter)).drop("regime"),
        expected_df,
    )


def test_regime_fit_on_long_history_uses_earliest_returns(spark):
    returns = np.random.default_rng(6).normal(0, 0.01, 600)
    rows = [
        (theme, day("2020-01-01") + timedelta(days=n), shock if n == 1 else ret)
        for theme, shock in (("quiet", 0.0), ("shocked", -0.3))
        for n, ret in enumerate(returns)
    ]
    labeled_df = regimes.label_regimes(
        make_df(spark, "theme string, trade_date date, ret double", rows)
    )
    baseline_row, shocked_row = labeled_df.orderBy("trade_date", "theme").tail(2)
    assert abs(baseline_row["p_calm"] - shocked_row["p_calm"]) > 0.01


def test_regime_fit_converges():
    returns = np.random.default_rng(7).standard_t(3, (200, 4)) / 100
    model = regimes.fit_regimes(returns)
    np.testing.assert_allclose(
        regimes.fit_regimes(returns, model).moves, model.moves, atol=regimes.TOLERANCE
    )


def test_regime_posteriors_match_sum_over_all_state_paths():
    returns = np.array([0.3, -1.2, np.nan, 0.9])
    model = regimes.RegimeModel(
        regimes.PRIOR_MEANS[None],
        regimes.PRIOR_STDDEVS[None],
        regimes.PRIOR_TRANSITIONS[None],
    )
    likelihoods = (
        np.exp(-(((returns[:, None] - model.means) / model.spreads) ** 2) / 2)
        / model.spreads
    )
    expected = np.zeros_like(likelihoods)
    for path in itertools.product(range(3), repeat=len(returns)):
        path_prior = (
            regimes.PRIOR_REGIME_PROBS[path[0]]
            * regimes.PRIOR_TRANSITIONS[path[:-1], path[1:]].prod()
        )
        expected[range(4), path] += path_prior * np.nanprod(likelihoods[range(4), path])
    posteriors, _ = regimes.smooth_regimes(returns[:, None], model)
    np.testing.assert_allclose(
        posteriors[:, 0], expected / expected.sum(axis=1, keepdims=True)
    )


def test_every_series_row_has_a_regime_label(spark, awkward_dir):
    labeled_df = learning.theme_regimes(spark, awkward_dir).where(
        "regime IN ('calm', 'rally', 'crash')"
    )
    expected = run_sql(
        f"WITH {CURATED_SERIES} SELECT theme, trade_date, ret FROM series", awkward_dir
    )
    assert_same_table(labeled_df.select("theme", "trade_date", "ret"), expected)


def test_regime_filtered_momentum_excludes_exactly_the_flagged_days(spark, sample_dir):
    sql = f"""
        WITH {CURATED_ROTATION},
        guarded AS (
            SELECT trade_date, count(*) FILTER (held = 1 AND stand_aside) AS n_aside,
                   sum(if(stand_aside, 0, contribution)) AS guarded_ret
            FROM allocation LEFT JOIN flags USING (theme, trade_date) GROUP BY ALL)
        SELECT trade_date, n_held, n_aside, ret, guarded_ret, cum_ret,
               product(1 + guarded_ret) OVER (ORDER BY trade_date) - 1 AS guarded_cum_ret
        FROM strategy_days JOIN guarded USING (trade_date)"""
    expected = run_sql(
        sql, sample_dir, flags=learning.theme_regimes(spark, sample_dir).toArrow()
    )
    assert any(expected["n_aside"].to_pylist())
    assert_same_table(learning.regime_filtered_momentum(spark, sample_dir), expected)
