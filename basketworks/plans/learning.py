"""Reports from the statistical models."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.models import (
    clusters,
    forecasts,
    market_factor,
    regimes,
    replication,
    risk_parity,
)
from basketworks.models.vectors import build_stock_vectors
from basketworks.operators.momentum import Rotation
from basketworks.operators.prices import build_return_histories
from basketworks.plans.inputs import Inputs


def _load_stock_vectors(data: Inputs) -> DataFrame:
    return build_stock_vectors(data.closes, data.listing, data.open_days)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed stock's loading on the dominant common factor of all stock returns."""
    return market_factor.factor_loadings(_load_stock_vectors(Inputs(spark, data_dir)))


def theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks by price co-movement to suggest themes that are not in any catalog."""
    return clusters.cluster_stocks(_load_stock_vectors(Inputs(spark, data_dir)))


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listed stock's sector from its returns to impute missing sectors in the security master."""
    data = Inputs(spark, data_dir)
    return clusters.predict_sectors(_load_stock_vectors(data), data.listing)


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal risk contribution weights for the members of each curated theme."""
    data = Inputs(spark, data_dir)
    return risk_parity.compute_equal_risk_weights(
        data.listed_members, _load_stock_vectors(data)
    )


def theme_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each theme's next monthly return from its previous three, without look-ahead bias."""
    return forecasts.monthly_return_forecasts(Inputs(spark, data_dir).series_history)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an EWMA decay factor for each stock and forecast its next-day volatility."""
    return forecasts.volatility_forecasts(Inputs(spark, data_dir).closes)


def theme_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each theme's calm, rally and crash regimes, and flag the days on which a rotation should not hold it."""
    return regimes.label_regimes(Inputs(spark, data_dir).series)


def regime_filtered_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rotation with and without a regime filter that excludes its held themes' likely crash days."""
    rotation = Rotation(Inputs(spark, data_dir).series_history)
    return rotation.standing_aside(
        regimes.label_regimes(rotation.held_series()).filter("stand_aside")
    )


def sparse_replication(
    spark: SparkSession, data_dir: str, n_stocks: int = replication.DEFAULT_BASKET_SIZE
) -> DataFrame:
    """Build a small weighted basket of members that closely tracks each curated theme's daily return."""
    data = Inputs(spark, data_dir)
    return replication.build_replicating_baskets(
        data.listed_members, build_return_histories(data.closes), n_stocks
    )
