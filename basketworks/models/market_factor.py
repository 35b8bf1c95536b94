"""Estimate the market factor as the first principal component of all stock returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from basketworks.models.vectors import to_list_array, to_matrix, vector_sum


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of Z'Z for a partition's vectors Z with a 1 appended, so the last row has their sum and count."""
    moments = None
    for batch in batches:
        vectors = np.column_stack([to_matrix(batch["vector"]), np.ones(len(batch))])
        moments = vectors.T @ vectors + (0 if moments is None else moments)
    if moments is not None:
        yield pa.record_batch(
            [np.arange(len(moments)), to_list_array(moments)],
            names=["row_no", "moments"],
        )


def factor_loadings(vectors: DataFrame) -> DataFrame:
    """Return each stock's correlation with the first principal component, and the mean squared loading.

    The component is the top eigenvector of the date-by-date moment matrix, whose size depends only on the number of
    dates. Its sign is chosen so that the loadings sum to a positive number.
    """
    partial_moments = vectors.select("vector").mapInArrow(
        _compute_partial_moments, "row_no long, moments array<double>"
    )
    rows = (
        partial_moments.groupBy("row_no")
        .agg(vector_sum("moments").alias("moments"))
        .toArrow()
        .sort_by("row_no")
    )
    if len(rows) == 0:
        return vectors.select(
            "code", lit(0.0).alias("loading"), lit(0.0).alias("explained_share")
        )
    moments = to_matrix(rows["moments"])
    vector_total = moments[-1, :-1]
    n_stocks = moments[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1, :-1])
    factor = eigenvectors[:, -1] * np.copysign(1, vector_total @ eigenvectors[:, -1])

    @arrow_udf("double")
    def compute_loading(series: pa.Array) -> pa.Array:
        return pa.array(to_matrix(series) @ factor)

    explained_share = lit(float(eigenvalues[-1] / n_stocks))
    return vectors.select(
        "code",
        compute_loading("vector").alias("loading"),
        explained_share.alias("explained_share"),
    )
