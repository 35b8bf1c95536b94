"""Tests that checkpoint storage does not grow with the number of iterations."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from basketworks.operators.components import connected_components
from basketworks.workspace import IterationCheckpointer
from tests.compare import assert_rows


def count_checkpoints(checkpointed_df: DataFrame) -> int:
    return len(
        list(Path(urlparse(checkpointed_df.inputFiles()[0]).path).parents[1].iterdir())
    )


def test_save_replaces_previous_checkpoint_without_affecting_other_checkpointers(spark):
    other_df = IterationCheckpointer(spark).save(spark.range(1))
    checkpointer = IterationCheckpointer(spark)
    df = spark.range(3)
    for _ in range(4):
        df = checkpointer.save(df.selectExpr("2 * id AS id"))
        assert count_checkpoints(df) == 1
    assert_rows(df, [(0,), (16,), (32,)])
    assert_rows(other_df, [(0,)])


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    df = checkpointer.save(spark.range(2))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        checkpointer.save(df.selectExpr("1 / id AS id"))
    assert_rows(df, [(0,), (1,)])


def test_connected_components_on_long_chain_leaves_one_checkpoint(spark):
    roots_df = connected_components(spark.range(40).selectExpr("id", "id + 1 AS next"))
    assert count_checkpoints(roots_df) == 1
    assert_rows(roots_df, [(node, 0) for node in range(1, 41)])
