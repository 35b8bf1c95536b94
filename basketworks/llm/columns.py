"""Column expressions shared by the operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

DOCUMENT_KEY = ("doc_order", "text_hash")
MAX_DOC_ID = 2**63 - 1
WHITE_SPACE = " \t\n\x0b\x0c\r"


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def document_key() -> list[Column]:
    """Return the non-null `DOCUMENT_KEY` columns, which sort by `doc_id` (nulls last) and distinguish texts sharing an id."""
    doc_order = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return [doc_order.alias("doc_order"), xxhash64(sanitize_text()).alias("text_hash")]


def origin() -> Column:
    """Return the input partition id as `origin`, a salt that can also distinguish otherwise identical rows.

    Unlike a random number or a row counter, it is stable when a retried task sees its rows in a different order.
    """
    return spark_partition_id().alias("origin")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def carried(passthrough_cols: Sequence[str]) -> Column:
    """Pack the passthrough columns into the struct `carried` to avoid name collisions with an operator's own columns."""
    return struct(*map(_quoted, passthrough_cols)).alias("carried")


def select_with_passthrough(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of `carried` followed by `result_cols`, which replace passthrough columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[col("carried")[name].alias(name) for name in passthrough_cols], *result_cols
    )


def apply_document_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply `func` to one whole document at a time, using an Arrow UDF to transfer the values in batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*[value.as_py() for value in row]) for row in zip(*arrays)],
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every field or filter that uses its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(*columns)
