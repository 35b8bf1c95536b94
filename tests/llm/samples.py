"""Small test inputs and helpers. All texts are synthetic."""

import random
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "we're  here,\n\nthey'll go; it's 'r 've ''s !'d x'",
    "ÀÉ Straße İstanbul 한국어 日本語 😀😀 a b c  d \x1c\x85e ١٢٣ ² \U00031350 \x00",
    "<|endoftext|>a <|endoftext|><|endoftext|> !<|endoftext|>\n\n<|endof",
    "a b c a b c a b c\nline\nline\n \n \n#*$%&|<>",
    "trailing   ",
]
# Names that collide with the operators' intermediate or output columns.
COLLIDING_COLUMN_NAMES = tuple(
    """carried host node root head position ids score kept length block a.b document origin draw slice copy
       key rank section turns frames form size rate target""".split()
)
TINY_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
NO_BROADCAST_SETTINGS = {
    "spark.basketworks.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def prose(
    seed: int,
    n_words: int,
    syllables: str = "ba de ki lo mu na pe ri so tu va we xi yo zu",
) -> str:
    """Generate pseudo-random text with a distinct word sequence for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from tuples or texts (assigned IDs from 0), adding the `COLLIDING_COLUMN_NAMES` columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra")))
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set Spark session config values and unset them on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
