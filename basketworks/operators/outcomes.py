"""Label each raw feed row with an `outcome`. Rows, including duplicates, are never dropped, merged or modified."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from basketworks.functions.returns import is_usable, zero_if_null
from basketworks.operators import documents
from basketworks.operators.cap_weight import STOCK_DAY_KEYS
from basketworks.sources.workbooks import parse_constituent_sheet

ACCEPTED = "accepted"


def judge_prices(prices: DataFrame) -> DataFrame:
    """Label prices `unusable` without a finite, positive close, or `superseded` if not the stock day's latest."""
    tiebreakers = [
        desc(name)
        for name in prices.drop(*STOCK_DAY_KEYS, "fetched_at", "close").columns
    ]
    return _assign_stock_day_outcomes(
        prices,
        is_usable(col("close")),
        [desc("fetched_at"), desc("close"), *tiebreakers],
    )


def judge_reports(snapshots: DataFrame) -> DataFrame:
    """Label reports without a positive market cap `unusable`, and all but one copy of a report `superseded`."""
    return _assign_stock_day_outcomes(snapshots, zero_if_null("market_cap") > 0, [])


def judge_pages(pages: DataFrame) -> DataFrame:
    """Label fetched pages that yield no members as `bad_status`, `no_table` or `no_members`."""
    parsed = pages.withColumn("_cells", documents.fetched_cells())
    return parsed.withColumn(
        "outcome", coalesce(documents.page_failure_reason("_cells"), lit(ACCEPTED))
    ).drop("_cells")


def judge_workbooks(downloads: DataFrame) -> DataFrame:
    """Label downloads that yield no members as `unreadable`, `no_sheet`, `bad_layout` or `no_members`."""
    parsed = downloads.repartition("download_id").withColumn(
        "_sheet", parse_constituent_sheet("content")
    )
    failure_reason = documents.sheet_failure_reason(
        "_sheet.error", documents.data_rows("_sheet.rows")
    )
    return parsed.withColumn("outcome", coalesce(failure_reason, lit(ACCEPTED))).drop(
        "_sheet"
    )


def count_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count rows per (source, day, outcome) as `n_rows`, with the total per source and day as `n_read`."""
    counts = outcomes.groupBy("source", "day", "outcome").agg(
        count("*").alias("n_rows")
    )
    return counts.withColumn(
        "n_read", F.sum("n_rows").over(Window.partitionBy("source", "day"))
    )


def _assign_stock_day_outcomes(
    df: DataFrame, usable: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Accept the first usable row per stock and date, and label the rest `unusable` or `superseded`.

    Ranking runs in two stages to avoid skew: first within each input partition, then across the top row from each
    partition. This keeps a frequently polled stock or a heavily duplicated row from overloading a single task.
    """

    def is_first_row(subgroup: Column) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*STOCK_DAY_KEYS, subgroup).orderBy(
                    usable.desc(), *order_by
                )
            )
            == 1
        )

    locally_ranked = df.withColumn("_heat", spark_partition_id()).withColumn(
        "_qualified", is_first_row(col("_heat"))
    )
    is_first_overall = col("_qualified") & is_first_row(
        when(~col("_qualified"), col("_heat"))
    )
    outcome = (
        when(~usable, "unusable")
        .when(is_first_overall, ACCEPTED)
        .otherwise("superseded")
    )
    return locally_ranked.select(*df.columns, outcome.alias("outcome"))
