"""Ingest the raw feeds in a single run with row count reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from basketworks.functions.dates import utc_date
from basketworks.operators import outcomes
from basketworks.sinks.audit import RowCountAudit, publish_audited, read_control_totals
from basketworks.sinks.folders import publish
from basketworks.sources.tables import MarketData
from basketworks.workspace import new_scratch_path

SOURCE_VALIDATORS = {
    "prices": outcomes.judge_prices,
    "market_snapshots": outcomes.judge_reports,
    "theme_pages": outcomes.judge_pages,
    "workbook_downloads": outcomes.judge_workbooks,
}


def land_source(data: MarketData, source: str, output_dir: str) -> DataFrame:
    """Publish every row of a source with its `outcome`, partitioned into `verdict=accepted` and `verdict=quarantined`.

    The source is read once and written once, and its control totals are collected in the same pass.
    """
    audit = RowCountAudit(source, getattr(data, source))
    is_accepted = col("outcome") == outcomes.ACCEPTED
    validated_df = audit.judged(SOURCE_VALIDATORS[source](audit.rows), is_accepted)
    verdict = when(is_accepted, outcomes.ACCEPTED).otherwise("quarantined")
    return publish_audited(
        validated_df.withColumn("verdict", verdict),
        f"{output_dir}/{source}",
        [audit],
        ["verdict"],
    )


def load_audit_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest prices, reports, pages and workbook downloads, and publish row counts by day and outcome to `load_audit`.

    The counts are computed from the written files. `control_totals` lists the counts each run recorded at write time.
    """
    output_dir = output_dir or new_scratch_path(spark, "audit")
    data = MarketData(spark, data_dir)
    outcome_dfs = []
    for source in SOURCE_VALIDATORS:
        landed_df = land_source(data, source, output_dir)
        day = (
            col("trade_date")
            if "trade_date" in landed_df.columns
            else utc_date("fetched_at")
        )
        outcome_dfs.append(
            landed_df.select(lit(source).alias("source"), day.alias("day"), "outcome")
        )
    return publish(
        outcomes.count_daily_outcomes(reduce(DataFrame.union, outcome_dfs)),
        f"{output_dir}/load_audit",
    )


def control_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return the read, accepted and rejected row counts for each completed run of an audited table."""
    rows = [
        (version, *entry)
        for version, totals in read_control_totals(spark, location).items()
        for entry in totals
    ]
    return spark.createDataFrame(
        rows,
        "version int, source string, n_read long, n_accepted long, n_rejected long",
    )
