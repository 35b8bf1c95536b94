"""Test that audited loads reconcile every input row without triggering extra Spark jobs."""

import uuid

import pytest
from pyspark.sql.functions import col

from basketworks.jobs import audited_load, landing, results_sql
from basketworks.operators import outcomes, prices
from basketworks.sinks.audit import (
    RowCountAudit,
    RowCountMismatchError,
    publish_audited,
    read_control_totals,
)
from basketworks.sinks.folders import publish, read_published
from basketworks.sources.tables import MarketData
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.plain_workbooks import sheet_cells


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_outcomes_match_reference_sql_and_control_totals_match_output(
    spark, sample_dir, tmp_path
):
    cells = sheet_cells(sample_dir, "workbook_downloads", "download_id")
    report_df = audited_load.load_audit_job(spark, sample_dir, str(tmp_path))
    assert_same_table(
        report_df, run_sql(results_sql.LOAD_OUTCOMES, sample_dir, sheet_cells=cells)
    )
    for source in audited_load.SOURCE_VALIDATORS:
        glob_template = f"'{tmp_path}/{source}/*/verdict={{}}/*.parquet'"
        accepted_glob, rejected_glob = glob_template.format(
            "accepted"
        ), glob_template.format("quarantined")
        counts = [
            run_sql(f"FROM {relation}", sample_dir).num_rows
            for relation in (source, accepted_glob, rejected_glob)
        ]
        assert read_control_totals(spark, f"{tmp_path}/{source}") == {
            1: [(source, *counts)]
        }
        landed_sql = f"SELECT * EXCLUDE (outcome) FROM read_parquet([{accepted_glob}, {rejected_glob}], hive_partitioning = false)"
        assert (
            run_sql(f"FROM {source} EXCEPT ALL {landed_sql}", sample_dir).num_rows == 0
        )


def test_accepted_prices_match_clean_closes_with_duplicates_across_partitions(
    spark, awkward_dir
):
    feed_df = MarketData(spark, awkward_dir).prices
    validated_df = outcomes.judge_prices(feed_df.union(feed_df).repartition(7))
    expected_df = prices.clean_closes(feed_df)
    assert_same_table(
        validated_df.filter("outcome = 'accepted'").select(*expected_df.columns),
        expected_df,
    )
    assert (
        validated_df.filter("outcome = 'unusable'").count()
        == 2 * prices.unusable_prices(feed_df).count()
    )


def test_audit_adds_no_spark_jobs_and_rerun_adds_no_duplicates(
    spark, awkward_dir, tmp_path
):
    data = MarketData(spark, awkward_dir)
    unaudited_df = outcomes.judge_prices(data.prices)
    n_baseline_jobs = count_spark_jobs(
        spark, lambda: publish(unaudited_df, f"{tmp_path}/plain")
    )
    for _ in range(2):
        assert (
            count_spark_jobs(
                spark, lambda: audited_load.land_source(data, "prices", str(tmp_path))
            )
            == n_baseline_jobs
        )
    n_read = data.prices.count()
    assert read_published(spark, f"{tmp_path}/prices").count() == n_read
    totals_df = audited_load.control_totals(spark, f"{tmp_path}/prices")
    assert_rows(
        totals_df.selectExpr("version", "n_read", "n_accepted + n_rejected"),
        [(version, n_read, n_read) for version in (1, 2)],
    )


def test_row_count_mismatch_blocks_publish(spark, tmp_path):
    def run_load(dropped_id: int) -> None:
        audit = RowCountAudit("numbers", spark.range(10))
        publish_audited(
            audit.judged(audit.rows.filter(col("id") != dropped_id), col("id") < 3),
            str(tmp_path),
            [audit],
        )

    run_load(dropped_id=-1)
    with pytest.raises(RowCountMismatchError):
        run_load(dropped_id=5)
    assert read_control_totals(spark, str(tmp_path)) == {1: [("numbers", 10, 3, 7)]}
    assert read_published(spark, str(tmp_path)).count() == 10


def test_rejected_document_counts_reconcile_with_catalog(
    spark, awkward_dir, tmp_path, caplog
):
    reject_counts = dict(
        landing.ingest_rejects(spark, awkward_dir, str(tmp_path))
        .groupBy("origin")
        .count()
        .collect()
    )
    expected = [
        (origin, 14, 14 - reject_counts[origin], reject_counts[origin])
        for origin in ("page", "workbook")
    ]
    assert read_control_totals(spark, f"{tmp_path}/ingest_rejects") == {1: expected}
    assert "counting the input again" not in caplog.text
