"""SQL catalog access and concurrent writes for the return store."""

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from posixpath import split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.util import inheritable_thread_target

from basketworks.jobs import daily_returns
from basketworks.jobs.daily_returns import RETURN_STORE
from basketworks.jobs.defaults import WORKBOOK_DATE
from basketworks.sinks.folders import VersionedFolder, publish
from basketworks.sinks.tables import AppendTable, TableSpec
from basketworks.sources.schemas import DATE, DOUBLE, STORED_RETURNS, STRING, columns
from basketworks.sources.tables import MarketData, create_empty_df
from basketworks.workspace import new_scratch_path, materialize_table, get_shared_dir

log = logging.getLogger(__name__)

REJECTED_KEYS = TableSpec(
    "refused_keys",
    columns(
        last_update=DATE,
        theme=STRING,
        writer=STRING,
        rtn=DOUBLE,
        stored_by=STRING,
        stored_rtn=DOUBLE,
    ),
    key=("last_update", "theme", "writer"),
    day="last_update",
)
COMMIT_MARKER = "_SETTLED"

# Spark SQL orders NaN above infinity, so the filter also excludes NaN. It has no product aggregate, hence `reduce`.
THEME_MONTHS = """
    WITH months AS (
        SELECT theme, trunc(last_update, 'month') AS month_start, count(*) AS n_days, max(last_update) AS latest_update,
               sort_array(collect_list(1 + rtn) FILTER (WHERE abs(rtn) < double('infinity'))) AS factors
        FROM IDENTIFIER(:table) GROUP BY ALL)
    SELECT theme, month_start, n_days, latest_update, n_days - size(factors) AS n_missing,
           if(size(factors) > 0, reduce(factors, 1D, (growth, factor) -> growth * factor) - 1, NULL) AS month_rtn,
           (SELECT max(last_update) FROM IDENTIFIER(:table)) AS high_water
    FROM months"""


def theme_months(spark: SparkSession, table: str) -> DataFrame:
    """Aggregate `table` by theme and month: counts of stored days and missing returns, and the compounded return."""
    return spark.sql(THEME_MONTHS, args={"table": table})


def name_return_store(spark: SparkSession, output_dir: str, table: str) -> None:
    """Register `daily_returns` under `output_dir` as `table` in the session catalog, without loading any data."""
    AppendTable(spark, output_dir, RETURN_STORE).name_as(table)


def return_catalog_job(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    location: str | None = None,
    run_date: date = WORKBOOK_DATE,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Register the return store at `location` as the SQL table `table` and run the evening load into it.

    Returns `theme_months` before (stage 1) and after (stage 2) the load. Rejects are logged alongside the table.
    If `location` is an output directory's `daily_returns`, other loads into that directory also refresh the table.
    """
    table = table or f"{RETURN_STORE.name}_{uuid.uuid4().hex}"
    location = location or f"{new_scratch_path(spark, 'returns')}/{RETURN_STORE.name}"
    output_dir, folder_name = split(VersionedFolder(spark, location).qualified_path)
    data = MarketData(spark, data_dir, workbook_dir)
    spec = replace(RETURN_STORE, name=folder_name)

    def run_stage(stage_no: int, load: Callable[[], object]) -> DataFrame:
        AppendTable(spark, output_dir, spec).name_as(table)
        load()
        return materialize_table(
            theme_months(spark, table).select(lit(stage_no).alias("stage"), "*")
        )

    baseline = run_stage(1, lambda: daily_returns.adopt_store(data, output_dir, spec))
    return baseline.unionByName(
        run_stage(
            2, lambda: daily_returns.load_evening(data, output_dir, run_date, spec)
        )
    )


class StagedLoad:
    """One writer's batch for the return store, computed and staged on construction and committed by `finish`.

    The batch is persisted under `offers/<writer>/<run_date>`. An interrupted load reuses it instead of recomputing
    it, so a retry writes and reports the same keys as an uninterrupted load.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        writer: str,
        run_date: date,
        build_batch: Callable[[], DataFrame],
    ):
        self.store = AppendTable(spark, output_dir, RETURN_STORE, writer)
        self.refusals = AppendTable(spark, output_dir, REJECTED_KEYS, writer)
        self.offers = VersionedFolder(spark, f"{output_dir}/offers/{writer}/{run_date}")
        latest_version = next(self.offers.versions(), None)
        if latest_version is None or self.offers.is_marked(
            latest_version, COMMIT_MARKER
        ):
            publish(build_batch(), self.offers.path)
        self.number = next(self.offers.versions())
        self.offer = spark.read.schema(STORED_RETURNS).parquet(
            self.offers.version_path(self.number)
        )
        self.pending = self.store.prepare(self.offer)

    def finish(self) -> None:
        """Commit rows with new keys and record keys already committed by another writer in `refused_keys`."""
        if pending := self.pending:
            writer = self.store.writer
            log.info("%s stored its offer after %d conflicts", writer, pending.commit())
            existing = self.store.read_with_writer(pending.first, pending.last).filter(
                col("writer") != writer
            )
            other_writes = existing.withColumnsRenamed(
                {"writer": "stored_by", "rtn": "stored_rtn"}
            )
            rejected = self.offer.join(other_writes, list(RETURN_STORE.key)).withColumn(
                "writer", lit(writer)
            )
            self.refusals.append_missing(materialize_table(rejected))
        self.offers.mark_version(self.number, COMMIT_MARKER)


def concurrent_load_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = WORKBOOK_DATE,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Run the evening load and a full backfill concurrently, and return all rows in the store.

    Both compute and stage their rows in parallel. The evening load commits first because the day's workbooks are newer
    than the archive; the backfill then detects the conflict and writes the remaining keys. `writer` identifies the load
    that wrote each row, and `contested` flags keys for which another writer's row was rejected.
    """
    output_dir = output_dir or new_scratch_path(spark, "returns")
    data = MarketData(spark, data_dir, workbook_dir)
    key_cols = list(RETURN_STORE.key)
    store = daily_returns.adopt_store(data, output_dir)

    def build_evening_batch() -> DataFrame:
        if not daily_returns.is_due(data, store, run_date):
            return create_empty_df(spark, STORED_RETURNS)
        theme_returns = daily_returns.returns_from_workbooks(data, run_date)
        return daily_returns.accepted_returns(theme_returns, output_dir, run_date)

    def build_backfill_batch() -> DataFrame:
        return daily_returns.archived_returns(data, output_dir).join(
            store.read(), key_cols, "left_anti"
        )

    get_shared_dir(spark)
    stage_load = inheritable_thread_target(spark)(StagedLoad)
    writers = {"evening": build_evening_batch, "backfill": build_backfill_batch}
    with ThreadPoolExecutor(len(writers)) as pool:
        futures = [
            pool.submit(stage_load, spark, output_dir, name, run_date, build)
            for name, build in writers.items()
        ]
    # If one load failed, commit the other before raising the error.
    for future in sorted(futures, key=lambda f: f.exception() is not None):
        future.result().finish()

    rejected = (
        AppendTable(spark, output_dir, REJECTED_KEYS)
        .read()
        .select(*key_cols, lit(True).alias("contested"))
    )
    return (
        store.read_with_writer()
        .join(rejected.distinct(), key_cols, "left")
        .fillna({"contested": False})
    )
