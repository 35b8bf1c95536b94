"""Workbook jobs with a per-theme audit trail: consecutive evening loads and daily constituent weights."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from basketworks.functions.dates import utc_date
from basketworks.jobs import archive, daily_returns
from basketworks.jobs.defaults import WORKBOOK_DATE
from basketworks.operators import cap_weight, documents, membership
from basketworks.operators.skew import salted_join
from basketworks.operators.trading_calendar import collect_distinct_days
from basketworks.sinks.tables import AppendTable, GroupUpsertTable, TableSpec
from basketworks.sources.schemas import DATE, DOUBLE, LONG, STRING, columns
from basketworks.sources.tables import MarketData
from basketworks.workspace import materialize, new_scratch_path

THEME_DATE_KEY = ("last_update", "theme")
LOAD_LOG = TableSpec(
    "load_log",
    columns(
        last_update=DATE,
        theme=STRING,
        download_id=LONG,
        status=STRING,
        n_archived=LONG,
        n_members=LONG,
        rtn=DOUBLE,
    ),
    key=THEME_DATE_KEY,
    day="last_update",
)
WORKBOOK_WEIGHTS = TableSpec(
    "workbook_weights",
    columns(
        last_update=DATE,
        **dict.fromkeys(("theme", "code", "name", "sector", "industry_group"), STRING),
        close=DOUBLE,
        **dict.fromkeys(("market_cap", "volume", "traded_value", "shares"), LONG),
        weight=DOUBLE,
        ret=DOUBLE,
    ),
    key=THEME_DATE_KEY,
    day="last_update",
    daily=True,
)
DROPPED_CODES = TableSpec(
    "dropped_codes",
    columns(last_update=DATE, theme=STRING, code=STRING, reason=STRING),
    key=(*THEME_DATE_KEY, "code", "reason"),
    day="last_update",
)


def consecutive_load_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run the evening load on each day's downloads in date order up to `end`, and return `load_log`.

    Each run extends `holdings_archive` and `daily_returns` and logs the status of every workbook theme. Non-trading
    days and dates up to the store's high-water mark are skipped; an interrupted day is rerun.
    """
    output_dir = output_dir or new_scratch_path(spark, "loads")
    data = MarketData(spark, data_dir)
    store = daily_returns.adopt_store(data, output_dir)
    holdings_archive = archive.adopt_archive(data, output_dir)
    load_log = AppendTable(spark, output_dir, LOAD_LOG)
    for run_date in collect_distinct_days(
        data.workbook_downloads.select(utc_date("fetched_at").alias("day")), "day"
    ):
        if run_date > (end or date.max) or not daily_returns.is_due(
            data, store, run_date
        ):
            continue
        workbooks = materialize(
            documents.current_workbooks(
                data.themes, _get_latest_downloads(data, run_date)
            )
        )
        holdings = documents.workbook_holdings(workbooks, run_date)
        results = workbooks.join(
            daily_returns.returns_of_lists(data, holdings, run_date), "theme", "left"
        ).withColumns(
            {
                "last_update": lit(run_date),
                "status": coalesce("reason", "status", lit("no_members")),
                "n_archived": size("rows").cast("long"),
            }
        )
        log_entries = materialize(
            results.fillna({"n_members": 0}).select(*LOAD_LOG.schema.names)
        )
        with daily_returns.marked_run(store, run_date):
            holdings_archive.upsert(holdings)
            store.append_missing(log_entries.filter("status = 'ok'"), run_date)
            load_log.append_missing(log_entries, run_date)
    return load_log.read(end=end)


def _get_latest_downloads(data: MarketData, fetch_date: date) -> DataFrame:
    """Return the latest download for each path on the given UTC date."""
    midnight = datetime.combine(fetch_date, time(), UTC)
    fetched_at = col("fetched_at")
    downloads = data.workbook_downloads.filter(
        (fetched_at >= midnight) & (fetched_at < midnight + timedelta(days=1))
    )
    latest = max_by(
        struct("download_id", "content"), struct("fetched_at", "download_id")
    )
    return downloads.groupBy("path").agg(latest.alias("file")).select("path", "file.*")


def workbook_weights_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = WORKBOOK_DATE,
    themes: Sequence[str] | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Upsert each theme's constituent weights and returns for `run_date` into `workbook_weights`.

    Failed files are logged in `rejected_themes`, and codes without a positive market cap in `dropped_codes`. A rerun
    overwrites that date's rows for the themes it processes.
    """
    output_dir = output_dir or new_scratch_path(spark, "weights")
    data = MarketData(spark, data_dir, workbook_dir)
    sheet_rows = archive.read_workbooks(data, output_dir, run_date, themes).select(
        "theme", inline("rows")
    )
    first_row = min_by(struct("name", "sector", "industry_group"), "row_no")
    members = sheet_rows.select(
        "theme", "row_no", *documents.holding_columns()
    ).groupBy("theme", "code")
    members = materialize(
        members.agg(first_row.alias("first")).select("theme", "code", "first.*")
    )

    reports = cap_weight.deduplicate_reports(
        data.market_snapshots.filter(col("trade_date") == run_date)
    )
    stocks = reports.join(
        daily_returns.moves_on(data, data.market_snapshots, [run_date]).select(
            "code", "ret"
        ),
        "code",
    )
    enriched = salted_join(members, stocks, ["code"], spread_by="theme", how="left")
    enriched = materialize(enriched.withColumn("last_update", lit(run_date)))
    reason = when(col("code").isNull(), "no_code").otherwise("no_market_cap")
    dropped = (
        enriched.filter("market_cap IS NULL")
        .withColumn("reason", reason)
        .fillna({"code": ""})
    )
    AppendTable(spark, output_dir, DROPPED_CODES).append_missing(dropped, run_date)

    valid_members = enriched.filter("market_cap IS NOT NULL")
    theme_caps = valid_members.groupBy("theme").agg(
        cap_weight.total("market_cap").alias("theme_cap")
    )
    with_theme_cap = salted_join(valid_members, theme_caps, ["theme"], spread_by="code")
    table = GroupUpsertTable(spark, output_dir, WORKBOOK_WEIGHTS)
    table.upsert(
        with_theme_cap.withColumn("weight", col("market_cap") / col("theme_cap"))
    )
    return membership.filter_themes(table.read(run_date, run_date), themes)
