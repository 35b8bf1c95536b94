"""Raw data ingestion. Each job validates one source, quarantines invalid rows and stores the rest."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketworks.operators import (
    cap_weight,
    documents,
    member_repair,
    membership,
    prices,
)
from basketworks.sinks.audit import RowCountAudit, publish_audited
from basketworks.sinks.folders import publish
from basketworks.sinks.tables import AppendTable, TableSpec, validate_unique_key
from basketworks.sources.listing import read_listing_export
from basketworks.sources.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, columns
from basketworks.sources.tables import MarketData
from basketworks.workspace import materialize, new_scratch_path

MARKET_REPORTS = TableSpec(
    "market_reports",
    columns(
        code=STRING,
        trade_date=DATE,
        price_adj=DOUBLE,
        marketcap=LONG,
        tqty=LONG,
        tamt=LONG,
        qty=LONG,
        usable=BOOLEAN,
    ),
    key=("code", "trade_date"),
    day="trade_date",
    daily=True,
)


def price_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate the raw feed to one valid close per stock and date. Invalid rows go to `unusable_prices`."""
    output_dir = output_dir or new_scratch_path(spark, "prices")
    raw_prices = prices.filter_prices(
        MarketData(spark, data_dir).prices, start, end, codes
    )
    publish(
        prices.unusable_prices(raw_prices).hint("rebalance"),
        f"{output_dir}/unusable_prices",
    )
    return prices.audit_closes(raw_prices)


def snapshot_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load the exchange's reports into `market_reports`, partitioned by date. Reloading a date is idempotent."""
    table = AppendTable(
        spark, output_dir or new_scratch_path(spark, "snapshots"), MARKET_REPORTS
    )
    snapshots = prices.filter_prices(
        MarketData(spark, data_dir).market_snapshots, start, end
    )
    table.append_missing(cap_weight.conform_reports(snapshots))
    return table.read(start, end)


def load_listing(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the security master from its CSV export. Fails on null or duplicate codes."""
    listing = materialize(read_listing_export(spark, export_dir))
    validate_unique_key(listing, ("code",))
    return membership.enrich_listing(listing)


def member_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the curated member lists and split their entries into `listed_members` and `rejected_members`."""
    output_dir = output_dir or new_scratch_path(spark, "members")
    data = MarketData(spark, data_dir)
    validated_df = materialize(
        membership.validate_members(data.members, data.listing, data.prices)
    )
    is_listed = col("verdict").isin("ok", "unpriced")
    publish(validated_df.filter(is_listed), f"{output_dir}/listed_members")
    publish(validated_df.filter(~is_listed), f"{output_dir}/rejected_members")
    return validated_df


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Publish `ingest_rejects`: the catalog themes whose page or workbook yields no members, with the reason.

    The write also records read, accepted and rejected theme counts for each origin; see `control_totals`.
    """
    output_dir = output_dir or new_scratch_path(spark, "rejects")
    data = MarketData(spark, data_dir, workbook_dir)
    audits = [
        RowCountAudit(origin, documents.get_catalog_themes(data.themes, origin))
        for origin in ("page", "workbook")
    ]

    def get_rejects(
        audit: RowCountAudit,
        get_current: Callable[[DataFrame, DataFrame], DataFrame],
        landed_df: DataFrame,
    ) -> DataFrame:
        origin = lit(audit.source)
        themes = audit.judged(
            get_current(audit.rows.withColumn("origin", origin), landed_df),
            col("reason").isNull(),
        )
        return documents.get_failed_themes(themes).withColumn("origin", origin)

    page_rejects = get_rejects(audits[0], documents.current_pages, data.theme_pages)
    rejects = page_rejects.unionByName(
        get_rejects(audits[1], documents.current_workbooks, data.workbooks),
        allowMissingColumns=True,
    )
    return publish_audited(
        rejects.select("origin", "theme", "reason", "status"),
        f"{output_dir}/ingest_rejects",
        audits,
    )


def member_repair_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Match page and workbook rows with unlisted codes against the security master, and return the match results.

    Publishes each theme's listed and `recovered` stocks to `repaired_members`. Rows that remain ambiguous or
    unmatched go to `member_quarantine` with their source cells.
    """
    output_dir = output_dir or new_scratch_path(spark, "repairs")
    data = MarketData(spark, data_dir, workbook_dir)
    pages = documents.get_latest_pages(data.themes, data.theme_pages)
    cells = member_repair.extract_member_cells(
        pages, documents.current_workbooks(data.themes, data.workbooks)
    )
    listed_df, unlisted_df = member_repair.split_listed_cells(cells, data.listing)
    match_results = materialize(
        member_repair.match_unlisted_cells(unlisted_df, listed_df, data.listing)
    )
    recovered_df = (
        match_results.filter("is_new")
        .select(*member_repair.MEMBER_KEYS, col("is_new").alias("recovered"))
        .distinct()
    )
    publish(
        listed_df.withColumn("recovered", lit(False)).unionByName(recovered_df),
        f"{output_dir}/repaired_members",
    )
    publish(
        match_results.filter("code IS NULL").drop("code", "is_new"),
        f"{output_dir}/member_quarantine",
    )
    return match_results.select(
        "origin", "theme", "row_no", "read_code", "verdict", "code", "is_new"
    )
