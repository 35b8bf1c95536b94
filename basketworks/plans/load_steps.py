"""Intermediate tables from ingestion and the daily load, for debugging incorrect or missing returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_sub, explode, greatest, length, lit

from basketworks.functions import codes, dates
from basketworks.jobs import archive, daily_returns
from basketworks.jobs.defaults import WORKBOOK_DATE
from basketworks.operators import cap_weight, documents, holdings, membership
from basketworks.operators.histories import pack_histories
from basketworks.operators.trading_calendar import with_trading_days
from basketworks.plans.inputs import Inputs
from basketworks.sinks.jdbc import (
    MAX_THEME_LENGTH,
    Database,
    SqlReturnTable,
    embedded_database,
)
from basketworks.sinks.tables import AppendTable
from basketworks.workspace import new_scratch_path


def theme_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the themes to process, with a `storable` flag for names within the SQL return table's length limit."""
    return Inputs(spark, data_dir).themes.withColumn(
        "storable", length("theme") <= MAX_THEME_LENGTH
    )


def source_locator(
    spark: SparkSession,
    data_dir: str,
    page_url: str = codes.PAGE_URL_TEMPLATE,
    workbook_url: str = codes.WORKBOOK_URL_TEMPLATE,
) -> DataFrame:
    """Return the download URL for each theme sourced from a page or workbook."""
    return documents.with_locators(
        Inputs(spark, data_dir).themes, page_url, workbook_url
    ).select("theme_id", "url")


def locator_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's file name, with a `findable` flag for names that match the path the load expects."""
    files = documents.with_locators(Inputs(spark, data_dir).themes).filter(
        col("origin") == "workbook"
    )
    path_matches = concat(lit(codes.LANDING_FOLDER), "file_name").eqNullSafe(
        codes.workbook_path("theme")
    )
    return files.select("theme_id", "file_name", path_matches.alias("findable"))


def successful_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful page fetches with the character count of each page."""
    fetches = documents.filter_successful_fetches(Inputs(spark, data_dir).theme_pages)
    return fetches.select(
        "fetch_id", "theme", "fetched_at", length("html").alias("n_chars")
    )


def skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table rows from each successful fetch, skipping the preamble rows."""
    rows = documents.extract_page_rows(Inputs(spark, data_dir).theme_pages)
    return rows.filter(col("row_no") >= documents.PAGE_PREAMBLE_ROWS)


def digits_only_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct member cell from the pages with its parsed stock code."""
    return (
        skip_preamble(spark, data_dir)
        .select("cell")
        .distinct()
        .withColumn("code", codes.digits_only("cell"))
    )


def strip_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct code cell from the workbooks with its parsed stock code."""
    cells = documents.parse_member_sheets(Inputs(spark, data_dir).workbooks).select(
        explode("rows.col_c").alias("cell")
    )
    return cells.distinct().withColumn("code", codes.without_prefix("cell"))


def stamp_holdings(
    spark: SparkSession, data_dir: str, run_date: date = WORKBOOK_DATE
) -> DataFrame:
    """Conform the curated member lists to the holdings archive schema, setting `last_update` to `run_date`."""
    data = Inputs(spark, data_dir)
    listing_cols = ["name", "sector", "industry_group"]
    enriched = membership.with_listing(data.listed_members, data.listing, *listing_cols)
    return enriched.select(
        lit(run_date).alias("last_update"), "theme", "code", *listing_cols
    )


def union_holdings(
    spark: SparkSession, data_dir: str, run_date: date = WORKBOOK_DATE
) -> DataFrame:
    """Preview the union of the archive and the landed workbook rows (flagged `is_new`), without deduplicating."""
    parsed = archive.theme_holdings(spark, data_dir, run_date=run_date).withColumn(
        "is_new", lit(True)
    )
    return (
        Inputs(spark, data_dir)
        .holdings.withColumn("is_new", lit(False))
        .unionByName(parsed)
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the basket team's column names to the raw market snapshots, without deduplicating."""
    return Inputs(spark, data_dir).market_snapshots.withColumnsRenamed(
        cap_weight.CONFORMED_COLUMN_NAMES
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's raw and parsed listing date, along with the preceding calendar day."""
    parsed = Inputs(spark, data_dir).listing.withColumn(
        "listed_date", dates.parse_date(col("listed_on"))
    )
    return parsed.select(
        "code",
        "listed_on",
        "listed_date",
        date_sub("listed_date", 1).alias("day_before"),
    )


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day and month labels used in exports to the stored returns."""
    labels = {
        "day_label": dates.day_label("last_update"),
        "month_label": dates.month_label("last_update"),
    }
    return Inputs(spark, data_dir).stored_returns.withColumns(labels)


def asof_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the as-of trading day whose market data applies to each review of a theme's holdings."""
    data = Inputs(spark, data_dir)
    review_days = with_trading_days(
        holdings.reviews(data.holdings), data.trading_days, "last_update"
    )
    return review_days.select("theme", "last_update", "asof_day", "is_trading_day")


def previous_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the previous trading day, used as the base date, for each stored return."""
    data = Inputs(spark, data_dir)
    return with_trading_days(
        data.stored_returns, data.trading_days, "last_update"
    ).drop("asof_day", "is_trading_day")


def holdings_snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the holdings effective on each trading day to valid market snapshots, adding close and market cap."""
    data = Inputs(spark, data_dir)
    snapshots = cap_weight.get_valid_reports(data.market_snapshots, data.trading_days)
    joined = cap_weight.expand_member_days(
        data.spells, pack_histories(snapshots, "close", "market_cap")
    )
    return joined.select("theme", "trade_date", "code", "close", "market_cap")


def group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's market-cap weight within its theme for every trading day."""
    data = Inputs(spark, data_dir)
    weights = cap_weight.weights(data.spells, data.market_snapshots, data.trading_days)
    return weights.select("theme", "trade_date", "code", "market_cap", "weight")


def weights_returns_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each member's weight to its daily return for the days on which its theme's return can be computed."""
    data = Inputs(spark, data_dir)
    return cap_weight.weighted_moves(data.spells, data.stock_moves)


def weighted_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cap-weighted return per theme and trading day, keeping only rows with status `ok`."""
    data = Inputs(spark, data_dir)
    returns = cap_weight.theme_returns(data.spells, data.stock_moves)
    return returns.filter(col("status") == "ok").select("theme", "trade_date", "rtn")


def workbook_returns(
    spark: SparkSession, data_dir: str, run_date: date = WORKBOOK_DATE
) -> DataFrame:
    """Preview the returns a load would compute from the landed workbooks for `run_date`, including rejected themes."""
    returns = daily_returns.returns_from_workbooks(Inputs(spark, data_dir), run_date)
    return returns.filter(col("n_members").isNotNull()).drop("n_members")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored date, or null if the store is empty. The daily load only runs for later dates."""
    return Inputs(spark, data_dir).stored_returns.agg(
        F.max("last_update").alias("high_water")
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (theme, month) pairs in the return store."""
    stored = Inputs(spark, data_dir).stored_returns
    return stored.select(
        "theme", dates.month_label("last_update").alias("month_label")
    ).distinct()


def create_return_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create `daily_returns` if it does not exist, seed it with the legacy rows and return its contents."""
    return daily_returns.adopt_store(
        Inputs(spark, data_dir), output_dir or new_scratch_path(spark, "returns")
    ).read()


def keyed_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the store from the latest legacy date, which may be partially loaded, and return the new rows."""
    (latest_date,) = high_water_mark(spark, data_dir).first()
    return (
        daily_returns.return_backfill_job(
            spark, data_dir, output_dir, start=latest_date
        )
        .filter("is_new")
        .drop("is_new")
    )


def daily_update(
    spark: SparkSession, data_dir: str, run_date: date = WORKBOOK_DATE
) -> DataFrame:
    """Run the evening load against an empty scratch store and return the rows written."""
    output_dir = new_scratch_path(spark, "returns")
    daily_returns.evening_load(spark, data_dir, output_dir, run_date)
    return AppendTable(spark, output_dir, daily_returns.RETURN_STORE).read()


def jdbc_append(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy all legacy returns into a SQL table sized for the longest theme name, and read the table back."""
    returns = Inputs(spark, data_dir).stored_returns
    (name_length,) = returns.agg(
        greatest(F.max(length("theme")), lit(MAX_THEME_LENGTH))
    ).first()
    table = SqlReturnTable(
        spark, database or embedded_database(spark), name_length=name_length
    )
    table.append_missing(returns)
    return table.read()
