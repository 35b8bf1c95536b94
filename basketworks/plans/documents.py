"""Reports on the landed theme pages and constituent workbooks."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import documents
from basketworks.sources.tables import MarketData


def document_locators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog theme's download URL and file name, and whether its document has landed."""
    data = MarketData(spark, data_dir)
    return documents.with_landed_flag(
        documents.with_locators(data.themes), data.theme_pages, data.workbooks
    )


def html_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first column of the first table on every successfully fetched page."""
    return documents.extract_page_rows(MarketData(spark, data_dir).theme_pages)


def workbook_scan(
    spark: SparkSession, data_dir: str, workbook_dir: str | None = None
) -> DataFrame:
    """Parse each workbook's constituent sheet into rows, with one error row for each file that fails."""
    return documents.extract_sheet_rows(
        MarketData(spark, data_dir, workbook_dir).workbooks
    )


def theme_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract member codes from the latest fetch of each page-sourced theme, in page order."""
    data = MarketData(spark, data_dir)
    return documents.page_members(
        documents.current_pages(data.themes, data.theme_pages)
    )
