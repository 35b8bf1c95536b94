"""Readers for the input tables in a data folder, with schema validation on first access."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from basketworks.sources import schemas
from basketworks.sources.workbooks import read_workbook_folder


def read_table(
    spark: SparkSession, path: str, schema: StructType, keep_extra: bool = False
) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema, raising on a mismatch instead of returning nulls."""
    actual_schema = spark.read.parquet(path).schema
    schemas.validate_schema(actual_schema, schema, path)
    extra_fields = [
        field
        for field in actual_schema
        if keep_extra and field.name not in schema.names
    ]
    return spark.read.schema(StructType(schema.fields + extra_fields)).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, oldest first and at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


@dataclass(frozen=True)
class MarketData:
    """Lazily loaded input tables, stored in `folder` as `<name>.parquet`. Only the tables a job reads need to exist.

    If `workbook_dir` is set, workbooks are read from the XLSX files in that folder instead of from a table.
    """

    spark: SparkSession
    folder: str
    workbook_dir: str | None = None

    def _read(
        self, name: str, schema: StructType, keep_extra: bool = False
    ) -> DataFrame:
        return read_table(
            self.spark, f"{self.folder}/{name}.parquet", schema, keep_extra
        )

    @cached_property
    def trading_days(self) -> DataFrame:
        """The exchange calendar, one row per trading day."""
        return self._read("trading_days", schemas.TRADING_DAYS)

    @cached_property
    def open_days(self) -> list[date]:
        """Trading days collected into a sorted list, used to determine which dates a job needs to read."""
        return sorted(day for (day,) in self.trading_days.collect())

    @cached_property
    def themes(self) -> DataFrame:
        """The theme catalog. `origin` indicates whether members come from a page, a workbook or a manual list."""
        return self._read("themes", schemas.THEMES)

    @cached_property
    def listing(self) -> DataFrame:
        """The current security master, one row per code. Extra columns are preserved."""
        return self._read("listing", schemas.LISTING, keep_extra=True)

    @cached_property
    def prices(self) -> DataFrame:
        """The raw price feed, including duplicates, corrections and invalid closes."""
        return self._read("prices", schemas.PRICES)

    @cached_property
    def market_snapshots(self) -> DataFrame:
        """End-of-day exchange snapshots. Rows with the same code and date are exact duplicates."""
        return self._read("market_snapshots", schemas.MARKET_SNAPSHOTS)

    @cached_property
    def members(self) -> DataFrame:
        """Manually maintained, undated member lists."""
        return self._read("members", schemas.MEMBERS)

    @cached_property
    def holdings(self) -> DataFrame:
        """The archive of dated constituent lists."""
        return self._read("holdings", schemas.HOLDINGS)

    @cached_property
    def theme_pages(self) -> DataFrame:
        """Theme web pages, one row per fetch."""
        return self._read("theme_pages", schemas.THEME_PAGES)

    @cached_property
    def workbooks(self) -> DataFrame:
        """The raw constituent workbook files."""
        if self.workbook_dir:
            return read_workbook_folder(self.spark, self.workbook_dir)
        return self._read("workbooks", schemas.WORKBOOKS)

    @cached_property
    def stored_returns(self) -> DataFrame:
        """The daily returns table from the legacy system."""
        return self._read("stored_returns", schemas.STORED_RETURNS)

    @cached_property
    def corporate_actions(self) -> DataFrame:
        """Notices of splits, dividends and other corporate actions, including corrections and cancellations."""
        return self._read("corporate_actions", schemas.CORPORATE_ACTIONS)

    @cached_property
    def workbook_downloads(self) -> DataFrame:
        """Download history of the constituent workbooks, which are saved under the same name each day."""
        return self._read("workbook_downloads", schemas.WORKBOOK_DOWNLOADS)
