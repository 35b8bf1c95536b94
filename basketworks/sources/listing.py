"""Lossless CSV export and import of the security master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from basketworks.sources.schemas import LISTING

# UTF-8 with a header; quotes are doubled inside quoted fields, which may span lines. \N is the null marker, so a
# literal value consisting of backslashes followed by N is escaped with an extra backslash.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _replace_in_all_columns(
    listing: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    return listing.select(
        *[
            regexp_replace(name, pattern, replacement).alias(name)
            for name in LISTING.names
        ]
    )


def write_listing_export(listing: DataFrame, path: str) -> None:
    """Write the listing as CSV files into a new folder."""
    _replace_in_all_columns(listing, r"\A\\+N\z", r"\\$0").write.options(
        **CSV_OPTIONS, quoteAll="true"
    ).csv(path)


def read_listing_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing export as strings to preserve leading zeros. Fails on a mismatched header or malformed row."""
    reader = spark.read.schema(LISTING).options(
        **CSV_OPTIONS, enforceSchema="false", mode="FAILFAST"
    )
    return _replace_in_all_columns(reader.csv(path), r"\A\\(\\+N)\z", "$1")
