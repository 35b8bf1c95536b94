"""Decode raw theme page downloads with mixed encodings into the table that the page jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from basketworks.operators import documents
from basketworks.sinks.folders import publish
from basketworks.sinks.tables import AppendTable, TableSpec
from basketworks.sources.charsets import decode_pages
from basketworks.sources.schemas import (
    PAGE_DOWNLOADS,
    STRING,
    THEME_PAGES,
    columns,
    validate_schema,
)
from basketworks.sources.tables import read_table
from basketworks.workspace import new_scratch_path, materialize_table

_CHARSET_FIELDS = columns(charset=STRING, basis=STRING).fields
# Uses the input table's name, so an output directory that also holds the other inputs can serve as a data directory.
DECODED_PAGES = TableSpec(
    "theme_pages.parquet",
    StructType(THEME_PAGES.fields + _CHARSET_FIELDS),
    key=("fetch_id",),
)
UNDECODABLE_PAGES = TableSpec(
    "undecodable_pages",
    StructType(PAGE_DOWNLOADS.fields + _CHARSET_FIELDS),
    key=("fetch_id",),
)


def land_pages(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Decode the downloads into `theme_pages.parquet` and publish the cells of each page's first table to `page_cells`.

    An undecodable page is quarantined with its raw bytes in `undecodable_pages`. It is also loaded with null `html`, so
    the page jobs report its theme instead of falling back to an older fetch. Appends are deduplicated on `fetch_id`.
    """
    validate_schema(downloads.schema, PAGE_DOWNLOADS, "page downloads")
    spark = downloads.sparkSession
    is_undecodable = col("html").isNull() & col("content").isNotNull()
    decoded_df = decode_pages(
        downloads.select(*PAGE_DOWNLOADS.names).dropDuplicates(["fetch_id"])
    )
    pages = materialize_table(
        decoded_df.withColumn("content", when(is_undecodable, col("content")))
    )
    AppendTable(spark, output_dir, UNDECODABLE_PAGES).append_missing(
        pages.filter(col("content").isNotNull())
    )
    AppendTable(spark, output_dir, DECODED_PAGES).append_missing(pages)
    return publish(
        documents.extract_page_rows(pages, "charset", "basis"),
        f"{output_dir}/page_cells",
    )


def page_charset_job(
    spark: SparkSession, downloads: str, output_dir: str | None = None
) -> DataFrame:
    """Decode raw UTF-8 or CP949 page downloads, store them for the page jobs and return their table cells."""
    return land_pages(
        read_table(spark, downloads, PAGE_DOWNLOADS),
        output_dir or new_scratch_path(spark, "pages"),
    )
