"""Extract members and holdings from landed documents. Failures are reported without blocking other documents."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    inline,
    inline_outer,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from basketworks.functions import codes
from basketworks.operators.ranking import with_position
from basketworks.sources.pages import extract_first_column_cells
from basketworks.sources.workbooks import parse_constituent_sheet

# Provider layouts: where member rows start, and the placeholder for a blank name or industry group.
PAGE_PREAMBLE_ROWS = 4
FIRST_SHEET_DATA_ROW = 8
BLANK_CELL = "0"
HTTP_OK = 200


def get_catalog_themes(themes: DataFrame, origin: str) -> DataFrame:
    """Return the distinct names of catalog themes with the given origin."""
    return themes.filter(col("origin") == origin).select("theme").distinct()


def with_locators(
    themes: DataFrame,
    page_url: str = codes.PAGE_URL_TEMPLATE,
    workbook_url: str = codes.WORKBOOK_URL_TEMPLATE,
) -> DataFrame:
    """Return page and workbook themes with their download `url` and, for workbooks, the target `file_name`."""
    is_workbook = col("origin") == "workbook"
    url = when(is_workbook, codes.download_url(workbook_url, "theme_id", "theme"))
    return (
        themes.filter(col("origin").isin("page", "workbook"))
        .withColumn(
            "url", url.otherwise(codes.download_url(page_url, "theme_id", "theme"))
        )
        .withColumn("file_name", when(is_workbook, codes.download_file_name("url")))
    )


def with_landed_flag(
    locators: DataFrame, pages: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Add `landed`: whether the page was ever fetched or the workbook exists. Document contents are not read."""
    landed_pages = pages.select(
        lit("page").alias("origin"), col("theme").alias("document")
    ).distinct()
    landed_workbooks = workbooks.select(
        lit("workbook").alias("origin"), col("path").alias("document")
    )
    landed = landed_pages.unionByName(landed_workbooks).withColumn("landed", lit(True))
    path = concat(lit(codes.LANDING_FOLDER), "file_name")
    expected = locators.withColumn(
        "document", when(col("origin") == "page", col("theme")).otherwise(path)
    )
    flagged = expected.join(landed, ["origin", "document"], "left").fillna(
        {"landed": False}
    )
    return flagged.select(*locators.columns, "landed")


def filter_successful_fetches(pages: DataFrame) -> DataFrame:
    """Keep fetches that returned HTTP 200. Error pages may contain tables too, but never members."""
    return pages.filter(col("status") == HTTP_OK)


def fetched_cells() -> Column:
    """Extract the first column of the first table in a fetch's `html`. Failed fetches yield no cells."""
    return extract_first_column_cells(when(col("status") == HTTP_OK, col("html")))


def page_failure_reason(cells_col: str) -> Column:
    """Return a fetch's failure reason based on its status and `fetched_cells`, or null if it has members."""
    return (
        when(~col("status").eqNullSafe(HTTP_OK), "bad_status")
        .when(size(cells_col) == 0, "no_table")
        .when(size(cells_col) <= PAGE_PREAMBLE_ROWS, "no_members")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace `html` with a `cells` column parsed by `fetched_cells`."""
    return pages.withColumn("cells", fetched_cells()).drop("html")


def extract_page_rows(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode successful fetches into table rows: fetch_id, row_no (0-based), theme, any `extra_columns` and cell."""
    parsed = parse_pages(filter_successful_fetches(pages))
    rows = parsed.select(
        "fetch_id", "theme", *extra_columns, posexplode("cells").alias("row_no", "cell")
    )
    return rows.select("fetch_id", "row_no", "theme", *extra_columns, "cell")


def member_codes(cells: Column) -> Column:
    """Extract the stock code from each page cell after the preamble."""
    return transform(
        F.slice(cells, PAGE_PREAMBLE_ROWS + 1, size(cells)), codes.digits_only
    )


def get_latest_pages(themes: DataFrame, pages: DataFrame) -> DataFrame:
    """Return every page theme with the `status` and `cells` of its latest fetch, and a `reason` if it has no members.

    Partial aggregation drops superseded fetches within each partition before the shuffle. Only the latest is parsed.
    """
    latest_fetch = max_by(
        struct("fetch_id", "status", "html"), struct("fetched_at", "fetch_id")
    )
    page_themes = themes.filter(col("origin") == "page").select(
        "theme", lit(True).alias("wanted")
    )
    combined = pages.filter(col("theme").isNotNull()).unionByName(
        page_themes, allowMissingColumns=True
    )
    latest_pages = combined.groupBy("theme").agg(
        latest_fetch.alias("fetch"), bool_or("wanted").alias("wanted")
    )
    parsed = parse_pages(latest_pages.filter("wanted").select("theme", "fetch.*"))
    reason = when(col("fetch_id").isNull(), "missing").otherwise(
        page_failure_reason("cells")
    )
    return parsed.select("theme", "status", "cells", reason.alias("reason"))


def current_pages(themes: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the output of `get_latest_pages` with member `codes` in place of `cells`."""
    return get_latest_pages(themes, pages).select(
        "theme", "status", member_codes(col("cells")).alias("codes"), "reason"
    )


def page_members(parsed_pages: DataFrame) -> DataFrame:
    """Explode `current_pages` into theme, position (1-based) and code, keeping duplicates and unlisted codes."""
    exploded = parsed_pages.select("theme", posexplode("codes").alias("offset", "code"))
    return exploded.select("theme", (col("offset") + 1).alias("position"), "code")


def get_distinct_page_members(parsed_pages: DataFrame) -> DataFrame:
    """Return the distinct (theme, code) pairs of `page_members`. Each theme has one page, so no shuffle is needed."""
    return parsed_pages.select("theme", explode(array_distinct("codes")).alias("code"))


def compute_member_changes(fetches: DataFrame) -> DataFrame:
    """Diff each fetch's distinct `codes` against the theme's previous fetch, returning a row per `code` and `change`.

    Uses a self-join on position instead of a window, so a frequently polled page does not skew a single task.
    """
    numbered = with_position(fetches, ["theme"], ["fetched_at", "fetch_id"])
    prev_fetches = numbered.select(
        "theme",
        (col("position") + 1).alias("position"),
        col("codes").alias("prev_codes"),
    )
    prev_codes = coalesce("prev_codes", array())
    differences = create_map(
        lit("added"),
        array_except("codes", prev_codes),
        lit("removed"),
        array_except(prev_codes, "codes"),
    )
    passthrough_columns = fetches.drop("codes").columns
    joined = numbered.join(prev_fetches, ["theme", "position"], "left")
    changes = joined.select(
        *passthrough_columns, explode(differences).alias("change", "changed")
    )
    return changes.select(
        *passthrough_columns, explode("changed").alias("code"), "change"
    )


def parse_workbooks(workbooks: DataFrame, *partition_columns: str) -> DataFrame:
    """Replace `content` with the constituent sheet's `rows` and the file's `error`.

    Parsing a zipped file costs far more than shuffling it, so the files are repartitioned first: by
    `partition_columns` if given, otherwise by every column except `content`.
    """
    metadata_columns = [name for name in workbooks.columns if name != "content"]
    parsed = workbooks.repartition(*(partition_columns or metadata_columns)).withColumn(
        "sheet", parse_constituent_sheet("content")
    )
    return parsed.select(*metadata_columns, "sheet.rows", "sheet.error")


def extract_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row. A file that fails to parse yields one row with row_no 0 and its error."""
    rows = parse_workbooks(workbooks).select("path", inline_outer("rows"), "error")
    return rows.fillna({"row_no": 0})


def data_rows(rows_col: str) -> Column:
    """Return the sheet rows after the preamble."""
    return F.filter(rows_col, lambda row: row["row_no"] >= FIRST_SHEET_DATA_ROW)


def sheet_failure_reason(error_col: str, member_rows: Column) -> Column:
    """Return a file's failure reason based on its error and `data_rows`, or null if it yields members."""
    return coalesce(error_col, when(size(member_rows) == 0, "no_members"))


def parse_member_sheets(workbooks: DataFrame, *partition_columns: str) -> DataFrame:
    """Replace `content` with `rows` (the sheet's `data_rows`) and a failure `reason` if there are none."""
    sheets = parse_workbooks(workbooks, *partition_columns).withColumn(
        "rows", data_rows("rows")
    )
    return sheets.withColumn("reason", sheet_failure_reason("error", col("rows"))).drop(
        "error"
    )


def current_workbooks(themes: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return every workbook theme with its file's member `rows`, or a failure `reason` if there are none.

    Additional file columns, such as `download_id`, are preserved. Files are shuffled once, by path, and parsed in
    the same stage as the join to their theme.
    """
    paths = themes.filter(col("origin") == "workbook").select(
        "theme", codes.workbook_path("theme").alias("path")
    )
    expected = paths.repartition("path").distinct().hint("shuffle_hash")
    files = workbooks.withColumn("landed", lit(True))
    reason = when(col("landed").isNull(), "missing").otherwise(col("reason"))
    sheets = parse_member_sheets(expected.join(files, "path", "left"), "path")
    return sheets.select(
        "theme",
        *workbooks.drop("path", "content").columns,
        "rows",
        reason.alias("reason")
    )


def holding_columns() -> list[Column]:
    """Map the four columns of a sheet row to code, name, sector and industry group."""
    return [
        codes.without_prefix("col_c").alias("code"),
        coalesce("col_d", lit(BLANK_CELL)).alias("name"),
        col("col_a").alias("sector"),
        coalesce("col_b", lit(BLANK_CELL)).alias("industry_group"),
    ]


def workbook_holdings(parsed_workbooks: DataFrame, as_of: date) -> DataFrame:
    """Explode `current_workbooks` into holdings dated `as_of`, keeping footnote rows and duplicates."""
    rows = parsed_workbooks.select("theme", inline("rows"))
    return rows.select(lit(as_of).alias("last_update"), "theme", *holding_columns())


def get_failed_themes(parsed_documents: DataFrame) -> DataFrame:
    """Return the themes in `current_pages` or `current_workbooks` that yielded no members."""
    return parsed_documents.filter(col("reason").isNotNull()).drop("codes", "rows")
