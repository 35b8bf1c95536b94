"""Streaming jobs that ingest fetched theme pages and landed workbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    max_by,
    sha2,
    size,
    struct,
    transform,
    when,
)

from basketworks.functions.codes import without_prefix, workbook_path, workbook_theme
from basketworks.functions.dates import utc_date
from basketworks.operators import documents
from basketworks.operators.skew import salted_join
from basketworks.sinks.tables import AppendTable, TableSpec, UpsertTable
from basketworks.sources import schemas
from basketworks.sources.schemas import (
    DATE,
    INT,
    LONG,
    STRING,
    STRINGS,
    TIMESTAMP,
    columns,
)
from basketworks.sources.tables import MarketData
from basketworks.sources.workbooks import SHEET_SCHEMA, stream_workbook_folder
from basketworks.streaming.base import TableStream
from basketworks.workspace import materialize

MEMBERSHIP_CHANGES = TableSpec(
    "membership_changes",
    columns(
        fetch_id=LONG,
        code=STRING,
        theme=STRING,
        fetched_at=TIMESTAMP,
        change=STRING,
        fetch_date=DATE,
    ),
    key=("fetch_id", "code"),
    day="fetch_date",
)
LAST_GOOD_FETCHES = TableSpec(
    "last_good_fetches",
    columns(theme=STRING, fetched_at=TIMESTAMP, fetch_id=LONG, codes=STRINGS),
    key=("theme",),
)
FETCH_LOG = TableSpec(
    "fetch_log",
    columns(
        fetch_id=LONG,
        theme=STRING,
        fetched_at=TIMESTAMP,
        codes=STRINGS,
        outcome=STRING,
        fetch_date=DATE,
    ),
    key=("fetch_id",),
    day="fetch_date",
)
HOLDING_FIELDS = {
    "code": STRING,
    "name": STRING,
    "sector": STRING,
    "industry_group": STRING,
}
WORKBOOK_HOLDINGS = TableSpec(
    "workbook_holdings",
    columns(path=STRING, digest=STRING, row_no=INT, theme=STRING, **HOLDING_FIELDS),
    key=("path", "digest", "row_no"),
)
WORKBOOK_LOG = TableSpec(
    "workbook_log",
    columns(
        path=STRING,
        digest=STRING,
        loaded_at=TIMESTAMP,
        theme=STRING,
        outcome=STRING,
        n_rows=LONG,
        n_codes=LONG,
    ),
    key=("path",),
)
DOWNLOAD_SCHEMA = columns(fetched_at=TIMESTAMP, download_id=LONG)
CURRENT_LISTS = TableSpec(
    "current_lists",
    columns(
        theme=STRING,
        latest=DOWNLOAD_SCHEMA,
        good=DOWNLOAD_SCHEMA,
        rows=SHEET_SCHEMA["rows"].dataType,
    ),
    key=("theme",),
)
DOWNLOAD_LOG = TableSpec(
    "download_log",
    columns(
        download_id=LONG,
        path=STRING,
        fetch_date=DATE,
        theme=STRING,
        outcome=STRING,
        n_rows=LONG,
    ),
    key=("download_id",),
    day="fetch_date",
)


def _build_load_metrics() -> dict[str, Column]:
    """Build the `outcome` and `n_rows` log columns for the output of `documents.parse_member_sheets`."""
    return {
        "outcome": coalesce("reason", lit("ok")),
        "n_rows": size("rows").cast("long"),
    }


class MembershipChangeStream(TableStream):
    """Appends codes added to or removed from a theme between consecutive successful fetches to `membership_changes`.

    Failed fetches are ignored. Each successful fetch is recorded in `fetch_log` with its codes, either as `applied` or,
    if it arrived after a newer fetch of its theme, as `out_of_order`. The latter must not alter published changes.
    """

    name = "membership_changes"
    input_schema = schemas.THEME_PAGES

    def __init__(self, data: MarketData, output_dir: str):
        super().__init__(data, output_dir)
        self.changes = AppendTable(self.spark, output_dir, MEMBERSHIP_CHANGES)
        self.last_fetches = UpsertTable(self.spark, output_dir, LAST_GOOD_FETCHES)
        self.log = AppendTable(self.spark, output_dir, FETCH_LOG)

    def prepare(self, source: DataFrame) -> DataFrame:
        valid_pages = documents.parse_pages(
            documents.filter_successful_fetches(source)
        ).filter(size("cells") > 0)
        codes = array_remove(array_distinct(documents.member_codes(col("cells"))), "")
        return valid_pages.select(
            "theme", "fetched_at", "fetch_id", codes.alias("codes")
        )

    def apply(self, batch: DataFrame) -> None:
        # State is written last, so a replayed fetch is already logged as applied and keeps that outcome.
        fetch_order = struct("fetched_at", "fetch_id")
        state = self.last_fetches.read()
        high_water_marks = state.select("theme", fetch_order.alias("reached"))
        incoming = salted_join(
            materialize(batch.distinct()),
            high_water_marks,
            ["theme"],
            spread_by="fetch_id",
            how="left",
        )
        outcome = when(fetch_order <= col("reached"), "out_of_order").otherwise(
            "applied"
        )
        classified = materialize(
            incoming.withColumns(
                {"outcome": outcome, "fetch_date": utc_date("fetched_at")}
            )
        )
        self.log.append_missing(classified)
        new_fetches = classified.filter("outcome = 'applied'").select(*batch.columns)

        stored = state.join(
            new_fetches.select("theme").distinct(), "theme", "left_semi"
        ).withColumn("is_new", lit(False))
        history = new_fetches.withColumn("is_new", lit(True)).unionByName(stored)
        changes = (
            documents.compute_member_changes(history)
            .filter("is_new")
            .withColumn("fetch_date", utc_date("fetched_at"))
        )
        self.changes.append_missing(materialize(changes))

        latest = max_by(struct("fetched_at", "fetch_id", "codes"), fetch_order)
        self.last_fetches.upsert(
            new_fetches.groupBy("theme")
            .agg(latest.alias("fetch"))
            .select("theme", "fetch.*")
        )

    def result(self) -> DataFrame:
        return self.changes.read().drop("fetch_date")


class WorkbookIngestStream(TableStream):
    """Parses each version of a workbook once, appending its rows to `workbook_holdings`.

    `workbook_log` has one entry per path, pointing to the most recently delivered version. Upserting that entry commits
    the new version, so `current_holdings` is always consistent with the log and never mixes two versions.
    """

    name = "workbook_log"
    input_schema = schemas.WORKBOOKS

    def __init__(self, data: MarketData, output_dir: str):
        super().__init__(data, output_dir)
        self.holdings = AppendTable(self.spark, output_dir, WORKBOOK_HOLDINGS)
        self.log = UpsertTable(self.spark, output_dir, WORKBOOK_LOG)

    def deliveries(self, landing_dir: str, max_files: int | None = None) -> DataFrame:
        """Stream the landed rows with an `arrival` column that orders versions of the same path within a batch."""
        arrival = struct(
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.row_index",
        )
        return super().deliveries(landing_dir, max_files).withColumn("arrival", arrival)

    def apply(self, batch: DataFrame) -> None:
        self._ingest(
            batch.groupBy("path").agg(max_by("content", "arrival").alias("content"))
        )

    def _ingest(self, files: DataFrame) -> None:
        versions = files.withColumn("digest", sha2("content", 256))
        changed = versions.join(self.log.read(), ["path", "digest"], "left_anti")
        sheets = materialize(
            documents.parse_member_sheets(changed).withColumn(
                "theme", workbook_theme("path")
            )
        )
        if sheets.isEmpty():
            return
        rows = sheets.select("path", "digest", "theme", inline("rows"))
        self.holdings.append_missing(
            rows.select(
                "path", "digest", "row_no", "theme", *documents.holding_columns()
            )
        )
        codes = array_distinct(array_compact(transform("rows.col_c", without_prefix)))
        log_columns = {
            "n_codes": size(codes).cast("long"),
            "loaded_at": current_timestamp(),
        }
        self.log.upsert(sheets.withColumns(_build_load_metrics() | log_columns))

    def current_holdings(self) -> DataFrame:
        """Return the holdings of each path's current version, as recorded in the log."""
        return (
            self.holdings.read()
            .join(self.log.read(), ["path", "digest"], "left_semi")
            .drop("digest")
        )

    def result(self) -> DataFrame:
        return self.log.read().drop("digest", "loaded_at")


class WorkbookFolderStream(WorkbookIngestStream):
    """A `WorkbookIngestStream` over a folder of XLSX files, which may be overwritten.

    Each batch contains all files whose size or modification time changed, ignoring `max_files`. If none did, no batch runs.
    """

    name = "workbook_files"

    def deliveries(self, landing_dir: str, max_files: int | None = None) -> DataFrame:
        return stream_workbook_folder(
            self.spark,
            landing_dir,
            f"{self.output_dir}/_checkpoints/{self.name}_listings",
        )

    def apply(self, batch: DataFrame) -> None:
        self._ingest(batch)


class CurrentHoldingsStream(TableStream):
    """Maintains each theme's holdings from its latest successful download, tolerating late and duplicate downloads.

    A theme's holdings are one row of `current_lists`, so they are replaced atomically. `download_log` records the
    outcome of every download; files that match no workbook theme are logged as `stray` and their content is not parsed.
    """

    name = "current_holdings"
    input_schema = schemas.WORKBOOK_DOWNLOADS

    def __init__(self, data: MarketData, output_dir: str):
        super().__init__(data, output_dir)
        workbook_themes = documents.get_catalog_themes(data.themes, "workbook")
        self.owners = materialize(
            workbook_themes.withColumn("path", workbook_path("theme"))
        )
        self.lists = UpsertTable(self.spark, output_dir, CURRENT_LISTS)
        self.log = AppendTable(self.spark, output_dir, DOWNLOAD_LOG)

    def apply(self, batch: DataFrame) -> None:
        has_theme = col("theme").isNotNull()
        files = salted_join(
            batch, self.owners, ["path"], spread_by="download_id", how="left"
        )
        files = files.withColumn(
            "content", when(has_theme, col("content"))
        ).dropDuplicates(["download_id"])
        sheets = documents.parse_member_sheets(files)
        sheets = materialize(
            sheets.withColumn(
                "reason", when(has_theme, col("reason")).otherwise("stray")
            )
        )
        self.log.append_missing(
            sheets.withColumns(
                _build_load_metrics() | {"fetch_date": utc_date("fetched_at")}
            )
        )

        download = struct(*DOWNLOAD_SCHEMA.names)
        valid_download = when(col("reason").isNull(), download)
        incoming = sheets.filter(has_theme).select(
            "theme", download.alias("latest"), valid_download.alias("good"), "rows"
        )
        stored = self.lists.read(only=incoming.select("theme").distinct())
        by_theme = incoming.unionByName(stored).groupBy("theme")
        agg_exprs = [
            F.max("latest").alias("latest"),
            F.max("good").alias("good"),
            max_by("rows", "good").alias("rows"),
        ]
        self.lists.upsert(by_theme.agg(*agg_exprs))

    def result(self) -> DataFrame:
        """Return the current holdings, one row per sheet row. `stale` is true if a newer download of the theme failed."""
        return (
            self.lists.read()
            .select("theme", "latest", "good", inline("rows"))
            .select(
                "theme",
                "row_no",
                "good.download_id",
                utc_date("good.fetched_at").alias("last_update"),
                *documents.holding_columns(),
                (col("latest") > col("good")).alias("stale"),
            )
        )
