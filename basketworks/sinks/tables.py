"""Keyed Parquet tables for incremental loads. Write cost scales with the batch size, not the table size."""

from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    split_part,
    struct,
    when,
)
from pyspark.sql.types import StructType

from basketworks.functions.dates import is_in_date_range, month_start
from basketworks.operators.skew import filter_join
from basketworks.sinks.catalog import CatalogEntry
from basketworks.sinks.claims import WriteAttempt
from basketworks.sinks.folders import (
    COMPACTED_MARKER,
    VERSION_COLUMN,
    Folder,
    VersionedFolder,
)
from basketworks.sources.schemas import DATE, INT, columns, validate_schema
from basketworks.sources.tables import create_empty_df

MONTH = "month"
DAILY, NAMES = "_DAILY", "_names"
# An append fails after this many consecutive write conflicts.
MAX_CONFLICTS = 20
# An upsert table is compacted when a read would have to merge more versions than this.
MAX_LIVE_VERSIONS = 50


class KeyConstraintError(ValueError):
    """Raised when a unique key is null or duplicated."""


class WriteConflictError(RuntimeError):
    """Raised after repeated write conflicts on the same partitions. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key. Data is partitioned by the month of the `day` column, or by date if `daily`.

    By default, writes rebalance by partition to avoid small files. Setting `gathered` to False skips that shuffle,
    which helps with large rows but produces up to one file per task and partition.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    day: str | None = None
    daily: bool = False
    gathered: bool = True

    @property
    def partition(self) -> str | None:
        return MONTH if self.day and not self.daily else self.day

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus the derived partition column, if any."""
        return StructType(
            self.schema.fields
            + (columns(**{MONTH: DATE}).fields if self.partition == MONTH else [])
        )


def validate_unique_key(
    rows: DataFrame, key: tuple[str, ...], day: str | None = None
) -> Row:
    """Raise on null or duplicate keys. Return `n_rows` and the `first` and `last` value of `day` from the same pass."""
    date_col = col(day) if day else lit(None).cast("date")
    key_counts = rows.groupBy(*key).agg(
        count("*").alias("_rows"), F.max(date_col).alias("_day")
    )
    is_invalid_key = expr(
        " OR ".join(["_rows > 1", *[f"{name} IS NULL" for name in key]])
    )
    summary = key_counts.agg(
        F.min(when(is_invalid_key, struct(*key))).alias("bad_key"),
        count("*").alias("n_rows"),
        F.min("_day").alias("first"),
        F.max("_day").alias("last"),
    ).first()
    if summary["bad_key"] is not None:
        raise KeyConstraintError(f"null or repeated key: {summary['bad_key'].asDict()}")
    return summary


class _Table:
    def __init__(self, spark: SparkSession, output_dir: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = VersionedFolder(spark, f"{output_dir}/{spec.name}")
        self.folder.create()

    def _scan(
        self, paths: list[str], start: date | None, end: date | None, **extra_columns
    ) -> DataFrame:
        spec = self.spec
        schema = StructType(spec.stored_schema.fields + columns(**extra_columns).fields)
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        if spec.partition == MONTH:
            rows = rows.filter(
                is_in_date_range(MONTH, start and start.replace(day=1), end)
            )
        if spec.day:
            rows = rows.filter(is_in_date_range(spec.day, start, end))
        return rows.select(*spec.schema.names, *extra_columns)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        spec = self.spec
        validate_schema(rows.schema, spec.schema, spec.name)
        rows = rows.select(*spec.schema.names)
        if spec.partition is None:
            return rows.write
        if spec.partition == MONTH:
            rows = rows.withColumn(MONTH, month_start(spec.day))
        # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
        output_df = rows.hint("rebalance", spec.partition) if spec.gathered else rows
        return output_df.sortWithinPartitions(
            spec.partition, spec.day
        ).write.partitionBy(spec.partition)


class AppendTable(_Table):
    """Append-only Parquet table with unique keys, created if missing.

    Supports concurrent writers; see `claims`. The `writer` name is recorded with the rows this instance appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        spec: TableSpec,
        writer: str = "load",
    ):
        super().__init__(spark, output_dir, spec)
        if not writer.isalnum():
            raise ValueError(
                f"the name of a writer has only letters and digits, unlike {writer!r}"
            )
        self.writer = writer
        if self.folder.has(DAILY):
            self.spec = replace(spec, daily=True)

    def name_as(self, name: str) -> None:
        """Register the table in the catalog as `name` for SQL queries. This is idempotent.

        The name is persisted in the table folder, so later appends from any job refresh it in that session's catalog.
        An empty table switches to daily partitions so date filters can prune them; register it before its first
        writer starts. A table that already has monthly partitions keeps them and exposes the `month` column.
        """
        spec = self.spec
        is_daily = spec.daily or (
            bool(spec.day) and not self.folder.partition_values(MONTH)
        )
        entry = self._entry(name, replace(spec, daily=is_daily))
        entry.create()
        if is_daily:
            self.folder.mark(DAILY)
            self.spec = replace(spec, daily=True)
        self.folder.mark(f"{NAMES}/table={name}")
        entry.refresh()

    def _entry(self, name: str, spec: TableSpec) -> CatalogEntry:
        return CatalogEntry(
            self.spark, name, self.folder, spec.stored_schema, spec.partition
        )

    def refresh_names(self) -> None:
        """Refresh each registered table name in this session's catalog, creating any missing entries."""
        for name in Folder(self.spark, f"{self.folder.path}/{NAMES}").partition_values(
            "table"
        ):
            entry = self._entry(name, self.spec)
            entry.create()
            entry.refresh()

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the table, pruning partitions outside the optional date range."""
        if self.spec.partition and not self.folder.partition_values(
            self.spec.partition
        ):
            return create_empty_df(self.spark, self.spec.schema)
        return self._scan([self.folder.path], start, end)

    def read_with_writer(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the table with a `writer` column identifying which writer appended each row."""
        writer = split_part(col("_metadata.file_name"), lit("-"), lit(1))
        return self._scan([self.folder.path], start, end).withColumn("writer", writer)

    def high_water_mark(self) -> date | None:
        """Return the latest stored date, or None if the table is empty. Scans only the last non-empty partition."""
        for partition_date in sorted(
            self.folder.partition_values(self.spec.partition), reverse=True
        ):
            dates_df = self.read(date.fromisoformat(partition_date)).select(
                self.spec.day
            )
            if latest_row := dates_df.orderBy(desc(self.spec.day)).first():
                return latest_row[0]
        return None

    def append_missing(self, rows: DataFrame, grouped_on: date | None = None) -> None:
        """Append the rows whose key is not already in the table.

        An extra pass validates the keys and computes the date range, so materialize expensive inputs first. If the
        input was grouped by key for a single date, pass that date as `grouped_on` to skip the extra pass.
        """
        if pending := self.prepare(rows, grouped_on):
            pending.commit()

    def prepare(
        self, rows: DataFrame, grouped_on: date | None = None
    ) -> "PendingAppend | None":
        """Run the expensive staging phase of `append_missing`, or return None if validation finds no rows.

        Staged rows are invisible to other readers and writers until committed.
        """
        if grouped_on is not None:
            return PendingAppend(self, rows, grouped_on, grouped_on)
        _, n_rows, first, last = validate_unique_key(rows, self.spec.key, self.spec.day)
        return PendingAppend(self, rows, first, last) if n_rows else None

    def stage(
        self, rows: DataFrame, first: date | None, last: date | None
    ) -> WriteAttempt:
        """Anti-join `rows` against the currently stored keys and write the result to a staging folder."""
        attempt = WriteAttempt(self.folder, self.writer)
        self._writer(
            rows.join(self.read(first, last), list(self.spec.key), "left_anti")
        ).parquet(attempt.path)
        return attempt


class PendingAppend:
    """A staged, uncommitted append to an `AppendTable`, covering the dates from `first` to `last`."""

    def __init__(
        self, table: AppendTable, rows: DataFrame, first: date | None, last: date | None
    ):
        self.table = table
        self.rows = rows
        self.first = first
        self.last = last
        self._attempt = table.stage(rows, first, last)

    def commit(self) -> int:
        """Commit the rows with new keys, restaging after each write conflict. Return the number of conflicts."""
        n_conflicts = 0
        while not self._attempt.commit():
            n_conflicts += 1
            if n_conflicts >= MAX_CONFLICTS:
                raise WriteConflictError(
                    f"{self.table.folder.path}: other writers came first {n_conflicts} times"
                )
            self._attempt = self.table.stage(self.rows, self.first, self.last)
        self.table.refresh_names()
        return n_conflicts


class UpsertTable(_Table):
    """Merge-on-read table with one row per key. Each write adds a version that supersedes rows with matching keys."""

    def read(
        self,
        start: date | None = None,
        end: date | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        `only` holds a subset of the key columns and is applied as a semi-join filter before versions are merged.
        """
        return self._merge(self._live_paths(), start, end, only)

    def read_versions(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read all live versions unmerged, with a `version` column, so callers can merge them in their own shuffle."""
        if paths := self._live_paths():
            return self._scan(paths, start, end, **{VERSION_COLUMN: INT})
        return create_empty_df(self.spark, self.spec.schema).withColumn(
            VERSION_COLUMN, lit(0)
        )

    def _merge(
        self,
        paths: list[str],
        start: date | None,
        end: date | None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.spec.schema)
        rows = self._scan(paths, start, end, **{VERSION_COLUMN: INT})
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        return (self._latest(rows) if len(paths) > 1 else rows).select(
            *self.spec.schema.names
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        key_columns = self.spec.key
        value_columns = [
            name for name in self.spec.schema.names if name not in key_columns
        ]
        return rows.groupBy(*key_columns).agg(
            *[max_by(name, VERSION_COLUMN).alias(name) for name in value_columns]
        )

    def _live_paths(self) -> list[str]:
        """Return the paths of live versions and of older partitions still referenced by the latest compaction."""
        subpaths = [
            f"{VERSION_COLUMN}={version}" for version in self.folder.live_versions()
        ]
        if subpaths and self.folder.has(f"{subpaths[-1]}/{COMPACTED_MARKER}"):
            subpaths += self.folder.read_lines(f"{subpaths[-1]}/{COMPACTED_MARKER}")
        return [f"{self.folder.path}/{subpath}" for subpath in subpaths]

    def is_empty(self) -> bool:
        """Return True if no write has been committed yet."""
        return not self.folder.live_versions()

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Atomically upsert `rows` and return them read back from storage, so callers need not materialize them."""
        version = self._write_version(rows)
        self.folder.mark_version(version)
        if len(self.folder.live_versions()) > MAX_LIVE_VERSIONS:
            self.compact()
        return self._scan([self.folder.version_path(version)], None, None)

    def compact(self) -> None:
        """Merge partitions that appear in multiple versions into a new version.

        Other partitions stay in place and are referenced by the new version. All remaining older data can be expired.
        """
        paths, retained = self._live_paths(), []
        if column := self.spec.partition:
            by_partition = defaultdict(list)
            for path in paths:
                subdirs = [
                    f"{path}/{column}={value}"
                    for value in Folder(self.spark, path).partition_values(column)
                ]
                for partition_dir in (
                    [path] if basename(path).startswith(f"{column}=") else subdirs
                ):
                    by_partition[basename(partition_dir)].append(partition_dir)
            paths = [
                partition_dir
                for dirs in by_partition.values()
                if len(dirs) > 1
                for partition_dir in dirs
            ]
            retained = [
                dirs[0].removeprefix(f"{self.folder.path}/")
                for dirs in by_partition.values()
                if len(dirs) == 1
            ]
        version = self._write_version(self._merge(paths, None, None))
        self.folder.write_lines(
            f"{VERSION_COLUMN}={version}/{COMPACTED_MARKER}", retained
        )
        self.folder.mark_version(version)

    def _write_version(self, rows: DataFrame) -> int:
        version = self.folder.next_version()
        self._writer(rows).parquet(
            self.folder.version_path(version), compression="zstd"
        )
        return version


class GroupUpsertTable(UpsertTable):
    """An `UpsertTable` that allows multiple rows per key. An upsert replaces all rows for a key."""

    def _latest(self, rows: DataFrame) -> DataFrame:
        join_key = [*self.spec.key, VERSION_COLUMN]
        latest = F.max(VERSION_COLUMN).over(Window.partitionBy(*self.spec.key))
        stale_df = (
            rows.select(*join_key)
            .distinct()
            .withColumn("_latest", latest)
            .filter(f"{VERSION_COLUMN} < _latest")
        )
        hashed_df = rows.withColumn("_row", F.hash(*self.spec.schema.names))
        return filter_join(hashed_df, stale_df, join_key, "_row", "left_anti")
