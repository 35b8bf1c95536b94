"""Persistent table of cleaned closes, stored as per-stock arrays and bucketed by code, so studies skip feed cleaning.

Each delivery appends a version with one row per delivered stock, without reading existing data. All versions share
the same bucketing, so readers can merge versions, compute returns and join to members without shuffling prices.
Duplicate closes are resolved by taking a maximum, which makes deliveries idempotent and order-independent.
"""

import hashlib
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    size,
    sort_array,
)

from basketworks.functions.dates import is_in_date_range
from basketworks.operators.prices import (
    DELIVERIES_SCHEMA,
    clean_closes,
    collect_deliveries,
    deduplicate_deliveries,
)
from basketworks.operators.skew import mark_bucketed
from basketworks.sinks.catalog import CatalogEntry
from basketworks.sinks.folders import COMPACTED_MARKER, VERSION_COLUMN, VersionedFolder
from basketworks.sources.schemas import DATE, INT, STRING, columns
from basketworks.workspace import get_shuffle_partitions

HISTORIES = columns(
    code=STRING,
    first_date=DATE,
    last_date=DATE,
    days=DELIVERIES_SCHEMA,
    **{VERSION_COLUMN: INT},
)
BUCKETS, STARTED = "_BUCKETS", "_STARTED"
# Compact the table when a read would have to open more than this many files per bucket.
MAX_LIVE_VERSIONS = 20


class PriceHistoryTable:
    """Bucketed price table at `path`, created if missing with `n_buckets` (default: the shuffle partition count).

    The bucket count determines read parallelism; when the data outgrows it, use `copy_to` to migrate to a table with
    more buckets. Supports one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.folder = VersionedFolder(spark, path)
        if not self.folder.has(BUCKETS):
            self.folder.write_lines(
                BUCKETS, [str(n_buckets or get_shuffle_partitions(spark))]
            )
        [self.n_buckets] = map(int, self.folder.read_lines(BUCKETS))
        if n_buckets not in (None, self.n_buckets):
            raise ValueError(
                f"the table at {path} has {self.n_buckets} buckets, not {n_buckets}"
            )
        # Spark reads bucketing metadata only from the catalog. Hash the path so every session uses the same name.
        table_name = f"price_histories_{hashlib.sha256(self.folder.qualified_path.encode()).hexdigest()[:16]}"
        self.entry = CatalogEntry(
            spark,
            table_name,
            self.folder,
            HISTORIES,
            VERSION_COLUMN,
            "code",
            self.n_buckets,
        )
        self.entry.create()

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table. Raise if `path` has no data, so a wrong path is not mistaken for an empty table."""
        if not VersionedFolder(spark, path).live_versions():
            raise FileNotFoundError(f"no price histories are stored at {path}")
        return cls(spark, path)

    def is_empty(self) -> bool:
        """Return True if no delivery has been committed yet."""
        return not self.folder.live_versions()

    def extend(self, delivery: DataFrame) -> None:
        """Clean and atomically append raw feed rows, which may be new, late-arriving, corrected or duplicated."""
        closes = clean_closes(delivery).repartition(self.n_buckets, "code")
        self._add(closes.groupBy("code").agg(collect_deliveries().alias("days")))

    def _add(self, histories: DataFrame) -> None:
        self.folder.mark_version(self._write_version(histories))
        if len(self.folder.live_versions()) > MAX_LIVE_VERSIONS:
            self.compact()

    def compact(self) -> None:
        """Merge all versions into one, per bucket and without a shuffle. Older versions can then be expired."""
        version = self._write_version(self._merged())
        self.folder.mark_version(version, COMPACTED_MARKER)
        self.folder.mark_version(version)

    def copy_to(self, path: str, n_buckets: int) -> Self:
        """Copy all stored closes to the table at `path` in a single shuffle, without rereading the raw feed.

        The copy is written as one delivery, so the source can stay in use and a rerun brings the target up to date.
        """
        target = type(self)(self.entry.spark, path, n_buckets)
        target._add(self._merged().repartition(n_buckets, "code"))
        return target

    def histories(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return date-sorted `trade_date`, `close` and `fetched_at` arrays for each stock with a close in the range."""
        df = self._merged(start, end)
        if start or end:
            days_in_range = F.filter(
                "days", lambda day: is_in_date_range(day["trade_date"], start, end)
            )
            df = df.withColumn("days", days_in_range).filter(size("days") > 0)
        return mark_bucketed(
            df.select("code", "days.trade_date", "days.close", "days.fetched_at"),
            "code",
        )

    def closes(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Explode `histories` into rows matching `clean_closes` of all deliveries. Windows by code need no shuffle."""
        return self.histories(start, end).select(
            "code", inline(arrays_zip("trade_date", "close", "fetched_at"))
        )

    def _merged(self, start: date | None = None, end: date | None = None) -> DataFrame:
        live_versions = self.folder.live_versions()
        self.entry.refresh()
        overlaps_range = is_in_date_range("last_date", start, None) & is_in_date_range(
            "first_date", None, end
        )
        df = (
            self.entry.read()
            .filter(col(VERSION_COLUMN).isin(live_versions) & overlaps_range)
            .select("code", "days")
        )
        if len(live_versions) <= 1:
            return df
        merged_df = df.groupBy("code").agg(
            sort_array(flatten(collect_list("days"))).alias("days")
        )
        return merged_df.withColumn("days", deduplicate_deliveries("days"))

    def _write_version(self, histories: DataFrame) -> int:
        version = self.folder.next_version()
        # Spark also commits task files left by a killed write, so reserve the version number to prevent its reuse.
        self.folder.mark_version(version, STARTED)
        first_date, last_date = (
            element_at("days.trade_date", index) for index in (1, -1)
        )
        histories.sparkSession.sql(
            f"INSERT INTO {self.entry.name} PARTITION ({VERSION_COLUMN} = {version}) SELECT * FROM {{rows}}",
            rows=histories.select(
                "code",
                first_date.alias("first_date"),
                last_date.alias("last_date"),
                "days",
            ),
        )
        return version
