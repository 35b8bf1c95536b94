"""Batch and streaming Spark data source for a landing folder of downloaded files.

Spark's built-in file sources have two limitations here. They skip empty files, which indicate failed downloads, and
their streams process each path only once, whereas each daily download overwrites the same file name.

Each offset identifies a saved directory listing with every file's name, size and modification time. A micro-batch
contains the files added or changed between two listings, including files moved in with an old timestamp. While the
folder is unchanged the offset does not advance, so no batch runs and no file is opened. Contents are read only in tasks.

The folder must be on a file system supported by PyArrow: local or mounted, HDFS, S3, GCS or Azure.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from basketworks.sinks.folders import Folder
from basketworks.sources.schemas import BINARY, STRING, TIMESTAMP, columns

LANDED_FILES = columns(name=STRING, modified_at=TIMESTAMP, content=BINARY)
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPENING_BYTES = 64 << 10
_BATCH_BYTES = 16 << 20
_LISTING = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
_ROWS = pa.schema(
    {
        "name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` non-recursively. Names starting with `.` or `_` are skipped; use them for in-progress downloads."""
    return (
        spark.read.format(_register_data_source(spark))
        .options(**_build_source_options(spark, folder))
        .load()
    )


def stream_files(spark: SparkSession, folder: str, listings_dir: str) -> DataFrame:
    """Stream new and modified files from `folder`. Retain `listings_dir` for as long as the stream's checkpoint.

    Files are read when their micro-batch runs. If a file has changed again by then, the newer content is emitted twice.
    """
    reader = spark.readStream.format(_register_data_source(spark))
    return reader.options(
        **_build_source_options(spark, folder), listings=Folder(spark, listings_dir).uri
    ).load()


def _register_data_source(spark: SparkSession) -> str:
    spark.dataSource.register(LandedFiles)
    return LandedFiles.name()


def _build_source_options(spark: SparkSession, folder: str) -> dict[str, str | int]:
    return {
        "folder": Folder(spark, folder).uri,
        "min_tasks": spark.sparkContext.defaultParallelism,
    }


class LandedFiles(DataSource):
    """Landing folder source. Options: `folder` (URI), `listings` (URI, streaming only), `min_tasks` (parallelism)."""

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> StructType:
        return LANDED_FILES

    def reader(self, schema: StructType) -> DataSourceReader:
        return FolderReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FolderStreamReader(self.options)


class _BaseFileReader:
    """File listing, partition planning and read logic shared by the batch and streaming readers."""

    def __init__(self, options: Mapping[str, str]):
        self.uri = options["folder"]
        self.min_tasks = int(options.get("min_tasks", 1))

    def listing(self) -> pa.Table:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        entries = [
            {"name": entry.base_name, "size": entry.size, "modified_ns": entry.mtime_ns}
            for entry in filesystem.get_file_info(fs.FileSelector(root))
            if entry.is_file and not entry.base_name.startswith((".", "_"))
        ]
        return pa.Table.from_pylist(entries, _LISTING).sort_by("name")

    def tasks(self, files: pa.Table) -> list[InputPartition]:
        groups = _partition_files(files, TASK_BYTES, self.min_tasks) or [files]
        return [InputPartition(group.to_pylist()) for group in groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        for group in _partition_files(
            pa.Table.from_pylist(partition.value, _LISTING), _BATCH_BYTES
        ):
            rows = []
            for entry in group.to_pylist():
                try:
                    with filesystem.open_input_file(f"{root}/{entry['name']}") as file:
                        rows.append(
                            entry
                            | {
                                "modified_at": entry["modified_ns"] // 1000,
                                "content": file.read(),
                            }
                        )
                except FileNotFoundError:
                    continue  # The file was removed after it was listed.
            yield pa.RecordBatch.from_pylist(rows, _ROWS)


def _partition_files(
    files: pa.Table, target_bytes: int, min_groups: int = 1
) -> list[pa.Table]:
    """Split a file listing into contiguous groups with roughly equal read cost."""
    cumulative_cost = np.concatenate(
        [[0], np.cumsum(files["size"].to_numpy() + OPENING_BYTES)]
    )
    boundaries = np.linspace(
        0,
        cumulative_cost[-1],
        max(min_groups, -(-cumulative_cost[-1] // target_bytes)) + 1,
    )
    return [
        files[start:stop]
        for start, stop in pairwise(
            np.unique(np.searchsorted(cumulative_cost, boundaries))
        )
    ]


class FolderReader(_BaseFileReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.tasks(self.listing())


class FolderStreamReader(_BaseFileReader, DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.listings_uri = options["listings"]
        self._latest: tuple[int, pa.Table] | None = None
        self._saved_here: list[int] = []

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        number, previous_listing = self._latest or self._last_saved()
        if not (current_listing := self.listing()).equals(previous_listing):
            number += 1
            self._save(number, current_listing)
        self._latest = number, current_listing
        return {"listing": number}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        start_listing = self._load(start["listing"])
        end_listing = self._load(end["listing"])
        return self.tasks(
            end_listing.join(
                start_listing, _LISTING.names, join_type="left anti"
            ).sort_by("name")
        )

    def commit(self, end: dict) -> None:
        """Delete the listings this reader saved before offset `end`, since no future batch can start from them."""
        filesystem, root = fs.FileSystem.from_uri(self.listings_uri)
        while self._saved_here and self._saved_here[0] < end["listing"]:
            filesystem.delete_file(f"{root}/{self._saved_here.pop(0)}")

    def _last_saved(self) -> tuple[int, pa.Table]:
        filesystem, root = fs.FileSystem.from_uri(self.listings_uri)
        names = [
            entry.base_name
            for entry in filesystem.get_file_info(
                fs.FileSelector(root, allow_not_found=True)
            )
        ]
        number = max((int(name) for name in names if name.isdigit()), default=0)
        return number, self._load(number)

    def _load(self, number: int) -> pa.Table:
        if number == 0:
            return _LISTING.empty_table()
        filesystem, root = fs.FileSystem.from_uri(self.listings_uri)
        return pq.read_table(f"{root}/{number}", filesystem=filesystem, schema=_LISTING)

    def _save(self, number: int, listing: pa.Table) -> None:
        filesystem, root = fs.FileSystem.from_uri(self.listings_uri)
        filesystem.create_dir(root)
        pq.write_table(
            listing,
            f"{root}/{number}.unfinished",
            filesystem=filesystem,
            compression="zstd",
        )
        filesystem.move(f"{root}/{number}.unfinished", f"{root}/{number}")
        self._saved_here.append(number)
