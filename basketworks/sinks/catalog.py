"""Registration of external tables in the session catalog.

The table directory is the source of truth, so its catalog entry can be created or repaired at any time: after a
failure between a write and its registration, after `DROP TABLE`, or in a session with an in-memory catalog.
"""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketworks.sinks.folders import Folder
from basketworks.sources.schemas import validate_schema

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)
_PARTITIONS_PER_STATEMENT = 500


class TableNameConflictError(ValueError):
    """Raised when the table name is already registered with a different location, partitioning or bucketing."""


@dataclass(frozen=True)
class CatalogEntry:
    """An external Parquet table, optionally partitioned by `partition` and bucketed by `bucket_key` into `n_buckets`."""

    spark: SparkSession
    name: str
    folder: Folder
    schema: StructType
    partition: str | None = None
    bucket_key: str | None = None
    n_buckets: int | None = None

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                f"{self.name!r} is not of the form [catalog.][database.]table"
            )

    @property
    def _quoted(self) -> str:
        return ".".join(f"`{part}`" for part in self.name.split("."))

    def create(self) -> None:
        """Register the table if it does not exist. Leave an existing entry unchanged, and raise if it does not match."""
        if not self.spark.catalog.tableExists(self._quoted):
            columns_ddl = ", ".join(
                f"`{field.name}` {field.dataType.simpleString()}"
                for field in self.schema
            )
            layout_ddl = f"PARTITIONED BY ({self.partition})" if self.partition else ""
            if self.bucket_key:
                layout_ddl += (
                    f" CLUSTERED BY ({self.bucket_key}) SORTED BY ({self.bucket_key})"
                )
                layout_ddl += f" INTO {self.n_buckets} BUCKETS"
            statement = f"CREATE TABLE IF NOT EXISTS {self._quoted} ({columns_ddl}) USING parquet {layout_ddl} LOCATION :path"
            self.spark.sql(statement, args={"path": self.folder.qualified_path})
        self._verify()

    def _verify(self) -> None:
        [(metadata_json,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self._quoted} AS JSON"
        ).collect()
        metadata = json.loads(metadata_json)
        location = (
            "location" in metadata
            and Folder(self.spark, metadata["location"]).qualified_path
        )
        actual_layout = (
            location,
            metadata.get("partition_columns", [None]),
            metadata.get("num_buckets"),
        )
        if actual_layout != (
            self.folder.qualified_path,
            [self.partition],
            self.n_buckets,
        ):
            raise TableNameConflictError(
                f"{self.name} already stands for another table or layout, at {location or 'no location'}"
            )
        validate_schema(self.read().schema, self.schema, self.name)

    def refresh(self) -> None:
        """Register missing partitions and refresh the table so this session sees new files in existing partitions."""
        if self.partition:
            registered_partitions = {
                spec
                for (spec,) in self.spark.sql(
                    f"SHOW PARTITIONS {self._quoted}"
                ).collect()
            }
            partition_values = self.folder.partition_values(self.partition)
            missing_values = [
                value
                for value in partition_values
                if f"{self.partition}={value}" not in registered_partitions
            ]
            for start in range(0, len(missing_values), _PARTITIONS_PER_STATEMENT):
                batch = missing_values[start : start + _PARTITIONS_PER_STATEMENT]
                clauses = f" PARTITION ({self.partition} = ?)" * len(batch)
                self.spark.sql(
                    f"ALTER TABLE {self._quoted} ADD IF NOT EXISTS{clauses}", args=batch
                )
        self.spark.catalog.refreshTable(self._quoted)

    def read(self) -> DataFrame:
        """Read the table through the catalog, as a SQL query would."""
        return self.spark.table(self._quoted)
