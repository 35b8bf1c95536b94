"""Helpers that materialize intermediate results to a shared directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketworks.sinks.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="basketworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs that have no output directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to Parquet and read them back. Prefer this to `materialize` for large results and iterative state.

    Parquet is compressed and supports column pruning. It also resets the size statistics to the actual size, whereas
    a checkpoint inherits its plan's estimate, which every join in a loop multiplies until query planning stalls.
    """
    return _materialize_at(
        rows, new_scratch_path(rows.sparkSession, "table"), partition_by
    )


def _materialize_at(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rebalanced = rows.hint("rebalance", *partition_by) if partition_by else rows
    rebalanced.write.parquet(
        path, partitionBy=list(partition_by) or None, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Like `materialize_table`, for loops where each iteration needs only the previous one. Stores at most two copies."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_scratch_path(spark, "loop"))
        self._n_saved = 0

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and, once the write completes, delete the table returned by the previous call."""
        saved = _materialize_at(rows, f"{self._folder.path}/{self._n_saved}")
        if self._n_saved:
            self._folder.discard(str(self._n_saved - 1))
        self._n_saved += 1
        return saved


def materialize_bucketed(
    rows: DataFrame, join_key: str | list[str], n_buckets: int
) -> DataFrame:
    """Materialize `rows` as a bucketed Parquet table, so a later join on `join_key` shuffles only the other side.

    Bucketed writes require a catalog table. It is dropped immediately, but its files remain in the shared directory.
    """
    spark = rows.sparkSession
    table_name = f"basketworks_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(n_buckets, join_key)
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=new_scratch_path(spark, "buckets"),
        compression="zstd",
    )
    saved = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return saved


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is assumed to have tuned for the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
