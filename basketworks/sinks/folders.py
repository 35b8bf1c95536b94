"""Directory operations and versioned table publishing on any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

VERSION_COLUMN = "version"
COMPLETE_MARKER = "_COMPLETE"
COMPACTED_MARKER = "_COMPACTED"


class Folder:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified_path(self) -> str:
        """The normalized, fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    @property
    def uri(self) -> str:
        """`qualified_path` with special characters percent-encoded."""
        java_uri = self._files.makeQualified(self._to_path(self.path)).toUri()
        return f"{java_uri.getScheme()}://{java_uri.getRawAuthority() or ''}{quote(java_uri.getPath())}"

    def create(self) -> None:
        self._files.mkdirs(self._to_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.path, name))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._bring_about(name, self._files.createNewFile)

    def move(self, source: str, target: str) -> None:
        """Atomically rename a file or directory. Succeeds if another process has already done the same rename."""

        def rename(destination) -> None:
            self._files.mkdirs(destination.getParent())
            self._files.rename(self._to_path(self.path, source), destination)

        self._bring_about(target, rename)

    def _bring_about(self, name: str, action: Callable) -> None:
        """Run `action` and check success by whether the path exists, since file systems report races inconsistently."""
        cause = None
        try:
            action(self._to_path(self.path, name))
        except Py4JJavaError as error:
            cause = error
        if not self.has(name):
            raise OSError(f"cannot create {self.path}/{name}") from cause

    def discard(self, name: str) -> None:
        """Recursively delete a temporary directory created by this run."""
        self._files.delete(self._to_path(self.path, name), True)

    def n_entries(self, name: str) -> int:
        """Count the files and directories in a subdirectory, or return 0 if it does not exist."""
        return (
            len(self._files.listStatus(self._to_path(self.path, name)))
            if self.has(name)
            else 0
        )

    def data_files(self, name: str) -> list[str]:
        """Recursively list the files Spark would read in a subdirectory, as paths relative to it."""
        relative_paths = []
        for entry in self._files.listStatus(self._to_path(self.path, name)):
            if (child := entry.getPath().getName()).startswith(("_", ".")):
                continue
            relative_paths += (
                [child]
                if entry.isFile()
                else [f"{child}/{file}" for file in self.data_files(f"{name}/{child}")]
            )
        return relative_paths

    def write_lines(self, name: str, lines: Sequence[str]) -> None:
        with closing(
            self._files.create(self._to_path(self.path, name), False)
        ) as stream:
            stream.write("\n".join(lines).encode())

    def read_lines(self, name: str) -> list[str]:
        with closing(self._files.open(self._to_path(self.path, name))) as stream:
            return stream.readAllBytes().decode().splitlines()

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the `column=value` partition directories, or an empty list if the root is missing."""
        root = self._to_path(self.path)
        prefix = f"{column}="
        entries = self._files.listStatus(root) if self._files.exists(root) else []
        names = [entry.getPath().getName() for entry in entries]
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


class VersionedFolder(Folder):
    """A directory of `version=N` subdirectories. Each version is committed by a marker written after its last file."""

    def _numbers(self) -> list[int]:
        return sorted(map(int, self.partition_values(VERSION_COLUMN)))

    def versions(self) -> Iterator[int]:
        """Iterate over the committed versions, newest first."""
        return (
            version for version in reversed(self._numbers()) if self.is_marked(version)
        )

    def live_versions(self) -> list[int]:
        """Return the committed versions from the latest compaction onward (inclusive), newest first."""
        versions = []
        for version in self.versions():
            versions.append(version)
            if self.is_marked(version, COMPACTED_MARKER):
                break
        return versions

    def next_version(self) -> int:
        """Return the next version number not used by any write, committed or not."""
        return max(self._numbers(), default=0) + 1

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def mark_version(self, version: int, marker: str = COMPLETE_MARKER) -> None:
        self.mark(f"{VERSION_COLUMN}={version}/{marker}")

    def is_marked(self, version: int, marker: str = COMPLETE_MARKER) -> bool:
        return self.has(f"{VERSION_COLUMN}={version}/{marker}")


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    check: Callable[[Folder], None] | None = None,
) -> DataFrame:
    """Write `rows` as the new current version of the table at `path` and return the data read back from storage.

    Readers see the previous version until the write completes and `check`, called with the new version's folder, passes.
    """
    spark = rows.sparkSession
    folder = VersionedFolder(spark, path)
    version = folder.next_version()
    rows.write.partitionBy(*partition_by).parquet(folder.version_path(version))
    if check:
        check(Folder(spark, folder.version_path(version)))
    folder.mark_version(version)
    published = spark.read.schema(rows.schema).parquet(folder.version_path(version))
    return published.select(*rows.columns) if partition_by else published


def get_published_path(spark: SparkSession, path: str) -> str | None:
    """Return the Parquet directory of the table's current version, or None if nothing has been published."""
    folder = VersionedFolder(spark, path)
    return next(map(folder.version_path, folder.versions()), None)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by `publish`."""
    published_path = get_published_path(spark, path)
    if published_path is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(published_path)
