"""Tests for the data source that reads downloaded files from a landing directory."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from basketworks.sources import landed_files
from basketworks.sources.landed_files import FolderReader, FolderStreamReader
from basketworks.sources.tables import MarketData
from basketworks.streaming.documents import WorkbookFolderStream
from tests.builders import make_member_workbook
from tests.compare import assert_rows
from tests.faults import stop_midway


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing 한%20").mkdir()
    return tmp_path / "landing 한%20"


@pytest.fixture
def new_reader(landing, tmp_path):
    return lambda: FolderStreamReader(
        {"folder": landing.as_uri(), "listings": (tmp_path / "listings").as_uri()}
    )


def read_contents(reader, partitions) -> dict[str, bytes]:
    rows = [
        row
        for partition in partitions
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    assert len(rows) == len({row["name"] for row in rows})
    return {row["name"]: row["content"] for row in rows}


def test_offsets_advance_only_on_metadata_changes_and_persist_across_restarts(
    landing, new_reader
):
    reader = new_reader()
    assert reader.latestOffset() == reader.initialOffset()
    for name, content in {
        "a": b"one",
        "b": b"two",
        "empty": b"",
        ".partial": b"x",
        "_note": b"x",
    }.items():
        (landing / name).write_bytes(content)
    (landing / "subfolder").mkdir()
    first_offset = reader.latestOffset()
    partitions = reader.partitions(reader.initialOffset(), first_offset)
    assert read_contents(reader, partitions) == {"a": b"one", "b": b"two", "empty": b""}
    assert reader.latestOffset() == new_reader().latestOffset() == first_offset

    for name in ("a", "moved in"):
        (landing / name).write_bytes(b"new")
        os.utime(landing / name, (1, 1))
    restarted_reader = new_reader()
    next_offset = restarted_reader.latestOffset()
    for source in (restarted_reader, new_reader()):
        assert read_contents(source, source.partitions(first_offset, next_offset)) == {
            "a": b"new",
            "moved in": b"new",
        }


def test_skips_deleted_files_and_cleans_up_only_current_run_listings(
    landing, new_reader, tmp_path
):
    (landing / "a").write_bytes(b"1")
    start_offset = new_reader().latestOffset()
    reader = new_reader()
    (landing / "b").write_bytes(b"2")
    partitions = reader.partitions(start_offset, middle_offset := reader.latestOffset())
    (landing / "b").unlink()
    assert read_contents(reader, partitions) == {}
    assert (
        read_contents(
            reader,
            reader.partitions(middle_offset, end_offset := reader.latestOffset()),
        )
        == {}
    )
    reader.commit(end_offset)
    assert sorted(os.listdir(tmp_path / "listings")) == ["1", "3"]


def test_files_are_packed_into_partitions_by_size(landing, monkeypatch):
    monkeypatch.setattr(landed_files, "TASK_BYTES", 4 * landed_files.OPENING_BYTES)
    files = {f"{i:02}": b"x" * landed_files.OPENING_BYTES * (i < 8) for i in range(24)}
    for name, content in files.items():
        (landing / name).write_bytes(content)
    reader = FolderReader({"folder": landing.as_uri()})
    assert [len(partition.value) for partition in reader.partitions()] == [2] * 4 + [
        4
    ] * 4
    assert read_contents(reader, reader.partitions()) == files


def test_empty_directory_returns_no_rows(spark, landing):
    assert landed_files.read_files(spark, str(landing)).collect() == []


def test_stream_recovers_from_failure_and_opens_no_files_when_idle(
    spark, landing, tmp_path
):
    def run_stream() -> WorkbookFolderStream:
        stream = WorkbookFolderStream(
            MarketData(spark, "unused"), str(tmp_path / "output")
        )
        stream.start(stream.deliveries(str(landing))).awaitTermination()
        return stream

    (landing / "a.xlsx").write_bytes(make_member_workbook("1"))
    with stop_midway("workbook_log"), pytest.raises(StreamingQueryException):
        run_stream()
    (landing / "b.xlsx").write_bytes(b"")
    run_stream()

    # Corrupt the file but preserve its size and mtime, so the change can only be detected by opening it.
    stat = (landing / "a.xlsx").stat()
    offset_files = sorted(tmp_path.glob("output/_checkpoints/*/offsets/*"))
    (landing / "a.xlsx").write_bytes(b"x" * stat.st_size)
    os.utime(landing / "a.xlsx", ns=(stat.st_atime_ns, stat.st_mtime_ns))
    assert_rows(
        run_stream().result().select("theme", "outcome"),
        [("a", "ok"), ("b", "unreadable")],
    )
    assert sorted(tmp_path.glob("output/_checkpoints/*/offsets/*")) == offset_files
