import pyarrow.parquet as pq
import pytest

from basketworks.sinks.folders import publish, read_published
from basketworks.sinks.tables import (
    AppendTable,
    GroupUpsertTable,
    KeyConstraintError,
    TableSpec,
    UpsertTable,
)
from basketworks.sources.schemas import STORED_RETURNS, SchemaMismatchError
from tests.builders import make_arrow_table, day, make_df
from tests.compare import assert_rows

SPEC = TableSpec(
    "returns", STORED_RETURNS, key=("last_update", "theme"), day="last_update"
)
OCTOBER = day("2021-10-29")
NOVEMBER = day("2021-11-24")


@pytest.fixture
def returns(spark):
    return lambda *rows: make_df(spark, STORED_RETURNS, list(rows))


def write_orphan_file(path, *rows):
    """Write an uncommitted data file to simulate an interrupted write."""
    path.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(list(rows), STORED_RETURNS), path / "part-00000.parquet"
    )


def test_read_published_returns_latest_committed_version(spark, tmp_path, returns):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(returns((OCTOBER, "a", 1.0)), str(tmp_path))
    write_orphan_file(tmp_path / "version=2", (NOVEMBER, "half written", 0.0))
    assert_rows(read_published(spark, str(tmp_path)), [(OCTOBER, "a", 1.0)])
    publish(returns((NOVEMBER, "b", 2.0)), str(tmp_path))
    assert_rows(read_published(spark, str(tmp_path)), [(NOVEMBER, "b", 2.0)])


def test_append_inserts_only_missing_keys(spark, tmp_path, returns):
    table = AppendTable(spark, str(tmp_path), SPEC)
    assert table.high_water_mark() is None
    table.append_missing(returns())
    table.append_missing(returns((NOVEMBER, "a", None)))
    table.append_missing(
        returns((NOVEMBER, "a", 1.0), (NOVEMBER, "a ", 2.0), (OCTOBER, "a", 3.0))
    )

    assert_rows(
        table.read(),
        [(NOVEMBER, "a", None), (NOVEMBER, "a ", 2.0), (OCTOBER, "a", 3.0)],
    )
    assert_rows(table.read(OCTOBER, OCTOBER), [(OCTOBER, "a", 3.0)])
    assert table.high_water_mark() == NOVEMBER


def test_append_does_not_commit_orphaned_task_files(spark, tmp_path, returns):
    write_orphan_file(
        tmp_path
        / "returns/_temporary/0/task_202101010000_0001_m_000000/month=2021-11-01",
        (NOVEMBER, "a", 1.0),
    )
    table = AppendTable(spark, str(tmp_path), SPEC)
    table.append_missing(returns((NOVEMBER, "a", 1.0)))
    assert_rows(table.read(), [(NOVEMBER, "a", 1.0)])


def test_append_rejects_duplicate_keys_and_schema_mismatch(spark, tmp_path, returns):
    table = AppendTable(spark, str(tmp_path), SPEC)
    with pytest.raises(KeyConstraintError):
        table.append_missing(returns((NOVEMBER, "a", 1.0), (NOVEMBER, "a", 2.0)))
    with pytest.raises(SchemaMismatchError):
        table.append_missing(
            returns((NOVEMBER, "a", 1.0)).selectExpr(
                "last_update", "theme", "float(rtn) AS rtn"
            )
        )
    assert table.read().isEmpty()


def test_upsert_replaces_by_key_and_survives_failed_write_and_compaction(
    spark, tmp_path, returns, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), SPEC)
    assert table.read().isEmpty()
    table.upsert(returns((OCTOBER, "a", 1.0), (NOVEMBER, "a", 2.0)))
    snapshot = table.read()
    write_orphan_file(
        tmp_path / "returns/version=2/month=2021-10-01", (OCTOBER, "a", -1.0)
    )
    table.upsert(returns())
    table.upsert(returns((NOVEMBER, "a", None), (NOVEMBER, "b", 3.0)))
    expected_rows = [(OCTOBER, "a", 1.0), (NOVEMBER, "a", None), (NOVEMBER, "b", 3.0)]

    assert_rows(table.read(), expected_rows)
    assert_rows(snapshot, [(OCTOBER, "a", 1.0), (NOVEMBER, "a", 2.0)])
    monkeypatch.setattr("basketworks.sinks.tables.MAX_LIVE_VERSIONS", 3)
    table.upsert(returns())
    assert_rows(table.read(), expected_rows)
    live_partitions = {"version=1/month=2021-10-01", "version=6/month=2021-11-01"}
    assert {
        "/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()
    } == live_partitions

    table.upsert(returns((OCTOBER, "a", 4.0)))
    table.compact()
    assert_rows(table.read(), [(OCTOBER, "a", 4.0), *expected_rows[1:]])
    live_partitions = {"version=8/month=2021-10-01", "version=6/month=2021-11-01"}
    assert {
        "/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()
    } == live_partitions


def test_group_upsert_replaces_whole_groups_and_preserves_duplicates(
    spark, tmp_path, returns
):
    table = GroupUpsertTable(spark, str(tmp_path), SPEC)
    table.upsert(returns(*[(NOVEMBER, "a", 1.0)] * 3, *[(NOVEMBER, "b", 2.0)] * 2))
    table.upsert(returns(*[(NOVEMBER, "a", 5.0)] * 2))
    assert_rows(table.read(), [(NOVEMBER, "a", 5.0), (NOVEMBER, "b", 2.0)] * 2)
