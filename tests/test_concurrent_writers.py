"""Test that writers coordinating only through storage write each key exactly once, despite conflicts or crashes."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from basketworks.jobs import results_sql, shared_store
from basketworks.sinks import tables
from basketworks.sinks.claims import WriteAttempt
from basketworks.sinks.folders import Folder
from basketworks.sinks.tables import AppendTable, TableSpec, WriteConflictError
from basketworks.sources.schemas import STORED_RETURNS
from tests.builders import day, make_df
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.faults import InjectedFailure, stop_at
from tests.plain_workbooks import sheet_cells

SPEC = TableSpec(
    "returns", STORED_RETURNS, key=("last_update", "theme"), day="last_update"
)
OCTOBER = day("2021-10-29")
NOVEMBER = day("2021-11-24")


@pytest.fixture
def prepare(spark, tmp_path):
    def stage_write(writer: str, *keys: tuple):
        df = make_df(spark, STORED_RETURNS, [(*key, 0.0) for key in keys])
        return AppendTable(spark, str(tmp_path), SPEC, writer).prepare(df)

    return stage_write


@pytest.fixture
def stored(spark, tmp_path):
    return (
        lambda: AppendTable(spark, str(tmp_path), SPEC).read_with_writer().drop("rtn")
    )


def test_writer_retries_only_on_partition_conflict(prepare, stored, tmp_path):
    first_write = prepare("first", (NOVEMBER, "a"))
    overlapping_write = prepare("second", (NOVEMBER, "a"), (NOVEMBER, "b"))
    disjoint_write = prepare("apart", (OCTOBER, "a"))
    assert stored().isEmpty()
    assert [
        pending.commit() for pending in (first_write, overlapping_write, disjoint_write)
    ] == [0, 1, 0]
    assert_rows(
        stored(),
        [(NOVEMBER, "a", "first"), (NOVEMBER, "b", "second"), (OCTOBER, "a", "apart")],
    )
    assert list(tmp_path.glob("returns/_staged/*")) == []


@pytest.mark.parametrize("rival_is_staged", [True, False])
def test_next_writer_completes_commit_interrupted_after_claim(
    prepare, stored, rival_is_staged
):
    keys = (NOVEMBER, "a"), (NOVEMBER, "b")
    interrupted_write = prepare("stopped", (OCTOBER, "a"), keys[0])
    concurrent_write = rival_is_staged and prepare("rival", *keys)
    with stop_at(WriteAttempt, "_carry_out"), pytest.raises(InjectedFailure):
        interrupted_write.commit()
    (concurrent_write or prepare("rival", *keys)).commit()
    assert_rows(
        stored(),
        [(OCTOBER, "a", "stopped"), (*keys[0], "stopped"), (*keys[1], "rival")],
    )


def test_writer_aborts_at_conflict_limit_without_blocking_others(
    prepare, stored, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CONFLICTS", 1)
    prepare("abandoned", (NOVEMBER, "c"))
    conflicting_write = prepare("unlucky", (NOVEMBER, "b"))
    prepare("lucky", (NOVEMBER, "c")).commit()
    with pytest.raises(WriteConflictError):
        conflicting_write.commit()
    assert_rows(stored(), [(NOVEMBER, "c", "lucky")])


def test_exactly_one_concurrent_commit_succeeds_per_partition(spark, tmp_path):
    n_writers, n_rounds = 6, 8
    commit_barrier = Barrier(n_writers, timeout=120)

    def try_commit(writer_id: int) -> bool:
        attempt = WriteAttempt(Folder(spark, str(tmp_path)), f"writer{writer_id}")
        Folder(spark, attempt.path).write_lines(
            f"part={writer_id % 2}/data", [attempt.name]
        )
        commit_barrier.wait()
        return attempt.commit()

    with ThreadPoolExecutor(n_writers) as pool:
        for _ in range(n_rounds):
            committed = list(pool.map(try_commit, range(n_writers)))
            assert (sum(committed[::2]), sum(committed[1::2])) == (1, 1)
    files = list(tmp_path.glob("part=*/writer*"))
    assert len(files) == 2 * n_rounds
    assert all(file.name == f"{file.read_text()}-data" for file in files)


def test_concurrent_loads_match_reference_sql_after_failure_between_writes(
    spark, sample_dir, tmp_path
):
    with stop_at(shared_store.StagedLoad, "finish", after=1), pytest.raises(
        InjectedFailure
    ):
        shared_store.concurrent_load_job(spark, sample_dir, str(tmp_path))
    stored_df = shared_store.concurrent_load_job(spark, sample_dir, str(tmp_path))
    assert_same_table(
        stored_df,
        run_sql(
            results_sql.CONTESTED_RETURNS,
            sample_dir,
            sheet_cells=sheet_cells(sample_dir),
        ),
    )

    rejected_df = AppendTable(spark, str(tmp_path), shared_store.REJECTED_KEYS).read()
    n_conflicting_keys = stored_df.filter("contested").count()
    assert_rows(
        rejected_df.groupBy("writer", "stored_by").count(),
        [("backfill", "evening", n_conflicting_keys)],
    )
