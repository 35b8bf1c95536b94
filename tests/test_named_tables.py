"""Tests for registering tables in the catalog so they can be queried by name in SQL."""

import uuid

import pytest
from basketworks.sinks.catalog import CatalogEntry, TableNameConflictError
from basketworks.sinks.tables import AppendTable, TableSpec
from basketworks.sources.schemas import STORED_RETURNS
from tests.builders import day, make_df
from tests.compare import assert_rows
from tests.faults import InjectedFailure, stop_at

SPEC = TableSpec(
    "returns", STORED_RETURNS, key=("last_update", "theme"), day="last_update"
)
OLD = (day("2021-11-23"), "a", 1.0)
NEW = (day("2021-11-24"), "a", None)
LATER = (day("2021-11-24"), "b " * 99, 2.0)


@pytest.fixture
def name():
    return f"returns_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the table on each call to simulate a separate job."""
    return lambda: AppendTable(spark, f"{tmp_path}/it's 100% 한", SPEC)


@pytest.fixture
def append(spark, table):
    return lambda *rows: table().append_missing(
        make_df(spark, STORED_RETURNS, list(rows))
    )


def query_table(spark, name, condition="true"):
    return spark.sql(f"SELECT last_update, theme, rtn FROM {name} WHERE {condition}")


def test_appends_are_visible_in_catalog_and_registration_is_idempotent(
    spark, table, append, name, tmp_path
):
    table().name_as(name)
    assert_rows(query_table(spark, name), [])
    for rows in ([OLD], [OLD, NEW], [OLD, NEW, LATER]):
        append(*rows)
        assert_rows(query_table(spark, name), rows)

    def get_table_state() -> tuple:
        return spark.sql(f"DESCRIBE EXTENDED {name}").collect(), sorted(
            tmp_path.rglob("*")
        )

    state_before = get_table_state()
    table().name_as(name)
    assert get_table_state() == state_before

    # Corrupt the other date's files to verify partition pruning: the query would fail if it read them.
    for file in tmp_path.rglob("last_update=2021-11-23/*.parquet"):
        file.write_bytes(b"not parquet")
    assert_rows(
        query_table(spark, name, "last_update = DATE '2021-11-24'"), [NEW, LATER]
    )
    assert_rows(
        spark.sql(f"SHOW PARTITIONS {name}"),
        [("last_update=2021-11-23",), ("last_update=2021-11-24",)],
    )


def test_next_append_recovers_from_failed_refresh_and_dropped_catalog_entry(
    spark, table, append, name
):
    table().name_as(name)
    with stop_at(CatalogEntry, "refresh"), pytest.raises(InjectedFailure):
        append(OLD)
    append(OLD)
    assert_rows(query_table(spark, name), [OLD])
    spark.sql(f"DROP TABLE {name}")
    append(NEW)
    assert_rows(query_table(spark.newSession(), name), [OLD, NEW])


def test_registration_preserves_existing_monthly_partitioning(
    spark, table, append, name
):
    append(OLD)
    table().name_as(f"default.{name}")
    append(NEW)
    assert_rows(query_table(spark, name, "month = DATE '2021-11-01'"), [OLD, NEW])


def test_rejects_conflicting_or_malformed_table_name(spark, table, name, tmp_path):
    AppendTable(spark, str(tmp_path / "other"), SPEC).name_as(name)
    with pytest.raises(TableNameConflictError):
        table().name_as(name)
    with pytest.raises(ValueError, match="not of the form"):
        table().name_as("x; DROP TABLE y")
    assert not table().spec.daily
