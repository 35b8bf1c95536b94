"""Fault injection helpers for testing that an interrupted job or stream can be rerun."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame

from basketworks.sinks.tables import AppendTable, UpsertTable


class InjectedFailure(Exception):
    pass


@contextmanager
def stop_midway(table_name: str) -> Iterator[None]:
    """Make writes to `table_name` fail: an append after writing one row, an upsert before it takes effect."""
    original_append = AppendTable.append_missing
    original_upsert = UpsertTable.upsert

    def failing_append(table: AppendTable, df: DataFrame, *args) -> None:
        if table.spec.name != table_name:
            return original_append(table, df, *args)
        original_append(table, df.orderBy(*table.spec.key, ascending=False).limit(1))
        raise InjectedFailure

    def failing_upsert(table: UpsertTable, df: DataFrame) -> None:
        if table.spec.name != table_name:
            return original_upsert(table, df)
        raise InjectedFailure

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append_missing", failing_append)
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        yield


@contextmanager
def stop_at(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch a method to run normally for the first `after` calls, then raise `InjectedFailure`."""
    original = getattr(owner, method)
    call_counter = count()

    def failing_method(*args, **kwargs):
        if next(call_counter) >= after:
            raise InjectedFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, failing_method)
        yield
