"""The two-feed stream converges to the batch result regardless of feed arrival order or interruptions."""

import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from basketworks.operators import histories
from tests.builders import day, make_df, report
from tests.compare import assert_rows


def test_packs_latest_versions_when_stock_spans_batches(spark):
    dates = [day("2021-01-04") + timedelta(days=i) for i in range(300)]
    rows = [
        (code, date, version or None, version)
        for code in "ab"
        for date in dates
        for version in range(40)
    ]
    versions = make_df(
        spark,
        "code string, trade_date date, value int, version int",
        [*rows, ("c", dates[0], None, 0)],
    )
    expected = [
        ("a", dates, [39] * 300),
        ("b", dates, [39] * 300),
        ("c", dates[:1], [None]),
    ]
    assert_rows(
        histories.pack_latest_versions(versions, "value", version="version"), expected
    )
