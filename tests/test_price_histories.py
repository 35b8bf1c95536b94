"""Stored price histories give studies the same prices as the raw feed, without a shuffle."""

import shutil
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from basketworks.jobs import closes, results_sql, studies
from basketworks.operators import prices
from basketworks.plans import baskets, baskets_sql, rotation, rotation_sql
from basketworks.plans.inputs import Scope
from basketworks.sinks import price_histories
from basketworks.sinks.folders import VersionedFolder
from basketworks.sinks.price_histories import PriceHistoryTable
from basketworks.sources.schemas import PRICES
from basketworks.sources.tables import MarketData
from tests.builders import make_edge_case_tables, day, make_df, price, write_market_data
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.faults import InjectedFailure, stop_at


@pytest.fixture(scope="module")
def history_dir(spark, awkward_dir, tmp_path_factory):
    """Load the edge-case feed in three out-of-order batches, replaying one of them."""
    table = PriceHistoryTable(
        spark, str(tmp_path_factory.mktemp("histories")), n_buckets=3
    )
    for batch_id in (2, 0, 1, 0):
        table.extend(
            MarketData(spark, awkward_dir).prices.filter(
                pmod(F.hash("*"), lit(3)) == batch_id
            )
        )
    return table.folder.path


@pytest.fixture(scope="module")
def feedless_dir(tmp_path_factory):
    return write_market_data(
        tmp_path_factory.mktemp("feedless"), **make_edge_case_tables() | {"prices": []}
    )


def iter_price_scan_branches(df: DataFrame) -> Iterator[list[str]]:
    """Yield the operator names between each price scan and its first join in the physical plan."""

    def walk(node, ancestors: list[str]) -> Iterator[list[str]]:
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan") and (
            "price_histories" in name or "close" in node.schema().simpleString()
        ):
            yield ancestors
        for i in range(children.size()):
            yield from walk(
                children.apply(i), [] if name.endswith("Join") else [name, *ancestors]
            )

    plan = df._jdf.queryExecution().executedPlan()
    return walk(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, []
    )


def test_closes_match_cleaned_feed_without_catalog_entry(
    spark, awkward_dir, history_dir
):
    spark.sql(f"DROP TABLE {PriceHistoryTable(spark, history_dir).entry.name}")
    table = PriceHistoryTable.existing(spark, history_dir)
    feed = MarketData(spark, awkward_dir).prices
    for date_range in ((None, None), (day("2021-03-10"), day("2021-06-15"))):
        assert_same_table(
            table.closes(*date_range),
            prices.clean_closes(prices.filter_prices(feed, *date_range)),
        )


@pytest.mark.parametrize(
    "study",
    [
        baskets.equal_weighted_series,
        baskets.aligned_close_panel,
        baskets.stock_daily_returns,
    ],
)
def test_study_has_no_exchange_on_price_side(spark, awkward_dir, history_dir, study):
    branches = list(
        iter_price_scan_branches(
            study(
                spark,
                awkward_dir,
                Scope(start=day("2021-01-01"), history_dir=history_dir),
            )
        )
    )
    assert branches and not any(
        "Exchange" in name for branch in branches for name in branch
    )


def test_raw_feed_requires_exchanges(spark, awkward_dir):
    assert all(
        "Exchange" in branch
        for branch in iter_price_scan_branches(
            baskets.equal_weighted_series(spark, awkward_dir)
        )
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (studies.theme_series_job, results_sql.THEME_SERIES),
        (studies.monthly_top_picks_job, results_sql.MONTHLY_TOP_PICKS),
    ],
    ids=["series", "picks"],
)
def test_jobs_match_sql_without_raw_feed(
    spark, awkward_dir, feedless_dir, history_dir, job, sql
):
    assert_same_table(
        job(spark, feedless_dir, history_dir=history_dir), run_sql(sql, awkward_dir)
    )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (baskets.aligned_close_panel, baskets_sql.ALIGNED_CLOSE_PANEL),
        (rotation.strategy_vs_benchmark, rotation_sql.STRATEGY_VS_BENCHMARK),
    ],
    ids=["panel", "rotation"],
)
def test_reports_match_sql_with_hot_keys(
    spark, awkward_dir, feedless_dir, history_dir, tiny_slices, report, sql
):
    assert_same_table(
        report(spark, feedless_dir, scope=Scope(history_dir=history_dir)),
        run_sql(sql, awkward_dir),
    )


def test_uncommitted_batch_is_ignored_and_compaction_preserves_closes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(price_histories, "MAX_LIVE_VERSIONS", 2)
    table = PriceHistoryTable(spark, str(tmp_path), n_buckets=2)
    today = day("2021-11-24")
    table.extend(
        make_df(
            spark, PRICES, [price("a", today, 5.0, hours=9), price("b", today, 1.0)]
        )
    )
    with stop_at(VersionedFolder, "mark_version"), pytest.raises(InjectedFailure):
        table.extend(make_df(spark, PRICES, [price("c", today, 1.0)]))
    table.extend(make_df(spark, PRICES, []))
    table.extend(
        make_df(
            spark, PRICES, [price("a", today, 9.0, hours=8), price("b", today, 2.0)]
        )
    )
    assert len(table.folder.live_versions()) == 1
    assert_rows(table.closes().select("code", "close"), [("a", 5.0), ("b", 2.0)])


def test_orphaned_task_files_are_ignored(spark, tmp_path):
    table = PriceHistoryTable(spark, f"{tmp_path}/table", n_buckets=1)
    today = day("2021-11-24")
    PriceHistoryTable(spark, f"{tmp_path}/killed", n_buckets=1).extend(
        make_df(spark, PRICES, [price("a", today, 9.0)])
    )
    with stop_at(SparkSession, "sql"), pytest.raises(InjectedFailure):
        table.extend(make_df(spark, PRICES, [price("a", today, 9.0)]))
    orphan_dir = (
        tmp_path / "table/_temporary/0/task_202101010000_0001_m_000000/version=1"
    )
    shutil.copytree(
        tmp_path / "killed/version=1",
        orphan_dir,
        ignore=shutil.ignore_patterns("_*", ".*"),
    )
    table.extend(make_df(spark, PRICES, [price("a", today, 5.0)]))
    assert_rows(table.closes().select("code", "close"), [("a", 5.0)])


def test_rebucketing_preserves_results_and_adds_no_exchange(
    spark, awkward_dir, feedless_dir, history_dir, tmp_path
):
    closes.rebucket_price_histories(spark, history_dir, str(tmp_path), n_buckets=7)
    assert 3 < len(list(tmp_path.glob("version=1/*.parquet"))) <= 7
    series = baskets.equal_weighted_series(
        spark, feedless_dir, Scope(history_dir=str(tmp_path))
    )
    branches = list(iter_price_scan_branches(series))
    assert branches and not any(
        "Exchange" in name for branch in branches for name in branch
    )
    assert_same_table(series, run_sql(baskets_sql.EQUAL_WEIGHTED_SERIES, awkward_dir))


def test_repeated_copy_adds_new_rows_and_preserves_corrections(spark, tmp_path):
    old = PriceHistoryTable(spark, f"{tmp_path}/old", n_buckets=1)
    today = day("2021-11-24")
    old.extend(make_df(spark, PRICES, [price("a", today, 5.0, hours=7)]))
    new = old.copy_to(f"{tmp_path}/new", n_buckets=2)
    old.extend(make_df(spark, PRICES, [price("b", today, 1.0)]))
    new.extend(make_df(spark, PRICES, [price("a", today, 4.0, hours=9)]))
    assert_rows(
        old.copy_to(f"{tmp_path}/new", n_buckets=2).closes().select("code", "close"),
        [("a", 4.0), ("b", 1.0)],
    )
    assert_rows(old.closes().select("code", "close"), [("a", 5.0), ("b", 1.0)])


def test_rejects_missing_path_and_mismatched_bucket_count(spark, history_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        PriceHistoryTable.existing(spark, str(tmp_path / "typo"))
    with pytest.raises(ValueError, match="has 3 buckets"):
        PriceHistoryTable(spark, history_dir, n_buckets=4)
