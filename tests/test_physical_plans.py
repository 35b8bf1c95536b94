"""Tests for the physical plan properties that the design relies on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from basketworks.jobs import studies
from basketworks.operators import picks, prices
from basketworks.operators.documents import current_pages, current_workbooks
from basketworks.plans import baskets, documents, rotation, weights
from basketworks.plans.inputs import Inputs
from tests.builders import day


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_price_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    prices_df = prices.filter_prices(
        Inputs(spark, sample_dir).prices,
        day("2021-01-04"),
        day("2021-02-01"),
        ["000000"],
    )
    plan = plan_of(prices.clean_closes(prices_df), "formatted")
    assert (
        "GreaterThanOrEqual(trade_date,2021-01-04), LessThanOrEqual(trade_date,2021-02-01)"
        in plan
    )
    assert "EqualTo(code,000000)" in plan
    assert (
        "ReadSchema: struct<code:string,trade_date:date,close:double,fetched_at:timestamp>"
        in plan
    )


def test_document_locators_do_not_read_content_columns(spark, sample_dir, plan_of):
    read_schemas = re.findall(
        "ReadSchema: .*",
        plan_of(documents.document_locators(spark, sample_dir), "formatted"),
    )
    assert len(read_schemas) == 3
    assert not re.search("html|content", "".join(read_schemas))


def test_pages_are_parsed_once(spark, sample_dir, plan_of):
    assert plan_of(documents.theme_members(spark, sample_dir)).count("EvalPython") == 1


def test_pages_and_workbooks_are_shuffled_once(spark, sample_dir, plan_of):
    inputs = Inputs(spark, sample_dir)
    shuffle_key_pattern = re.compile(r"Exchange hashpartitioning\((\w+)")
    assert shuffle_key_pattern.findall(
        plan_of(current_pages(inputs.themes, inputs.theme_pages))
    ) == ["theme"]
    assert shuffle_key_pattern.findall(
        plan_of(current_workbooks(inputs.themes, inputs.workbooks))
    ) == ["path", "path"]


def test_top_picks_are_limited_before_the_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(picks.top_picks(Inputs(spark, sample_dir).member_months))
    assert re.search(
        r"Exchange hashpartitioning\(theme.*\n.*WindowGroupLimit .*Partial", plan
    )


@pytest.mark.parametrize(
    "report",
    [baskets.aligned_close_panel, weights.cap_weights, rotation.allocation_history],
)
def test_largest_reports_are_exploded_after_the_last_shuffle(
    spark, sample_dir, plan_of, report
):
    plan = plan_of(report(spark, sample_dir))
    assert not re.search("Exchange|Sort |Join", plan[: plan.index("Generate")])
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan)


@pytest.mark.parametrize("report", [baskets.aligned_close_panel, weights.cap_weights])
def test_largest_reports_are_distributed_across_all_partitions(
    spark, large_sample_dir, report
):
    sizes = [
        n_rows
        for _, n_rows in report(spark, large_sample_dir)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < sum(sizes) / 3


def test_series_is_partially_aggregated_directly_after_explode(
    spark, sample_dir, plan_of
):
    plan = plan_of(baskets.equal_weighted_series(spark, sample_dir))
    assert re.search(r"partial_sum\(ret.*\n.*Generate inline", plan)
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|SinglePartition", plan)


def get_coalesced_operators(plan: str) -> list[str]:
    """Return the plan fragments that run in a single task, from each `Coalesce 1` to the first scan below it."""
    return re.findall(r"Coalesce 1.*?Scan", plan, re.DOTALL)


def test_benchmark_is_cleaned_outside_the_coalesced_stage(spark, awkward_dir, plan_of):
    plan = plan_of(rotation.strategy_vs_benchmark(spark, awkward_dir))
    assert "Aggregate" in plan
    assert not any(
        "Aggregate" in operators for operators in get_coalesced_operators(plan)
    )


def test_backtest_job_cleans_prices_outside_the_coalesced_stage(
    spark, awkward_dir, plan_of, tmp_path, monkeypatch
):
    original_publish, plans = studies.publish, {}

    def publish_spy(df, path):
        plans[path] = plan_of(df)
        return original_publish(df, path)

    monkeypatch.setattr(studies, "publish", publish_spy)
    studies.momentum_backtest_job(spark, awkward_dir, str(tmp_path))
    plan = plans[f"{tmp_path}/backtest"]
    assert "Aggregate" in plan
    assert not any(
        "Aggregate" in operators for operators in get_coalesced_operators(plan)
    )
