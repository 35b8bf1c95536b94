"""Check every report and job against its reference SQL.

Each runs on the sample tables, and on a synthetic edge-case dataset with every group split across several tasks.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from basketworks import cli
from basketworks.jobs import results_sql
from basketworks.plans import baskets_sql, similarity_sql
from basketworks.workspace import get_shared_dir
from tests.compare import assert_same_table, run_sql
from tests.conftest import TINY_SLICE_SETTINGS

COMMANDS = cli.get_commands()
JOB_SQL = {
    "theme_series_job": results_sql.THEME_SERIES,
    "constituent_performance_job": results_sql.CONSTITUENT_PERFORMANCE,
    "monthly_top_picks_job": results_sql.MONTHLY_TOP_PICKS,
    "rank_month_matrix": results_sql.RANK_MONTH_MATRIX,
    "momentum_backtest_job": results_sql.MOMENTUM_BACKTEST,
    "price_upsert_job": results_sql.UPSERTED_CLOSES,
    "series_extend_job": results_sql.EXTENDED_SERIES,
    "percent_series": results_sql.PERCENT_SERIES,
    "price_scan": results_sql.PRICE_SCAN,
    "snapshot_scan": results_sql.SNAPSHOT_SCAN,
    "member_validation": results_sql.MEMBER_VALIDATION,
    "panel_export_job": results_sql.SHEETS,
    "total_return_job": results_sql.TOTAL_RETURNS,
    "split_adjustment_job": results_sql.ADJUSTED_CLOSES,
    "price_history_job": baskets_sql.EQUAL_WEIGHTED_SERIES,
    "series_correction_job": results_sql.CORRECTED_MONTHS,
}
REPORT_SQL = {
    name: statement
    for name, function in COMMANDS.items()
    if function.__module__.startswith("basketworks.plans.")
    and (
        statement := getattr(
            import_module(f"{function.__module__}_sql"), name.upper(), None
        )
    )
}
SQL = JOB_SQL | REPORT_SQL | {"similar_themes_approx": similarity_sql.SIMILAR_THEMES}
# Step reports are also covered by the end-to-end commands, so one dataset is enough for them.
END_TO_END_COMMANDS = [
    name for name in SQL if not COMMANDS[name].__module__.endswith("_steps")
]
CASES = [("sample", name) for name in SQL] + [
    ("awkward", name) for name in END_TO_END_COMMANDS
]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Run the selected cases concurrently, since query planning dominates the runtime on inputs this small."""
    tiny_slice_session = spark.newSession()
    for setting, value in TINY_SLICE_SETTINGS.items():
        tiny_slice_session.conf.set(setting, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (tiny_slice_session, awkward_dir),
    }

    def run_case(dataset: str, name: str) -> tuple[pa.Table, pa.Table]:
        session, data_dir = inputs[dataset]
        return COMMANDS[name](session, data_dir).toArrow(), run_sql(SQL[name], data_dir)

    get_shared_dir(spark)
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_result_matches_reference_sql(results, case):
    actual, expected = results[case].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
