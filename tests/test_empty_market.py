"""Test that commands return empty results instead of failing when the market data is empty."""

import pytest

from basketworks import cli
from tests.builders import write_market_data

COMMAND_NAMES = """momentum_backtest_job momentum_net_of_costs rotation_luck_test panel_export_job total_return_job
           split_adjustment_job consecutive_load_job workbook_weights_job sector_attribution sector_exposure
           survivorship_bias cap_weights correlated_peers_approx member_suggestions jdbc_append return_catalog_job
           concurrent_load_job price_history_job load_audit_job series_correction_job ingest_rejects
           member_repair_job tracking_fund_job sparse_replication inclusion_event_study""".split()


@pytest.mark.parametrize("name", COMMAND_NAMES)
def test_empty_market_data_returns_no_rows(spark, tmp_path, name):
    assert cli.get_commands()[name](spark, write_market_data(tmp_path)).collect() == []
