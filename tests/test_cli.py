from datetime import UTC, datetime

import pytest

from basketworks import cli
from basketworks.sinks.folders import read_published
from tests.builders import day, listed, price, make_price_rows, write_market_data
from tests.compare import assert_rows


def parse_command_line(line: str):
    return cli.build_parser().parse_args(line.split())


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save-to" in capsys.readouterr().out
    assert "evening_load" in parser.format_help()


def test_options_are_parsed_to_parameter_types():
    update_args = parse_command_line(
        "daily_update_job --data-dir d --run-dates 2021-11-24 20211125"
    )
    assert update_args.run_dates == [day("2021-11-24"), day("2021-11-25")]
    upsert_args = parse_command_line(
        "price_upsert_job --data-dir d --since 2021-11-24T09:00"
    )
    assert upsert_args.since == datetime(2021, 11, 24, 9, tzinfo=UTC)
    assert (
        parse_command_line("ceiling_weights --data-dir d --ceiling 0.1").ceiling == 0.1
    )


def test_database_credentials_are_read_from_env_and_omitted_from_repr(monkeypatch):
    # Dummy credentials for the test.
    monkeypatch.setenv("BASKETWORKS_DB_USER", "loader")
    monkeypatch.setenv("BASKETWORKS_DB_PASSWORD", "not-a-real-password")
    database = parse_command_line(
        "bulk_return_load_job --data-dir d --database jdbc:mysql://db.example/returns"
    ).database
    assert database.properties == {"user": "loader", "password": "not-a-real-password"}
    assert "password" not in repr(database)


def test_command_runs_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_market_data(
        tmp_path / "data",
        prices=[price(code, day("2021-11-24"), 5.0) for code in ("001", "002")],
    )
    cli.main(
        [
            "price_scan",
            "--data-dir",
            data_dir,
            "--codes",
            "001",
            "--save-to",
            f"{tmp_path}/closes",
        ]
    )
    assert_rows(
        read_published(spark, f"{tmp_path}/closes").select("code", "close"),
        [("001", 5.0)],
    )


def test_study_accepts_date_range_themes_and_benchmark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    closes_by_date = {
        "2020-12-30": [1, 1, 1],
        "2021-01-29": [10, 10, 20],
        "2021-02-26": [12, 99, 30],
        "2021-03-31": [1, 1, 1],
    }
    tables = {
        "members": [("T", "A"), ("U", "B")],
        "listing": [listed("A"), listed("B")],
    }
    data_dir = write_market_data(
        tmp_path / "data", prices=make_price_rows("ABC", closes_by_date), **tables
    )
    options = "--start 2021-01-01 --end 2021-02-28 --themes T --benchmark C"
    cli.main(
        [
            "strategy_vs_benchmark",
            "--data-dir",
            data_dir,
            *options.split(),
            "--save-to",
            f"{tmp_path}/lines",
        ]
    )
    assert_rows(
        read_published(spark, f"{tmp_path}/lines").drop("trade_date"),
        [(0.0, 0.0), (0.1, 0.5)],
    )
