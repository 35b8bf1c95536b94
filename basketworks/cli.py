"""Run any job, report or stream from the command line.

Each command's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from basketworks.jobs import (
    adjustments,
    archive,
    audited_load,
    closes,
    corrections,
    daily_returns,
    funds,
    landing,
    page_decoding,
    series,
    shared_store,
    studies,
    watchlists,
    workbook_loads,
)
from basketworks.plans import (
    baskets,
    documents,
    leaders,
    learning,
    load_steps,
    quality,
    rotation,
    similarity,
    study_steps,
    weights,
)
from basketworks.plans.inputs import Scope
from basketworks.session import build_session
from basketworks.sinks.folders import publish
from basketworks.sinks.jdbc import Database
from basketworks.sources.tables import MarketData
from basketworks.streaming.base import TableStream
from basketworks.streaming.documents import (
    CurrentHoldingsStream,
    MembershipChangeStream,
    WorkbookFolderStream,
    WorkbookIngestStream,
)
from basketworks.streaming.feed_monitor import FeedLatenessStream
from basketworks.streaming.prices import (
    LatestCloseStream,
    MonthlyLeaderStream,
    PriceHistoryStream,
    ThemeReturnStream,
)
from basketworks.streaming.reports import DailyReturnStream
from basketworks.streaming.two_feeds import TwoFeedReturnStream

# Maps JDBC connection properties to the environment variables that supply them.
DATABASE_VARIABLES = {
    "user": "BASKETWORKS_DB_USER",
    "password": "BASKETWORKS_DB_PASSWORD",
}

OPTION_HELP = {
    "data_dir": "folder with the input tables",
    "output_dir": "folder in which the command keeps its tables",
    "landing_dir": "folder in which deliveries arrive",
    "workbook_dir": "folder of XLSX files to read instead of the workbooks table",
    "history_dir": "folder of the stored price histories",
    "n_buckets": "buckets of new price histories; without it, one per shuffle partition",
    "delivery": "Parquet file or folder with one delivery of price rows",
    "delay_limits": "the longest delay in days that each run but the last takes in",
    "downloads": "Parquet table of fetched pages with their bytes and content types",
    "table": "name of the table in the session's catalog",
    "location": "folder of the table",
    "export_dir": "folder with the listing as CSV files",
    "database": "JDBC address; without one, a trial run against a database in memory",
    "start": "first date, as yyyy-MM-dd",
    "end": "last date, included",
    "run_date": "the date to load",
    "run_dates": "the dates to load, in order",
    "through": "the date to extend to; without one, the latest close",
    "first_through": "the last date of the first run",
    "since": "merge the rows fetched from this instant on, in UTC unless it has an offset",
    "interval": "time between batches, such as '5 minutes'; without one, catch up and stop",
    "max_files": "most files per batch",
    "theme": "only this theme",
    "themes": "only these themes",
    "watchlists": "Parquet table with one row per list and theme",
    "codes": "only these stocks",
    "benchmark": "code of the benchmark fund",
    "lookback": "months over which momentum is measured",
    "top_n": "number of themes held",
    "cost_rate": "trading cost as a share of the money moved",
    "n_picks": "length of each top list",
    "keep_within": "worst position at which a pick stays",
    "n_peers": "peers per theme",
    "recall": "share of the true peers to find; 1 searches exactly",
    "n_stocks": "most stocks in a basket",
    "n_days": "trading days before and after each event",
    "starting_cash": "what each fund starts with",
    "ceiling": "greatest weight of one member",
    "page_url": "address template of theme pages",
    "workbook_url": "address template of workbooks",
}

JOBS = (
    studies.theme_series_job,
    studies.constituent_performance_job,
    studies.monthly_top_picks_job,
    studies.rank_month_matrix,
    studies.momentum_backtest_job,
    studies.panel_export_job,
    watchlists.watchlist_backtest_job,
    workbook_loads.consecutive_load_job,
    workbook_loads.workbook_weights_job,
    adjustments.total_return_job,
    adjustments.split_adjustment_job,
    daily_returns.evening_load,
    daily_returns.daily_update_job,
    daily_returns.bulk_return_load_job,
    daily_returns.return_backfill_job,
    shared_store.name_return_store,
    shared_store.return_catalog_job,
    shared_store.concurrent_load_job,
    closes.price_upsert_job,
    closes.price_history_job,
    closes.extend_price_histories,
    closes.rebucket_price_histories,
    corrections.series_correction_job,
    corrections.correct_series,
    corrections.corrected_series,
    audited_load.load_audit_job,
    audited_load.control_totals,
    page_decoding.page_charset_job,
    archive.theme_holdings,
    archive.holdings_archive_job,
    archive.membership_spells,
    series.extend_series,
    series.series_extend_job,
    series.percent_series,
    landing.price_scan,
    landing.snapshot_scan,
    landing.load_listing,
    landing.member_validation,
    landing.ingest_rejects,
    landing.member_repair_job,
    funds.tracking_fund_job,
)
STREAMS = {
    "daily_return_stream": DailyReturnStream,
    "two_feed_return_stream": TwoFeedReturnStream,
    "price_history_stream": PriceHistoryStream,
    "latest_close_stream": LatestCloseStream,
    "theme_return_stream": ThemeReturnStream,
    "monthly_leaders_stream": MonthlyLeaderStream,
    "feed_lateness_stream": FeedLatenessStream,
    "membership_change_stream": MembershipChangeStream,
    "workbook_ingest_stream": WorkbookIngestStream,
    "workbook_folder_stream": WorkbookFolderStream,
    "current_holdings_stream": CurrentHoldingsStream,
}
REPORTS = (
    documents,
    baskets,
    leaders,
    rotation,
    weights,
    quality,
    similarity,
    learning,
    load_steps,
    study_steps,
)


def _make_stream_command(stream_cls: type[TableStream]) -> Callable:
    def run_stream(
        spark: SparkSession,
        data_dir: str,
        landing_dir: str,
        output_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> DataFrame:
        stream = stream_cls(MarketData(spark, data_dir), output_dir)
        stream.start(
            stream.deliveries(landing_dir, max_files), interval
        ).awaitTermination()
        return stream.result()

    run_stream.__doc__ = stream_cls.__doc__
    return run_stream


def get_commands() -> dict[str, Callable]:
    """Return all commands keyed by name. Each is a function whose first parameter is the Spark session."""
    reports = [
        function
        for module in REPORTS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]
    streams = {
        name: _make_stream_command(stream_cls) for name, stream_cls in STREAMS.items()
    }
    return (
        {job.__name__: job for job in JOBS}
        | streams
        | {report.__name__: report for report in reports}
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _database(url: str) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(url, credentials)


PARSERS = {date: date.fromisoformat, datetime: _instant, Database: _database}
SCOPE_OPTIONS = inspect.signature(Scope).parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if param_type is Scope:
        for field in SCOPE_OPTIONS.values():
            _add_option(parser, field)
        return
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    is_sequence = get_origin(param_type) is Sequence
    if is_sequence:
        param_type = get_args(param_type)[0]
    required = parameter.default is parameter.empty
    default = (
        " ".join(map(str, parameter.default))
        if is_sequence and parameter.default
        else parameter.default
    )
    default_note = "" if required or default is None else f" (default: {default})"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=PARSERS.get(param_type, param_type),
        nargs="+" if is_sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=(OPTION_HELP[parameter.name] + default_note).replace("%", "%%"),
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketworks", description="Thematic stock baskets on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in get_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="publish the returned table at this path"
        )
        subparser.set_defaults(function=function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If no output location is given, print the first rows of the result."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to")
    if "scope" in inspect.signature(function).parameters:
        options["scope"] = Scope(
            **{name: options.pop(name) for name in SCOPE_OPTIONS if name in options}
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("basketworks").setLevel(logging.INFO)
    result = function(build_session(), **options)
    if isinstance(result, DataFrame) and save_to:
        publish(result, save_to)
    elif isinstance(result, DataFrame) and "output_dir" not in options:
        result.show()
