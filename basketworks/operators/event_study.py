"""How stocks move against the benchmark around the day on which they join or leave a theme."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    sequence,
    size,
    sqrt,
    stddev_samp,
    when,
)

from basketworks.functions.returns import by_date, so_far
from basketworks.operators.holdings import spells
from basketworks.operators.skew import filter_join
from basketworks.operators.trading_calendar import day_array, day_number

WINDOW_DAYS = 10


def membership_events(holdings: DataFrame, open_days: Sequence[date]) -> DataFrame:
    """The distinct (change, code, day_no): a stock is added or removed as of the trading day with that number.

    A theme's first list adds nothing. An event counts once however many themes share it.
    """
    edges = expr(
        "stack(2, 'added', valid_from, 'removed', valid_to) AS (change, last_update)"
    )
    changes = (
        spells(holdings)
        .select("theme", "code", edges)
        .filter("last_update IS NOT NULL")
    )
    launches = holdings.groupBy("theme").agg(F.min("last_update").alias("last_update"))
    reviewed = (
        filter_join(changes, launches, ["theme", "last_update"], "code", "left_anti")
        .drop("theme")
        .distinct()
    )
    n_days_before = size(
        F.filter(day_array(open_days), lambda day: day < col("last_update"))
    )
    numbered = reviewed.select("change", "code", n_days_before.alias("day_no"))
    return numbered.filter(col("day_no") < len(open_days)).distinct()


def _daily_ratios(closes: DataFrame, open_days: Sequence[date]) -> DataFrame:
    """Each close over the same stock's close on the trading day before, where it has both."""
    numbered = closes.withColumn("day_no", day_number("trade_date", open_days)).filter(
        "day_no IS NOT NULL"
    )
    stock = by_date("code")
    base = when(
        lag("day_no").over(stock) == col("day_no") - 1, lag("close").over(stock)
    )
    return numbered.select(
        "code", "day_no", (col("close") / base).alias("ratio")
    ).filter("ratio IS NOT NULL")


def excess_around(
    events: DataFrame,
    closes: DataFrame,
    benchmark: DataFrame,
    open_days: Sequence[date],
    n_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Per change and `day_offset` within `n_days` of its events: their mean excess return, its error and its sum."""
    market = _daily_ratios(benchmark, open_days).select(
        "day_no", col("ratio").alias("market")
    )
    offsets = events.withColumn(
        "day_offset", explode(sequence(lit(-n_days), lit(n_days)))
    )
    around = offsets.withColumn("day_no", col("day_no") + col("day_offset"))
    observed = around.join(_daily_ratios(closes, open_days), ["code", "day_no"]).join(
        broadcast(market), "day_no"
    )
    excess = col("ratio") - col("market")
    means = observed.groupBy("change", "day_offset").agg(
        count("*").alias("n_events"),
        avg(excess).alias("mean_excess"),
        (stddev_samp(excess) / sqrt(count("*"))).alias("std_error"),
    )
    return means.withColumn(
        "cum_excess",
        F.sum("mean_excess").over(so_far(by_date("change", day="day_offset"))),
    )
