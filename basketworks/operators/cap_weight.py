"""Market-cap weights and the cap-weighted series.

Members are given as spells (theme, code, valid_from, valid_to). A member without a positive market cap drops out for
the day before the weights are taken. Weights use the same day's closing caps, which favors that day's winners;
`compare_weightings` shows by how much. Caps are summed as doubles because a wide theme can overflow a bigint.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, lag, when

from basketworks.functions.dates import is_among, month_start
from basketworks.functions.returns import by_date, cumulative, or_zero, simple_return
from basketworks.operators.histories import (
    member_rows,
    pack,
    pack_repeated,
    scattered_member_rows,
)
from basketworks.operators.skew import narrow_join, salted_join
from basketworks.operators.timelines import pack_strips, strip_between, strip_value
from basketworks.operators.trading_calendar import day_number, on_days
from basketworks.workspace import materialize

STOCK_DAY = ["code", "trade_date"]
THEME_DAY = ["theme", "trade_date"]
REPORT_VALUES = ["close", "market_cap", "volume", "traded_value", "shares"]
MOVE_VALUES = ["market_cap", "has_close", "ret"]
# The basket team's names for the columns of the exchange's report.
TEAM_NAMES = {
    "close": "price_adj",
    "market_cap": "marketcap",
    "volume": "tqty",
    "traded_value": "tamt",
    "shares": "qty",
}


def distinct_reports(snapshots: DataFrame) -> DataFrame:
    """One closing report per stock and date. Repeats are copies, so any of them will do."""
    return snapshots.groupBy(*STOCK_DAY).agg(
        *[F.max(name).alias(name) for name in REPORT_VALUES]
    )


def conformed_reports(snapshots: DataFrame) -> DataFrame:
    """The distinct reports under the basket team's names, with `usable`: whether the market cap is positive."""
    usable = or_zero("market_cap") > 0
    return (
        distinct_reports(snapshots)
        .withColumn("usable", usable)
        .withColumnsRenamed(TEAM_NAMES)
    )


def usable_reports(snapshots: DataFrame, days: DataFrame) -> DataFrame:
    """The distinct reports on `days` that have a positive market cap."""
    return distinct_reports(_with_cap(snapshots, days))


def _with_cap(snapshots: DataFrame, days: DataFrame) -> DataFrame:
    return on_days(snapshots.filter(col("market_cap") > 0), days)


def member_days(spells: DataFrame, histories: DataFrame) -> DataFrame:
    """One row per theme, date and member in force whose history has that date."""
    return member_rows(spells, histories, as_spells=True)


def total(amount: str) -> Column:
    """Aggregate: the sum of a bigint column as a double."""
    return F.sum(col(amount).cast("double"))


def weighted_members(
    spells: DataFrame, histories: DataFrame, theme_cap: Column, *summed: str
) -> DataFrame:
    """`member_days` with each member's `weight`, on the theme days for which the aggregate `theme_cap` is not null.

    Only the `summed` values of the histories are gathered by theme. Each spell then takes its part of the theme's
    totals to its stock, so the other values move once per stock, and the large result is not joined or shuffled.
    """
    theme_days = member_days(spells, histories.select(*STOCK_DAY, *summed)).groupBy(
        *THEME_DAY
    )
    caps = materialize(
        pack_strips(theme_days.agg(theme_cap.alias("cap")), "theme", "cap")
    )
    members = salted_join(spells, caps, ["theme"], spread_by="code")
    members = members.withColumn("strip", strip_between("valid_from", "valid_to"))
    days = scattered_member_rows(members, histories, as_spells=True)
    weight = col("market_cap") / strip_value("trade_date")
    return days.select("theme", *histories.columns, weight.alias("weight")).filter(
        col("weight").isNotNull()
    )


def weights(
    spells: DataFrame, snapshots: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Every member's closing report and its share of the theme's market cap on every trading day."""
    reports = materialize(
        pack_repeated(_with_cap(snapshots, trading_days), *REPORT_VALUES)
    )
    weighted = weighted_members(spells, reports, total("market_cap"), "market_cap")
    return weighted.select(*THEME_DAY, "code", *REPORT_VALUES, "weight")


def stock_moves(
    snapshots: DataFrame, closes: DataFrame, open_days: Sequence[date]
) -> DataFrame:
    """Per stock and each of the sorted `open_days` with a positive `market_cap`, its move since the one before.

    `ret` is null without a close on that base day and 0 without one today; `has_close` tells the latter. `base_cap`
    is the positive market cap on the base day, if there is one.
    """
    caps = (
        snapshots.filter(col("market_cap") > 0)
        .select(*STOCK_DAY, "market_cap")
        .distinct()
    )
    known = caps.unionByName(
        closes.select(*STOCK_DAY, "close"), allowMissingColumns=True
    )
    numbered = known.filter(is_among("trade_date", open_days)).withColumn(
        "day_no", day_number("trade_date", open_days)
    )
    by_day = numbered.repartition("code").groupBy(*STOCK_DAY, "day_no")
    days = by_day.agg(
        F.max("market_cap").alias("market_cap"), F.max("close").alias("close")
    )

    def on_base_day(value: str) -> Column:
        stock = by_date("code")
        return when(
            lag("day_no").over(stock) == col("day_no") - 1, lag(value).over(stock)
        )

    days = days.withColumns(
        {"base_close": on_base_day("close"), "base_cap": on_base_day("market_cap")}
    )
    return days.filter(col("market_cap").isNotNull()).select(
        *STOCK_DAY, "market_cap", "base_cap", *move_columns()
    )


def move_columns() -> list[Column]:
    """`has_close` and `ret` from a stock's `close` and `base_close`."""
    ret = simple_return(coalesce("close", "base_close"), col("base_close"))
    return [col("close").isNotNull().alias("has_close"), ret.alias("ret")]


def _weighted_return(cap: str) -> Column:
    return F.sum(col(cap) * col("ret")) / total(cap)


def day_status() -> Column:
    """Aggregate: whether a theme day can be computed. One member without a base close rejects it."""
    return (
        when(bool_or(col("ret").isNull()), "no_base")
        .when(bool_or("has_close"), "ok")
        .otherwise("no_close")
    )


def judged_return() -> list[Column]:
    """Aggregates: a theme day's `n_members`, its `status` and, where that is ok, its `rtn`."""
    rtn = when(day_status() == "ok", _weighted_return("market_cap"))
    return [
        count("*").alias("n_members"),
        day_status().alias("status"),
        rtn.alias("rtn"),
    ]


def theme_returns(spells: DataFrame, moves: DataFrame) -> DataFrame:
    """Per theme and date, `n_members`, a `status` and, where that is ok, the cap-weighted one-day return `rtn`."""
    return (
        member_days(spells, pack(moves, *MOVE_VALUES))
        .groupBy(*THEME_DAY)
        .agg(*judged_return())
    )


def one_day_returns(members: DataFrame, moves: DataFrame) -> DataFrame:
    """`theme_returns` for distinct (theme, code) pairs and the moves of a single date, which need no histories."""
    return (
        narrow_join(members, moves, ["code"], spread_by="theme")
        .groupBy("theme")
        .agg(*judged_return())
    )


def theme_series(spells: DataFrame, moves: DataFrame) -> DataFrame:
    """`theme_returns` with `cum_ret`, which compounds the days that are ok and is null on the others."""
    return theme_returns(spells, moves).withColumn(
        "cum_ret", cumulative(col("rtn"), by_date("theme"))
    )


def compare_weightings(spells: DataFrame, moves: DataFrame) -> DataFrame:
    """Each computable theme day's return under same-day caps, previous-day caps and equal weights."""
    days = member_days(spells, pack(moves, *MOVE_VALUES, "base_cap")).groupBy(
        *THEME_DAY
    )
    compared = days.agg(
        day_status().alias("status"),
        _weighted_return("market_cap").alias("same_day_ret"),
        _weighted_return("base_cap").alias("prior_day_ret"),
        avg("ret").alias("equal_ret"),
    )
    return compared.filter(col("status") == "ok").drop("status")


def weighted_moves(spells: DataFrame, moves: DataFrame) -> DataFrame:
    """Each member's `weight` and `ret` on its theme's computable days."""
    histories = materialize(pack(moves, *MOVE_VALUES))
    theme_cap = when(day_status() == "ok", total("market_cap"))
    return weighted_members(spells, histories, theme_cap, *MOVE_VALUES).select(
        *THEME_DAY, "code", "weight", "ret"
    )


def monthly_contributions(spells: DataFrame, moves: DataFrame) -> DataFrame:
    """Each member's mean weight and summed weight x return over its theme's computable days of each month."""
    members = weighted_moves(spells, moves)
    return members.groupBy(
        "theme", month_start("trade_date").alias("month_start"), "code"
    ).agg(
        count("*").alias("n_days"),
        avg("weight").alias("avg_weight"),
        F.sum(col("weight") * col("ret")).alias("contribution"),
    )
