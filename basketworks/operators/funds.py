"""Simulate funds that track cap-weighted themes in whole shares, rebalancing at month end and holding residual cash.

Because share counts are rounded, each month's orders depend on the previous month's closing net asset value (NAV).
Only the NAV per theme is computed iteratively. Positions, orders and daily values are then derived for all months at
once. Stocks are priced at their latest close, however stale. Costs, dividends and interest are not modeled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    count,
    element_at,
    explode,
    expr,
    floor,
    inline,
    lead,
    lit,
    transform,
    when,
)

from basketworks.functions.returns import by_date, zero_if_null
from basketworks.operators.skew import salted_join, spread, with_slices
from basketworks.operators.timelines import pack_timelines, asof_slot, value_at
from basketworks.operators.trading_calendar import days_between, collect_distinct_days
from basketworks.workspace import IterationCheckpointer, materialize_table

STARTING_CASH = 1e9
# Round share counts to this many decimals before flooring, so floating-point error does not drop a share.
SHARE_DECIMALS = 6
# Checkpoint after this many monthly iterations to truncate the query plan.
MONTHS_PER_PLAN = 4
TRADE_KEYS = ["theme", "trade_date"]


class TrackingFunds:
    """Simulate one fund per theme in `targets` (theme, trade_date, code, weight), rebalanced on exactly those dates."""

    def __init__(
        self,
        targets: DataFrame,
        closes: DataFrame,
        open_days: Sequence[date],
        starting_cash: float = STARTING_CASH,
    ):
        if not starting_cash > 0:
            raise ValueError("a fund must start with some cash")
        self.open_days = open_days
        self.timelines = materialize_table(pack_timelines(closes, "code", "close"))
        sliced_targets = materialize_table(
            with_slices(
                materialize_table(targets.select(*TRADE_KEYS, "code", "weight")),
                ["theme"],
                "code",
            )
        )
        trades = sliced_targets.select(*TRADE_KEYS, "n_slices").distinct()
        trades = materialize_table(
            trades.withColumn("next_trade", lead("trade_date").over(by_date("theme")))
        )
        target_periods = salted_join(
            sliced_targets, trades.drop("n_slices"), TRADE_KEYS, spread_by="code"
        )
        price_columns = {
            "price": value_at(asof_slot("trade_date")),
            "next_price": value_at(asof_slot("next_trade")),
        }
        legs = (
            salted_join(target_periods, self.timelines, ["code"], spread_by="theme")
            .withColumns(price_columns)
            .drop("timeline")
        )
        self.legs = materialize_table(
            legs.filter("price IS NOT NULL"), partition_by=["trade_date"]
        )
        self.trades = materialize_table(
            trades.join(self._navs(trades, starting_cash), TRADE_KEYS).drop("n_slices")
        )

    def _navs(self, trades: DataFrame, starting_cash: float) -> DataFrame:
        """Compute `nav` per fund and rebalance date. Each step reads one month's legs and shuffles one row per slice."""
        rebalance_dates = collect_distinct_days(trades)
        nav = element_at("navs", -1)
        funds = (
            trades.select("theme", "n_slices")
            .distinct()
            .withColumn("navs", array(lit(float(starting_cash))))
        )
        checkpointer = IterationCheckpointer(trades.sparkSession)
        for step, rebalance_date in enumerate(rebalance_dates[:-1], 1):
            slices = funds.withColumn(
                "slice", expr("explode(sequence(0, n_slices - 1))")
            )
            holdings = slices.join(
                self.legs.filter(col("trade_date") == rebalance_date).drop("n_slices"),
                ["theme", "slice"],
                "left",
            )
            gain = zero_if_null(
                F.sum(_shares(nav) * (col("next_price") - col("price")))
            )
            fund_gains = holdings.groupBy("theme", "n_slices", "navs").agg(
                gain.alias("gain")
            )
            funds = fund_gains.select(
                "theme",
                "n_slices",
                array_append("navs", nav + col("gain")).alias("navs"),
            )
            if step % MONTHS_PER_PLAN == 0:
                funds = checkpointer.save(funds)
        navs_by_date = arrays_zip(lit(rebalance_dates).cast("array<date>"), "navs")
        return funds.select("theme", inline(navs_by_date).alias("trade_date", "nav"))

    def positions(self) -> DataFrame:
        """Return the `shares` held after each rebalance and their `price`, with the next rebalance's date and price."""
        legs_with_nav = salted_join(
            self.legs, self.trades.drop("next_trade"), TRADE_KEYS, spread_by="code"
        )
        holdings = legs_with_nav.withColumn("shares", _shares(col("nav"))).filter(
            "shares > 0"
        )
        next_price = when(col("next_trade").isNotNull(), col("next_price")).alias(
            "next_price"
        )
        return holdings.select(
            *TRADE_KEYS, "code", "shares", "price", "next_trade", next_price
        )

    def daily_values(self, positions: DataFrame, orders: DataFrame) -> DataFrame:
        """Compute post-trade nav, cash, n_positions and traded_value per fund and trading day since inception."""
        notional = col("shares") * col("price")
        period_days = days_between("trade_date", "next_trade", self.open_days)
        invested = positions.groupBy(*TRADE_KEYS).agg(
            F.sum(notional).alias("invested"), count("*").alias("n_positions")
        )
        traded = orders.groupBy(*TRADE_KEYS).agg(F.sum(F.abs(notional)).alias("traded"))
        periods = self.trades.join(invested, TRADE_KEYS, "left").join(
            traded, TRADE_KEYS, "left"
        )

        with_timelines = salted_join(
            with_slices(positions, ["theme"], "code"),
            self.timelines,
            ["code"],
            spread_by="theme",
        )
        market_values = transform(
            period_days, lambda day: col("shares") * value_at(asof_slot(day))
        )
        repartitioned = spread(
            with_timelines.select(
                "theme", "slice", period_days.alias("day"), market_values.alias("worth")
            ),
            "theme",
            "slice",
        )
        by_day = repartitioned.select(
            "theme", inline(arrays_zip("day", "worth"))
        ).groupBy("theme", "day")
        daily_totals = by_day.agg(F.sum("worth").alias("worth"))

        cash = col("nav") - zero_if_null("invested")
        valuations = periods.withColumn("day", explode(period_days)).join(
            daily_totals, ["theme", "day"], "left"
        )
        return valuations.select(
            "theme",
            col("day").alias("trade_date"),
            (cash + zero_if_null("worth")).alias("nav"),
            cash.alias("cash"),
            zero_if_null("n_positions").alias("n_positions"),
            zero_if_null(when(col("day") == col("trade_date"), col("traded"))).alias(
                "traded_value"
            ),
        )


def compute_orders(positions: DataFrame) -> DataFrame:
    """Compute the net `shares` traded at each rebalance (negative for sells) and their `price`."""
    sells = positions.filter("next_trade IS NOT NULL").selectExpr(
        "theme", "next_trade", "code", "-shares", "next_price"
    )
    grouped_trades = (
        positions.select(*TRADE_KEYS, "code", "shares", "price")
        .union(sells)
        .groupBy(*TRADE_KEYS, "code")
    )
    return grouped_trades.agg(
        F.sum("shares").alias("shares"), F.max("price").alias("price")
    ).filter("shares != 0")


def _shares(nav: Column) -> Column:
    return floor(F.round(nav * col("weight") / col("price"), SHARE_DECIMALS))
