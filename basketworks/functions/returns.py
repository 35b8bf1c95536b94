"""Column expressions and window specs for price and return calculations."""

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, product, rint, try_divide, when

TRADING_DAYS_PER_YEAR = 252
# Floating-point sums that differ only in summation order agree to this many decimals.
COMPARISON_DECIMALS = 10


def by_date(*partition_cols: str, day: str = "trade_date") -> WindowSpec:
    """Build a date-ordered window per series. With one row per date, the number of dates bounds partition size."""
    return Window.partitionBy(*partition_cols).orderBy(day)


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows plus the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def is_usable(close: Column) -> Column:
    """Check whether a close is finite and positive; never returns null. Spark orders NaN above infinity."""
    return close.isNotNull() & (close > 0) & (close < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def simple_return(price: Column, base: Column) -> Column:
    """Compute `price / base - 1`, or null if either input is null or the base is 0."""
    return try_divide(price, base) - 1


def period_return(cum_ret: Column, base_cum_ret: Column) -> Column:
    """Compute the return between two points of a cumulative return series."""
    return simple_return(1 + cum_ret, 1 + base_cum_ret)


def compound_return(ret: Column) -> Column:
    """Aggregate a group's period returns into one compounded return."""
    return product(1 + ret) - 1


def cumulative(ret: Column, window: WindowSpec) -> Column:
    """Compute the cumulative return. A null return yields null for that row, and compounding resumes after it."""
    return when(ret.isNotNull(), product(1 + ret).over(so_far(window)) - 1)


def drawdown(cum_ret: Column, window: WindowSpec) -> Column:
    """Compute the drawdown of a cumulative return series from its running peak. The result is never positive."""
    return period_return(cum_ret, F.max(cum_ret).over(so_far(window)))


def annualize_volatility(daily_stddev: Column) -> Column:
    """Annualize the standard deviation of daily returns."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def round_for_comparison(value: Column | str) -> Column:
    """Round away floating-point noise so that identical baskets compare equal."""
    return F.round(value, COMPARISON_DECIMALS)


def round_for_display(ret: Column, decimals: int = 3) -> Column:
    """Round to `decimals` places by scaling, rounding half to even and scaling back.

    Unlike `round` and `bround` this rounds the binary value, as NumPy does: 0.5015 gives 0.501.
    """
    return rint(ret * 10**decimals) / 10**decimals
