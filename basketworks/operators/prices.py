"""From the raw price feed to one close and one return per stock and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    get,
    lag,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from basketworks.functions.dates import is_in_date_range, month_start
from basketworks.functions.returns import (
    by_date,
    is_usable,
    zero_if_null,
    simple_return,
    so_far,
)
from basketworks.operators.histories import pack_histories
from basketworks.sources.schemas import DATE, DOUBLE, TIMESTAMP, columns

BENCHMARK_CODE = "000000"
# Sorted, such an array has the deliveries of each date together, and the winning one last.
DELIVERIES_SCHEMA = ArrayType(
    columns(trade_date=DATE, fetched_at=TIMESTAMP, close=DOUBLE)
)


def filter_prices(
    prices: DataFrame,
    start: date | None = None,
    end: date | None = None,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Narrow the feed to a date range and a code list. Do so before taking returns: a range's first return is 0."""
    selected = prices.filter(is_in_date_range("trade_date", start, end))
    return selected if codes is None else selected.filter(col("code").isin(list(codes)))


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """The rows with a finite, positive close."""
    return prices.filter(is_usable(col("close")))


def unusable_prices(prices: DataFrame) -> DataFrame:
    """The other rows, each with a `reason`."""
    close = col("close")
    reason = (
        when(close.isNull(), "missing")
        .when(close <= 0, "not_positive")
        .otherwise("not_finite")
    )
    return prices.filter(~is_usable(close)).withColumn("reason", reason)


def latest_delivery(eligible: Column | None = None) -> Column:
    """Aggregate: the struct (fetched_at, close) of the latest delivery, with the highest close among ties."""
    delivery = struct("fetched_at", "close")
    return F.max(delivery if eligible is None else when(eligible, delivery))


def clean_closes(prices: DataFrame) -> DataFrame:
    """One row per code and date with its winning `close` and `fetched_at`.

    A stock that is polled all day shrinks to one row per date in each task before the shuffle.
    """
    winners = (
        filter_valid_prices(prices)
        .groupBy("code", "trade_date")
        .agg(latest_delivery().alias("winner"))
    )
    return winners.select("code", "trade_date", "winner.close", "winner.fetched_at")


def collect_deliveries() -> Column:
    """Aggregate: one stock's clean closes as sorted `DELIVERED_DAYS`."""
    return sort_array(collect_list(struct(*DELIVERIES_SCHEMA.elementType.names)))


def deduplicate_deliveries(days: str) -> Column:
    """`clean_closes` within a column of sorted `DELIVERED_DAYS`: the last entry of each date."""
    return F.filter(
        days,
        lambda day, number: ~day["trade_date"].eqNullSafe(
            get(days, number + 1)["trade_date"]
        ),
    )


def audit_closes(prices: DataFrame) -> DataFrame:
    """`clean_closes` with the number of rows behind each close, and how many of them were unusable."""
    usable = is_usable(col("close"))
    counted = prices.groupBy("code", "trade_date").agg(
        latest_delivery(usable).alias("winner"),
        count("*").alias("n_rows"),
        count_if(~usable).alias("n_unusable"),
    )
    return counted.filter(col("winner").isNotNull()).select(
        "code",
        "trade_date",
        "winner.close",
        "winner.fetched_at",
        "n_rows",
        "n_unusable",
    )


def month_closes(prices: DataFrame) -> DataFrame:
    """Each stock's last clean close of every month: code, month_start, trade_date, close, fetched_at."""
    months = filter_valid_prices(prices).groupBy(
        "code", month_start("trade_date").alias("month_start")
    )
    latest = months.agg(
        F.max(struct("trade_date", "fetched_at", "close")).alias("latest")
    )
    return latest.select(
        "code", "month_start", "latest.trade_date", "latest.close", "latest.fetched_at"
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Add `prev_date`, `prev_close`, `ret` and `cum_ret` to clean closes.

    A stock's first return is 0, and the close after a gap carries the whole move.
    """
    stock, close = by_date("code"), col("close")
    prev_close = lag("close").over(stock)
    return closes.withColumns(
        {
            "prev_date": lag("trade_date").over(stock),
            "prev_close": prev_close,
            "ret": zero_if_null(simple_return(close, prev_close)),
            "cum_ret": simple_return(close, first("close").over(so_far(stock))),
        }
    )


def build_return_histories(closes: DataFrame) -> DataFrame:
    """The `ret` of `daily_returns` as one history per stock, computed on the arrays without a window."""
    previous = concat(F.slice("close", 1, 1), F.slice("close", 1, size("close") - 1))
    return pack_histories(closes, "close").select(
        "code", "trade_date", zip_with("close", previous, simple_return).alias("ret")
    )


def compute_observed_returns(closes: DataFrame) -> DataFrame:
    """`daily_returns` without each stock's first date, whose 0 is a convention and not an observation."""
    return daily_returns(closes).filter(col("prev_close").isNotNull())


def benchmark_closes(prices: DataFrame, code: str = BENCHMARK_CODE) -> DataFrame:
    """The clean closes of one security: at most one row per date."""
    return clean_closes(filter_prices(prices, codes=[code]))
