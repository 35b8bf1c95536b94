"""Equal-weighted theme series.

Weights are rebalanced daily and the divisor counts all members, including those without a price. A missing close adds
nothing to the sum, so no dense panel is needed. The given membership is applied to all history, which introduces
survivorship bias; `holdings.compare_member_histories` quantifies it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, last, min_by, when

from basketworks.functions.dates import utc_date
from basketworks.functions.returns import (
    before,
    by_date,
    cumulative,
    zero_if_null,
    simple_return,
)
from basketworks.operators.histories import explode_members_by_theme, pack_histories
from basketworks.operators.membership import count_theme_members
from basketworks.operators.prices import (
    daily_returns,
    build_return_histories,
    filter_valid_prices,
    latest_delivery,
)

RESTATEMENT_TOLERANCE = 1e-9


def theme_days(
    members: DataFrame,
    histories: DataFrame,
    *agg_exprs: Column,
    as_spells: bool = False
) -> DataFrame:
    """Aggregate member rows by theme and date, and add the theme's `n_members`."""
    daily_totals = (
        explode_members_by_theme(members, histories, as_spells)
        .groupBy("theme", "trade_date")
        .agg(*agg_exprs)
    )
    return daily_totals.join(
        count_theme_members(
            members.select("theme", "code").distinct() if as_spells else members
        ),
        "theme",
    )


def theme_returns(
    members: DataFrame, histories: DataFrame, *flags: str, as_spells: bool = False
) -> DataFrame:
    """Compute each theme's mean member return, `n_members` and `n_priced` on dates when any member has a close.

    `histories` contains `ret` and any boolean `flags`; a flag is true for a theme day if it is true for any member.
    With `as_spells`, all members of a theme share the same validity intervals, and only dates within them are computed.
    """
    agg_exprs = [
        count("*").alias("n_priced"),
        F.sum("ret").alias("ret"),
        *[bool_or(flag).alias(flag) for flag in flags],
    ]
    daily_totals = theme_days(members, histories, *agg_exprs, as_spells=as_spells)
    mean_ret = col("ret") / col("n_members")
    return daily_totals.select(
        "theme", "trade_date", "n_members", "n_priced", mean_ret.alias("ret"), *flags
    )


def theme_series(members: DataFrame, closes: DataFrame) -> DataFrame:
    """Build the return series from distinct members and cleaned closes: theme, trade_date, n_members, ret, cum_ret."""
    returns = theme_returns(members, build_return_histories(closes)).drop("n_priced")
    return returns.withColumn("cum_ret", cumulative(col("ret"), by_date("theme")))


def compute_series_completeness(members: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute each theme's daily `ret` and a `complete` flag: whether every member had a close before that date."""
    histories = pack_histories(
        daily_returns(closes).withColumn("debut", col("prev_close").isNull()),
        "ret",
        "debut",
    )
    daily_totals = theme_days(
        members,
        histories,
        F.sum("ret").alias("ret"),
        count_if("debut").alias("n_debuts"),
    )
    n_with_prior_close = zero_if_null(F.sum("n_debuts").over(before(by_date("theme"))))
    return daily_totals.select(
        "theme",
        "trade_date",
        (col("ret") / col("n_members")).alias("ret"),
        (n_with_prior_close == col("n_members")).alias("complete"),
    )


def find_first_complete_dates(members: DataFrame, closes: DataFrame) -> DataFrame:
    """Find each theme's earliest date on which every member has a prior close."""
    complete_date = when(col("complete"), col("trade_date"))
    completeness_stats = (
        compute_series_completeness(members, closes)
        .groupBy("theme")
        .agg(
            count("*").alias("n_dates"),
            count(complete_date).alias("n_complete"),
            F.min(complete_date).alias("first_complete"),
            min_by("ret", complete_date).alias("ret"),
        )
    )
    return (
        count_theme_members(members)
        .join(completeness_stats, "theme", "left")
        .fillna({"n_dates": 0, "n_complete": 0})
    )


def find_restatements(
    members: DataFrame, prices: DataFrame, tolerance: float = RESTATEMENT_TOLERANCE
) -> DataFrame:
    """Find theme days where the return based only on same-day deliveries differs from the final return.

    Both versions of the series are computed in a single pass over the feed.
    """
    is_on_time = utc_date("fetched_at") <= col("trade_date")
    closes = (
        filter_valid_prices(prices)
        .groupBy("code", "trade_date")
        .agg(
            latest_delivery()["close"].alias("close"),
            latest_delivery(is_on_time)["close"].alias("on_time_close"),
        )
    )
    on_time_close = col("on_time_close")
    prev_on_time_close = last(on_time_close, ignorenulls=True).over(
        before(by_date("code"))
    )
    on_time_ret = when(
        on_time_close.isNotNull(),
        zero_if_null(simple_return(on_time_close, prev_on_time_close)),
    )
    histories = pack_histories(
        daily_returns(closes).withColumn("on_time", on_time_ret), "ret", "on_time"
    )
    returns = theme_days(
        members, histories, F.sum("ret").alias("ret"), F.sum("on_time").alias("on_time")
    ).select(
        "theme",
        "trade_date",
        (col("on_time") / col("n_members")).alias("on_time_ret"),
        (col("ret") / col("n_members")).alias("final_ret"),
    )
    compared = returns.withColumn(
        "change", col("final_ret") - zero_if_null("on_time_ret")
    )
    return compared.filter(col("on_time_ret").isNull() | (F.abs("change") > tolerance))
