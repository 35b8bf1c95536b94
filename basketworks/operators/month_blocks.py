"""Series kept as one block per month, so that a correction of the past rewrites a block and not all that follows.

A theme's block holds its daily returns and their partial products since the start of that month, and nothing that
depends on another month. A cumulative return is put together when it is read: the product of the earlier months'
totals, times the partial product within its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    expr,
    first,
    flatten,
    get,
    inline,
    last,
    lit,
    max_by,
    product,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from basketworks.functions.dates import month_start
from basketworks.functions.returns import (
    before,
    by_date,
    cumulative,
    zero_if_null,
    simple_return,
)
from basketworks.operators import equal_weight
from basketworks.operators.prices import (
    collect_deliveries,
    build_return_histories,
    deduplicate_deliveries,
)
from basketworks.operators.skew import mark_bucketed, salted_join
from basketworks.workspace import materialize

STOCK_MONTH = ["code", "month_start"]
THEME_MONTH = ["theme", "month_start"]


def build_stock_blocks(closes: DataFrame) -> DataFrame:
    """Clean closes as one row per stock and month, with its `days` in order."""
    months = closes.repartition("code").groupBy(
        "code", month_start("trade_date").alias("month_start")
    )
    return months.agg(collect_deliveries().alias("days"))


def _block_daily_returns(days: str, base: str) -> Column:
    """The returns of a block's `days`, the first of them over the close `base`."""

    def dated_return(day: Column, number: Column) -> Column:
        previous = coalesce(get(days, number - 1)["close"], base)
        ret = zero_if_null(simple_return(day["close"], previous))
        return struct(day["trade_date"].alias("trade_date"), ret.alias("ret"))

    return transform(days, dated_return)


def merge_stock_blocks(
    arrived: DataFrame, stored: DataFrame, earlier: DataFrame
) -> DataFrame:
    """The blocks that the `arrived` ones create or change, with `last_close` and whether their returns `moved`.

    `stored` holds the same stocks' blocks from the first arriving month on, and `earlier` those before it. A month's
    first return rests on the last close before it, however old, so a block can change although nothing arrived for it.
    `moved` is false where the same closes were merely fetched again.
    """
    known = stored.select(
        *STOCK_MONTH,
        col("days").alias("old_days"),
        col("last_close").alias("old_close"),
    )
    bases = earlier.select(*STOCK_MONTH, col("last_close").alias("old_close"))
    parts = arrived.unionByName(known, allowMissingColumns=True).unionByName(
        bases, allowMissingColumns=True
    )
    # One shuffle serves both the merge and the window.
    present = [
        first(name, ignorenulls=True).alias(name)
        for name in ("days", "old_days", "old_close")
    ]
    paired = parts.repartition("code").groupBy(*STOCK_MONTH).agg(*present)
    # Each side is sorted and clean already, so only a block that has both is sorted and cleaned again.
    combined = paired.withColumn("both", sort_array(concat("days", "old_days")))
    merged = combined.withColumn(
        "days", coalesce(deduplicate_deliveries("both"), "days", "old_days")
    )
    months = merged.withColumn(
        "last_close", coalesce(try_element_at("days.close", lit(-1)), "old_close")
    )
    earlier_months = before(by_date("code", day="month_start"))
    based = months.withColumns(
        {
            "base": last("last_close", ignorenulls=True).over(earlier_months),
            "old_base": last("old_close", ignorenulls=True).over(earlier_months),
        }
    )
    moved = (
        when(expr("days <=> old_days AND base <=> old_base"), False)
        .when(col("old_days").isNull(), col("days").isNotNull())
        .otherwise(
            ~_block_daily_returns("days", "base").eqNullSafe(
                _block_daily_returns("old_days", "old_base")
            )
        )
    )
    changed = based.withColumn("moved", moved).filter(
        "days IS DISTINCT FROM old_days OR moved"
    )
    return changed.select(*STOCK_MONTH, "days", "last_close", "moved")


def _find_recompute_intervals(members: DataFrame, moved: DataFrame) -> DataFrame:
    """Each theme's runs of consecutive months in which a member has `moved`, from `valid_from` up to `valid_to`."""
    months = moved.groupBy("code").agg(collect_list("month_start").alias("months"))
    holders = salted_join(members, months, ["code"], spread_by="theme")
    touched = holders.select("theme", explode("months").alias("month_start"))
    due = touched.groupBy("theme").agg(
        sort_array(collect_set("month_start")).alias("starts")
    )
    ends = transform("starts", lambda start: add_months(start, 1))
    bounds = array_except("starts", ends).alias("valid_from"), array_except(
        ends, "starts"
    ).alias("valid_to")
    return due.select("theme", inline(arrays_zip(*bounds)))


def _build_block_histories(stocks: DataFrame) -> DataFrame:
    """The latest `version` of each stock's blocks, end to end, as one history of closes that joins leave in place.

    A block without `days` only lends its last close, as the base of the next return.
    """
    dates = coalesce("days.trade_date", array("month_start")).alias("trade_date")
    closes = coalesce("days.close", array("last_close")).alias("close")
    versions = stocks.select(
        *STOCK_MONTH, "version", struct(dates, closes).alias("block")
    ).repartition("code")
    current = versions.groupBy(*STOCK_MONTH).agg(
        max_by("block", "version").alias("block")
    )
    ordered = current.groupBy("code").agg(
        sort_array(collect_list("block")).alias("blocks")
    )
    histories = ordered.select(
        "code",
        *[flatten(f"blocks.{name}").alias(name) for name in ("trade_date", "close")],
    )
    return mark_bucketed(histories, "code")


def build_theme_blocks(
    members: DataFrame, moved: DataFrame, stocks: DataFrame
) -> DataFrame:
    """The equal-weighted block of every theme and month in which a member has `moved`, and of no other.

    `stocks` are the blocks up to the last such month, each with a `version`; those of other months need no `days`.
    A theme's `days` hold `trade_date`, `ret` and `month_to_date`.
    """
    spells = materialize(
        salted_join(
            members,
            _find_recompute_intervals(members, moved),
            ["theme"],
            spread_by="code",
        )
    )
    # A member's returns travel once for a run of months, and not in one row for each of them.
    days = equal_weight.theme_returns(
        spells, build_return_histories(_build_block_histories(stocks)), as_spells=True
    )
    dated = days.withColumn("month_start", month_start("trade_date"))
    compounded = dated.withColumn(
        "month_to_date", cumulative(col("ret"), by_date(*THEME_MONTH))
    )
    in_order = sort_array(collect_list(struct("trade_date", "ret", "month_to_date")))
    blocks = compounded.groupBy(*THEME_MONTH).agg(
        in_order.alias("days"), count("*").alias("n_days")
    )
    return blocks.withColumn("month_ret", element_at("days.month_to_date", -1))


def _prior_cumulative_growth() -> Column:
    earlier_months = before(by_date("theme", day="month_start"))
    return coalesce(product(1 + col("month_ret")).over(earlier_months), lit(1.0))


def build_monthly_series(blocks: DataFrame) -> DataFrame:
    """Theme blocks without their days, with the cumulative return `cum_ret` at the end of each month."""
    return blocks.drop("days").withColumn(
        "cum_ret", _prior_cumulative_growth() * (1 + col("month_ret")) - 1
    )


def build_daily_series(blocks: DataFrame, all_blocks: DataFrame) -> DataFrame:
    """The days of `blocks` with `ret` and `cum_ret`. Of `all_blocks`, which go back to the start, no day is read."""
    growth = all_blocks.select(*THEME_MONTH, _prior_cumulative_growth().alias("growth"))
    days = blocks.join(growth, THEME_MONTH).select("theme", "growth", inline("days"))
    cum_ret = col("growth") * (1 + col("month_to_date")) - 1
    return days.select("theme", "trade_date", "ret", cum_ret.alias("cum_ret"))
