"""Daily performance metrics for the members of each theme."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    flatten,
    floor,
    get,
    getbit,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
    when,
)

from basketworks.functions.returns import before, by_date, zero_if_null, simple_return
from basketworks.operators.histories import (
    member_histories,
    pack_histories,
    materialize_unless_bucketed,
)
from basketworks.operators.prices import daily_returns, build_return_histories
from basketworks.operators.ranking import with_position
from basketworks.operators.skew import salted_join, spread
from basketworks.operators.timelines import date_at, pack_timelines, asof_slot, value_at
from basketworks.workspace import materialize

BREADTH_COUNTS = ("n_active", "n_up", "n_down", "n_new_high")
SLICE_DAY_SCHEMA = """theme string, slice int, n_slices int, trade_date date, n_active long, n_up long, n_down long,
               n_new_high long, lower double, upper double, rets array<double>"""
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Maximum rank error of an approximate quantile, as a fraction of the value count.
QUANTILE_RANK_ERROR = 0.001


def _collect_theme_dates(members: DataFrame, timelines: DataFrame) -> DataFrame:
    """Return each theme's `dates`: the sorted array of dates on which any member has a close.

    Each stock's dates are encoded as a bitmap with 64 calendar days per word, so tasks can pre-aggregate them by
    theme with a bitwise OR.
    """
    days = timelines.select("code", explode("timeline.dates").alias("day")).withColumn(
        "day", unix_date("day")
    )
    day_bits = days.selectExpr(
        "code", "shiftright(day, 6) AS word", "shiftleft(1L, day & 63) AS bits"
    )
    merged_bits = bit_or("bits").alias("bits")
    member_bitmaps = salted_join(
        members.select("theme", "code"),
        day_bits.groupBy("code", "word").agg(merged_bits),
        ["code"],
        "theme",
    )
    set_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit("bits", bit) == 1)
    dates = transform(set_bits, lambda bit: date_from_unix_date(col("word") * 64 + bit))
    dates_by_word = (
        member_bitmaps.groupBy("theme", "word")
        .agg(merged_bits)
        .select("theme", dates.alias("dates"))
    )
    return dates_by_word.groupBy("theme").agg(
        sort_array(flatten(collect_list("dates"))).alias("dates")
    )


def build_aligned_panel(
    members: DataFrame, closes: DataFrame, gather_by: Sequence[str] = ()
) -> DataFrame:
    """Build a panel with one row per member and theme date, forward-filling missing closes.

    Adds `trade_date`, that day's `close`, `filled_close` and its source date `filled_from`, and `ret` and `cum_ret`,
    which are 0 until the member's first close. The panel is the largest table here, so it is never shuffled or sorted:
    each member is joined to its theme's dates and its own history, and each date is looked up in constant time. Rows
    are generated across all tasks, with members that share `gather_by` values colocated in one partition.
    """
    timelines = materialize_unless_bucketed(pack_timelines(closes, "code", "close"))
    with_dates = salted_join(
        members,
        materialize(_collect_theme_dates(members, timelines)),
        ["theme"],
        spread_by="code",
    )
    with_timelines = salted_join(
        with_dates,
        timelines,
        ["code"],
        spread_by="theme",
        how="left",
        expands=not gather_by,
    )
    if gather_by:
        with_timelines = spread(with_timelines, *gather_by)
    member_days = with_timelines.withColumn("trade_date", explode("dates")).withColumn(
        "slot", asof_slot("trade_date")
    )

    slot = col("slot")
    close = when(date_at(slot) == col("trade_date"), value_at(slot))
    return member_days.select(
        *members.columns,
        "trade_date",
        close.alias("close"),
        value_at(slot).alias("filled_close"),
        date_at(slot).alias("filled_from"),
        zero_if_null(simple_return(close, value_at(slot - 1))).alias("ret"),
        zero_if_null(simple_return(value_at(slot), value_at(0))).alias("cum_ret"),
    )


def compute_breadth(members: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute active, advancing, declining and new-high member counts and the exact median return per theme and date.

    Single-slice themes are fully aggregated in one task. For multi-slice themes, the slices' middle values bound the
    median, so only the few returns within those bounds are ranked across tasks.
    """
    close = col("close")
    day_keys = ["theme", "trade_date"]
    returns = daily_returns(closes).withColumn(
        "new_high", close > F.max(close).over(before(by_date("code")))
    )
    histories = member_histories(
        members,
        pack_histories(
            returns.filter(col("prev_close").isNotNull()), "ret", "new_high"
        ),
    )
    slice_stats = materialize(
        histories.groupBy("theme", "slice").applyInArrow(
            _aggregate_slice_by_date, SLICE_DAY_SCHEMA
        )
    )
    median = (col("lower") + col("upper")) / 2
    single_slice = slice_stats.filter("n_slices = 1").select(
        *day_keys, *BREADTH_COUNTS, median.alias("median_ret")
    )
    multi_slice = slice_stats.filter("n_slices > 1")
    totals = multi_slice.groupBy(*day_keys).agg(
        *[F.sum(name).alias(name) for name in BREADTH_COUNTS],
        F.min("lower").alias("low"),
        F.max("upper").alias("high"),
    )
    candidates = salted_join(
        multi_slice.select(*day_keys, "slice", "rets"),
        totals,
        day_keys,
        spread_by="slice",
    ).select(
        *day_keys,
        *BREADTH_COUNTS,
        "slice",
        size(F.filter("rets", lambda ret: ret < col("low"))).alias("n_below"),
        F.filter("rets", lambda ret: ret.between(col("low"), col("high"))).alias(
            "rets"
        ),
    )
    candidates = materialize(candidates)
    rank_offsets = candidates.groupBy(*day_keys, *BREADTH_COUNTS).agg(
        F.sum("n_below").alias("n_below")
    )
    candidate_returns = candidates.select(
        *day_keys, "slice", posexplode("rets").alias("offset", "ret")
    )
    ranked = salted_join(
        with_position(candidate_returns, day_keys, ["ret", "slice", "offset"]),
        rank_offsets,
        day_keys,
        spread_by="position",
    )
    median_rows = ranked.filter(
        (col("n_below") + col("position")).between(*_median_positions(col("n_active")))
    )
    return single_slice.unionByName(
        median_rows.groupBy(*day_keys, *BREADTH_COUNTS).agg(
            avg("ret").alias("median_ret")
        )
    )


def _aggregate_slice_by_date(histories: pa.Table) -> pa.Table:
    """Aggregate one slice's member histories by date. Individual returns are retained only for multi-slice themes."""
    dates, rets, new_highs = (
        pc.list_flatten(histories[name]).to_numpy()
        for name in ("trade_date", "ret", "new_high")
    )
    order = np.lexsort((rets, dates.view(np.int64)))
    dates = dates[order]
    rets = rets[order]
    new_highs = new_highs[order]
    offsets = np.flatnonzero(np.r_[True, dates[1:] != dates[:-1], True])
    starts, sizes = offsets[:-1], np.diff(offsets)
    slice_columns = {
        name: pa.repeat(histories[name][0], len(starts))
        for name in ("theme", "slice", "n_slices")
    }
    flags = {"n_up": rets > 0, "n_down": rets < 0, "n_new_high": new_highs}
    rets_by_date = pa.ListArray.from_arrays(offsets, rets)
    is_multi_slice = histories["n_slices"][0].as_py() > 1
    return pa.table(
        {
            **slice_columns,
            "trade_date": dates[starts],
            "n_active": sizes,
            **{
                name: np.add.reduceat(flag, starts, dtype=np.int64)
                for name, flag in flags.items()
            },
            "lower": rets[starts + (sizes - 1) // 2],
            "upper": rets[starts + sizes // 2],
            "rets": (
                rets_by_date
                if is_multi_slice
                else pa.nulls(len(rets_by_date), rets_by_date.type)
            ),
        }
    )


def _median_positions(n: Column) -> tuple[Column, Column]:
    """Return the two 1-based middle positions of `n` sorted values. They are equal when `n` is odd."""
    return floor((n + 1) / 2), floor(n / 2) + 1


def compute_return_quantiles(members: DataFrame, closes: DataFrame) -> DataFrame:
    """Count each theme's daily member returns exactly and approximate their quantiles with a mergeable sketch."""
    histories = build_return_histories(closes).select(
        "code", F.slice("ret", 2, size("ret")).alias("ret")
    )
    returns = member_histories(members, histories).select(
        "theme", explode("ret").alias("ret")
    )
    approx_quantiles = percentile_approx(
        "ret", list(QUANTILES.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    quantile_columns = [
        get(approx_quantiles, i).alias(name) for i, name in enumerate(QUANTILES)
    ]
    return returns.groupBy("theme").agg(
        count("*").alias("n_returns"), *quantile_columns
    )
