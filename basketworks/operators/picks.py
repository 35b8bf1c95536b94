"""Select each theme's top-performing members by month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from basketworks.functions.dates import month_start
from basketworks.functions.returns import (
    by_date,
    cumulative,
    zero_if_null,
    round_for_display,
    simple_return,
)
from basketworks.operators.histories import (
    explode_members_by_theme,
    pack_histories,
    materialize_unless_bucketed,
)
from basketworks.operators.membership import with_listing
from basketworks.operators.ranking import (
    get_top_rank_candidates,
    top_n_per_group,
    selection_flag,
    filter_top_ranked,
    with_average_rank,
)
from basketworks.operators.skew import salted_join
from basketworks.workspace import materialize

N_PICKS = 5
BUFFER_RANK = 10
THEME_MONTH_KEYS = ["theme", "month_end"]
PICK_LISTS_SCHEMA = "array<array<struct<position: int, code: string, ret: double, month_end: date, months_held: int>>>"


def get_month_end_closes(members: DataFrame, month_closes: DataFrame) -> DataFrame:
    """Return each member's `close` on every `month_end` of its theme, with `prev_month_end` and `prev_close`.

    A theme's month end is the last date in the month on which any member has a close. Closes are not forward-filled:
    a member without a close on that exact date gets null for the month.
    """
    histories = materialize_unless_bucketed(pack_histories(month_closes, "close"))
    month_ends = explode_members_by_theme(members, histories.drop("close")).groupBy(
        "theme", month_start("trade_date")
    )
    month_ends = month_ends.agg(F.max("trade_date").alias("trade_date"))
    calendars = materialize(
        pack_histories(month_ends, key="theme").withColumnRenamed(
            "trade_date", "month_ends"
        )
    )
    close_lookup = histories.select(
        "code", map_from_arrays("trade_date", "close").alias("close_on")
    )

    with_calendar = salted_join(members, calendars, ["theme"], spread_by="code")
    with_closes = salted_join(
        with_calendar, close_lookup, ["code"], spread_by="theme", how="left"
    )
    member_months = with_closes.select(
        "*", posexplode("month_ends").alias("offset", "month_end")
    )
    prev_month_end = get("month_ends", col("offset") - 1)
    return member_months.select(
        *THEME_MONTH_KEYS,
        "code",
        try_element_at("close_on", "month_end").alias("close"),
        prev_month_end.alias("prev_month_end"),
        try_element_at("close_on", prev_month_end).alias("prev_close"),
    )


def monthly_returns(members: DataFrame, month_closes: DataFrame) -> DataFrame:
    """Add `ret` to the output of `get_month_end_closes`, excluding each theme's first month.

    A missing close results in a zero return for both that month and the next.
    """
    member_months = get_month_end_closes(members, month_closes).filter(
        col("prev_month_end").isNotNull()
    )
    return member_months.withColumn(
        "ret", zero_if_null(simple_return(col("close"), col("prev_close")))
    )


def rank_members(monthly: DataFrame, n_picks: int = N_PICKS) -> DataFrame:
    """Compute each member's average rank within its theme and month, and flag the picks as `selected`."""
    returns = monthly.select(*THEME_MONTH_KEYS, "code", "close", "ret")
    ranked = with_average_rank(
        returns, THEME_MONTH_KEYS, col("ret"), spread_by="code"
    ).drop("group_size")
    return ranked.withColumn("selected", selection_flag(col("avg_rank"), n_picks))


def top_picks(monthly: DataFrame, n_picks: int = N_PICKS) -> DataFrame:
    """Return members ranked `n_picks` or better, numbered by `position`. Ties can yield more or fewer picks."""
    picks = filter_top_ranked(monthly, THEME_MONTH_KEYS, "ret", "code", n_picks)
    return picks.select(*THEME_MONTH_KEYS, "position", "code", "ret")


def build_picks_report(
    monthly: DataFrame, listing: DataFrame, n_picks: int = N_PICKS
) -> DataFrame:
    """Build a report of `top_picks` with company names. Returns are rounded after ranking."""
    with_names = with_listing(materialize(top_picks(monthly, n_picks)), listing, "name")
    return with_names.select(
        *THEME_MONTH_KEYS,
        "position",
        "code",
        "name",
        round_for_display(col("ret")).alias("ret"),
    )


def build_leaderboards(monthly: DataFrame, n_picks: int = N_PICKS) -> DataFrame:
    """Collect `top_picks` into a `leaders` array per theme and month; it is empty if a large tie leaves no picks."""
    leader = when(col("avg_rank") <= n_picks, struct("position", "code", "ret"))
    grouped = get_top_rank_candidates(
        monthly, THEME_MONTH_KEYS, "ret", "code", n_picks
    ).groupBy(*THEME_MONTH_KEYS)
    return grouped.agg(sort_array(collect_list(leader)).alias("leaders"))


def compute_pick_forward_returns(
    monthly: DataFrame, n_picks: int = N_PICKS
) -> DataFrame:
    """Compute monthly returns for the prior month's picks, weighted 1 / `n_picks` each, and the mean of all members."""
    monthly = materialize(
        monthly.select(*THEME_MONTH_KEYS, "prev_month_end", "code", "ret")
    )
    prev_picks = top_picks(monthly, n_picks).select(
        "theme", col("month_end").alias("prev_month_end"), "code"
    )
    flagged = monthly.join(
        prev_picks.withColumn("picked", lit(True)), prev_picks.columns, "left"
    )
    theme_months = flagged.groupBy(*THEME_MONTH_KEYS).agg(
        count("picked").alias("n_picks"),
        (zero_if_null(F.sum(when(col("picked"), col("ret")))) / n_picks).alias(
            "picks_ret"
        ),
        avg("ret").alias("members_ret"),
    )
    theme_window = by_date("theme", day="month_end")
    forward_returns = theme_months.withColumn(
        "month_no", row_number().over(theme_window)
    ).filter(col("month_no") > 1)
    return forward_returns.drop("month_no").withColumns(
        {
            "picks_cum_ret": cumulative(col("picks_ret"), theme_window),
            "members_cum_ret": cumulative(col("members_ret"), theme_window),
        }
    )


def select_buffered_picks(
    monthly: DataFrame, n_picks: int = N_PICKS, keep_within: int = BUFFER_RANK
) -> DataFrame:
    """Select picks with a rank buffer to reduce turnover.

    A pick is retained while its position is `keep_within` or better, and the top remaining members fill open slots.
    Only those positions are eligible, so each theme's history is aggregated in one row regardless of member count.
    """
    if keep_within < n_picks:
        raise ValueError("keep_within must be at least n_picks")

    def append_month_picks(acc: Column, candidates: Column) -> Column:
        prev_picks = try_element_at(acc, lit(-1))
        months_held_by_code = map_from_arrays(
            prev_picks["code"], prev_picks["months_held"]
        )
        with_months_held = transform(
            candidates,
            lambda c: c.withField(
                "months_held",
                zero_if_null(try_element_at(months_held_by_code, c["code"])) + 1,
            ),
        )
        retained = F.filter(with_months_held, lambda c: c["months_held"] > 1)
        new_candidates = F.filter(with_months_held, lambda c: c["months_held"] == 1)
        return concat(acc, array(F.slice(concat(retained, new_candidates), 1, n_picks)))

    top_members = top_n_per_group(
        monthly, THEME_MONTH_KEYS, [desc("ret"), "code"], keep_within
    )
    sorted_candidates = sort_array(
        collect_list(struct("position", "code", "ret", "month_end"))
    )
    monthly_candidates = top_members.groupBy(*THEME_MONTH_KEYS).agg(
        sorted_candidates.alias("in_reach")
    )
    history = sort_array(collect_list(struct("month_end", "in_reach")))
    theme_histories = monthly_candidates.groupBy("theme").agg(history.alias("months"))
    pick_lists = aggregate(
        "months.in_reach", array().cast(PICK_LISTS_SCHEMA), append_month_picks
    )
    picks = theme_histories.select("theme", inline(flatten(pick_lists)))
    return picks.select(*THEME_MONTH_KEYS, "code", "position", "ret", "months_held")
