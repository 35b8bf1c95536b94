"""The dated holdings archive. The rows of one theme and date, a review, are its whole list from that date on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    months_between,
    posexplode,
    sequence,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    try_divide,
    when,
)

from basketworks.functions.dates import month_start
from basketworks.functions.returns import by_date, compound_return, zero_if_null, so_far
from basketworks.operators.histories import explode_members_by_theme
from basketworks.operators.prices import build_return_histories
from basketworks.operators.skew import filter_join, salted_join
from basketworks.operators.trading_calendar import get_date_bounds
from basketworks.workspace import materialize

UNKNOWN = "unknown"
# Sketches keep 2^14 hashes: counts are exact up to that many values, with a standard error of 0.8% beyond.
SKETCH_BITS = 14


def in_force(day: str = "trade_date") -> Column:
    """Whether a date lies from `valid_from` up to, but not including, `valid_to`, which may be open."""
    return (col(day) >= col("valid_from")) & (
        col("valid_to").isNull() | (col(day) < col("valid_to"))
    )


def explode_validity_days(lists: DataFrame, days: DataFrame) -> DataFrame:
    """Repeat each row for the `days` from its `valid_from` up to its `valid_to`, visiting only the months between."""
    calendar = days.groupBy(month_start("trade_date").alias("_month")).agg(
        collect_list("trade_date").alias("_days")
    )
    first, last = (lit(day).cast("date") for day in get_date_bounds(days, "trade_date"))
    since = month_start(greatest("valid_from", first))
    until = least("valid_to", last)
    n_later = months_between(month_start(until), since).cast("int")
    months = lists.filter(since <= until).withColumn(
        "_month", explode(sequence(lit(0), n_later))
    )
    dated = months.withColumn("_month", add_months(since, "_month")).join(
        broadcast(calendar), "_month"
    )
    return dated.select(*lists.columns, explode("_days").alias("trade_date")).filter(
        in_force()
    )


def reviews(holdings: DataFrame) -> DataFrame:
    """One row per theme and `last_update`, with its `prev_update` and `next_update`."""
    theme = by_date("theme", day="last_update")
    dates = holdings.select("theme", "last_update").distinct()
    return dates.withColumns(
        {
            "prev_update": lag("last_update").over(theme),
            "next_update": lead("last_update").over(theme),
        }
    )


def join_holdings_to_reviews(holdings: DataFrame) -> DataFrame:
    """The rows that have a code, each with the columns of its review. Repeated rows stay."""
    coded = holdings.filter(col("code").isNotNull())
    return salted_join(
        coded, reviews(holdings), ["theme", "last_update"], spread_by="code"
    )


def get_latest_members(holdings: DataFrame) -> DataFrame:
    """The distinct (theme, code) pairs of each theme's last list."""
    last_reviews = holdings.groupBy("theme").agg(
        F.max("last_update").alias("last_update")
    )
    last_lists = filter_join(
        holdings, last_reviews, ["theme", "last_update"], "code", "left_semi"
    )
    return last_lists.select("theme", "code").dropna().distinct()


def spells(holdings: DataFrame) -> DataFrame:
    """One row per unbroken run of reviews that list a stock: theme, code, valid_from, valid_to and n_reviews."""
    dates = sort_array(collect_set("last_update"))
    themes = (
        holdings.select("theme", "last_update")
        .distinct()
        .groupBy("theme")
        .agg(dates.alias("reviews"))
    )
    members = materialize(
        holdings.filter(col("code").isNotNull())
        .groupBy("theme", "code")
        .agg(dates.alias("listed"))
    )
    numbered = salted_join(members, themes, ["theme"], spread_by="code").withColumn(
        "listed",
        transform(
            "listed", lambda review: array_position("reviews", review).cast("int")
        ),
    )
    firsts = array_except("listed", transform("listed", lambda number: number + 1))
    lasts = array_except("listed", transform("listed", lambda number: number - 1))
    runs = numbered.select(
        "*", inline(arrays_zip(firsts, lasts)).alias("first", "last")
    )
    return runs.select(
        "theme",
        "code",
        get("reviews", col("first") - 1).alias("valid_from"),
        get("reviews", "last").alias("valid_to"),
        (col("last") - col("first") + 1).cast("long").alias("n_reviews"),
    )


def count_spell_changes(member_spells: DataFrame, key: str) -> DataFrame:
    """Per `key` (theme or code) and `last_update`, how many spells began (`n_added`) and ended (`n_removed`)."""
    edges = member_spells.select(
        key, posexplode(array("valid_from", "valid_to")).alias("is_end", "last_update")
    )
    dated = edges.filter(col("last_update").isNotNull()).groupBy(key, "last_update")
    return dated.agg(
        F.sum(1 - col("is_end")).alias("n_added"), F.sum("is_end").alias("n_removed")
    )


def _count_review_changes(holdings: DataFrame, member_spells: DataFrame) -> DataFrame:
    """`reviews` with `n_added`, `n_removed` and the resulting `n_members`."""
    changes = reviews(holdings).join(
        count_spell_changes(member_spells, "theme"), ["theme", "last_update"], "left"
    )
    n_members = F.sum(col("n_added") - col("n_removed")).over(
        so_far(by_date("theme", day="last_update"))
    )
    return changes.fillna({"n_added": 0, "n_removed": 0}).withColumn(
        "n_members", n_members
    )


def turnover(holdings: DataFrame) -> DataFrame:
    """The stocks added, removed and kept at every review but a theme's first, and the share that changed."""
    changes = _count_review_changes(holdings, spells(holdings)).filter(
        col("prev_update").isNotNull()
    )
    n_kept = col("n_members") - col("n_added")
    n_changed = col("n_added") + col("n_removed")
    return changes.select(
        "theme",
        "last_update",
        "prev_update",
        "n_added",
        "n_removed",
        n_kept.alias("n_kept"),
        zero_if_null(try_divide(n_changed, n_changed + 2 * n_kept)).alias("turnover"),
    )


def compare_member_histories(
    holdings: DataFrame, closes: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Each theme's equal-weighted return with the members in force each day, and with its last list throughout."""
    member_spells = materialize(spells(holdings).drop("n_reviews"))
    totals = explode_members_by_theme(
        member_spells, build_return_histories(closes)
    ).groupBy("theme", "trade_date")
    totals = totals.agg(
        F.sum(when(in_force(), col("ret"))).alias("total_in_force"),
        F.sum(when(col("valid_to").isNull(), col("ret"))).alias("total_latest"),
    )
    lists = _count_review_changes(holdings, member_spells).select(
        "theme",
        col("last_update").alias("valid_from"),
        col("next_update").alias("valid_to"),
        "n_members",
        max_by("n_members", "last_update")
        .over(Window.partitionBy("theme"))
        .alias("n_latest"),
    )
    days = explode_validity_days(lists, trading_days).join(
        totals, ["theme", "trade_date"], "left"
    )
    return days.groupBy("theme").agg(
        count("*").alias("n_days"),
        compound_return(zero_if_null(try_divide("total_in_force", "n_members"))).alias(
            "point_in_time_ret"
        ),
        compound_return(zero_if_null(try_divide("total_latest", "n_latest"))).alias(
            "latest_members_ret"
        ),
    )


def estimate_coverage(holdings: DataFrame) -> DataFrame:
    """Per sector and month, the row count and estimates of the distinct codes, themes and codes to date.

    The running count merges the monthly sketches, so the archive is read once.
    """

    def sketch(text: str) -> Column:
        # Sketches skip the empty string, which is a value like any other here.
        return theta_sketch_agg(concat(lit("="), text), SKETCH_BITS)

    months = holdings.fillna({"sector": UNKNOWN}).groupBy(
        "sector", month_start("last_update").alias("month_start")
    )
    sketched = months.agg(
        count("*").alias("n_rows"),
        sketch("code").alias("codes"),
        sketch("theme").alias("themes"),
    )
    codes_to_date = theta_union_agg("codes", SKETCH_BITS).over(
        so_far(by_date("sector", day="month_start"))
    )
    return sketched.select(
        "sector",
        "month_start",
        "n_rows",
        theta_sketch_estimate("codes").alias("n_codes"),
        theta_sketch_estimate("themes").alias("n_themes"),
        theta_sketch_estimate(codes_to_date).alias("n_codes_to_date"),
    )
