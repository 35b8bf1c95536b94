"""Skill or luck: the rotation among rotations that draw their themes at random each month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from basketworks.functions.returns import by_date, cumulative, zero_if_null
from basketworks.operators.momentum import Rotation, SeriesHistory
from basketworks.operators.ranking import with_position
from basketworks.workspace import materialize

# By the Dvoretzky-Kiefer-Wolfowitz bound, a month's probabilities are off by 0.01 in one run of 200,000.
N_DRAWS = 1 << 16
EQUALITY_TOLERANCE = 1e-10
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def run_monte_carlo_test(history: SeriesHistory, n_draws: int = N_DRAWS) -> DataFrame:
    """At each month end but the first, the rotation's `cum_ret` and where it stands among random rotations.

    Each of those holds two different themes a month, all pairs equally likely. `p_value` is the share that did at least
    as well, and the `QUANTILES` are of their outcomes. Draws are hashes, so reruns agree; their number sets the
    precision and does not depend on the market. Fewer than two themes give no rows.
    """
    numbered = materialize(
        with_position(history.themes, [], ["theme"]).selectExpr(
            "theme", "position - 1 AS pick"
        )
    )
    n_themes = numbered.count()
    months = materialize(_collect_returns_by_month(history, numbered))
    month_numbers = lit(list(range(2, history.months.count() + 1))).cast("array<int>")
    draws = numbered.sparkSession.range(n_draws if n_themes > 1 else 0).withColumn(
        "month_no", explode(month_numbers)
    )

    def drawn(seed: int, n_choices: int) -> Column:
        return pmod(xxhash64("id", "month_no", lit(seed)), lit(max(n_choices, 1)))

    first = drawn(1, n_themes)
    for name, pick in (
        ("first", first),
        ("second", (first + 1 + drawn(2, n_themes - 1)) % max(n_themes, 1)),
    ):
        returns = months.withColumnRenamed("rets", name)
        draws = draws.withColumn("pick", pick).join(
            returns, ["month_no", "pick"], "left"
        )
    both = (coalesce(name, array()) for name in ("first", "second"))
    days = zip_with(*both, lambda a, b: 1 + (zero_if_null(a) + zero_if_null(b)) / 2)
    earned = draws.select(
        "id",
        "month_no",
        (aggregate(days, lit(1.0), lambda a, b: a * b) - 1).alias("ret"),
    )
    outcomes = earned.withColumn(
        "outcome", cumulative(col("ret"), by_date("id", day="month_no"))
    )

    actual = (
        Rotation(history).daily_returns().filter("trade_date = month_end").drop("ret")
    )
    as_good = col("outcome") >= col("cum_ret") - EQUALITY_TOLERANCE
    quantiles = [
        expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY outcome) AS {p}")
        for p, q in QUANTILES.items()
    ]
    by_month = outcomes.join(broadcast(actual), "month_no").groupBy(
        "month_end", "cum_ret"
    )
    return by_month.agg(avg(as_good.cast("double")).alias("p_value"), *quantiles)


def _collect_returns_by_month(history: SeriesHistory, numbered: DataFrame) -> DataFrame:
    """Per theme and month, its return on each of the month's dates as `rets`; null where it has no row."""
    calendar = history.days.groupBy("month_no").agg(
        sort_array(collect_list("trade_date")).alias("dates")
    )
    days = history.series.join(broadcast(history.days), "trade_date").groupBy(
        "theme", "month_no"
    )
    months = days.agg(
        map_from_entries(collect_list(struct("trade_date", "ret"))).alias("by_date")
    )
    rets = transform("dates", lambda day: try_element_at("by_date", day))
    dated = months.join(broadcast(calendar), "month_no").join(numbered, "theme")
    return dated.select("month_no", "pick", rets.alias("rets"))
