"""A few members, with weights, that follow a whole theme.

Weights add up to 1, so a basket's deviation from its theme is the weighted sum of its members' own deviations. The
search starts from the members that are closest alone, and adds or swaps one stock at a time while the error falls.

A wide theme is searched as a tournament. Each group of its members sends on its best basket and its closest stocks,
until one group is left; no task ever holds more than a group.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from basketworks.functions.returns import COMPARISON_DECIMALS
from basketworks.operators import equal_weight
from basketworks.operators.histories import pack_histories
from basketworks.operators.membership import count_theme_members
from basketworks.operators.skew import salted_join, spread
from basketworks.sources.schemas import DOUBLE, STRINGS, columns
from basketworks.workspace import materialize_table

DEFAULT_BASKET_SIZE = 5
MAX_BASKET_SIZE = 12
# A group has about this many times as many members as it sends on.
ELIMINATION_FACTOR = 50
_RIDGE, _LEAST_GAIN = 1e-12, 1e-9
_BASKET_SCHEMA = columns(
    codes=STRINGS,
    weights=ArrayType(DOUBLE),
    tracking_error=DOUBLE,
    baseline_error=DOUBLE,
    closest=STRINGS,
)


def build_replicating_baskets(
    members: DataFrame,
    histories: DataFrame,
    n_stocks: int = DEFAULT_BASKET_SIZE,
    elimination: int = ELIMINATION_FACTOR,
) -> DataFrame:
    """Per theme with a price: `n_members`, up to `n_stocks` sorted `codes` and their positive `weights`.

    `tracking_error` is the root mean square of the basket's daily lead over the theme. `baseline_error` is that of
    equal weights on the closest members, and is never lower. A member's return is 0 on the dates its history lacks.
    """
    if not 1 <= n_stocks <= MAX_BASKET_SIZE or elimination < 2:
        raise ValueError(
            f"a basket has from 1 to {MAX_BASKET_SIZE} stocks, and a group must eliminate at least half"
        )
    histories = materialize_table(histories)
    sizes = count_theme_members(members).withColumn(
        "n_groups", ceil(col("n_members") / (2 * n_stocks * elimination))
    )
    themes = materialize_table(
        pack_histories(
            equal_weight.theme_returns(members, histories), "ret", key="theme"
        ).join(sizes, "theme")
    )
    entrants, winners = members, None
    while True:
        played = materialize_table(
            _run_elimination_round(themes, entrants, histories, n_stocks)
        )
        final = played.where("n_groups = 1").drop("n_groups", "closest")
        winners = final if winners is None else winners.unionByName(final)
        themes = themes.where("n_groups > 1").withColumn(
            "n_groups", ceil(col("n_groups") / elimination)
        )
        if themes.isEmpty():
            return winners
        entrants = played.where("n_groups > 1").selectExpr(
            "theme", "explode(array_union(codes, closest)) AS code"
        )


def _run_elimination_round(
    themes: DataFrame, entrants: DataFrame, histories: DataFrame, n_stocks: int
) -> DataFrame:
    sized = salted_join(
        entrants, themes.select("theme", "n_groups"), ["theme"], spread_by="code"
    )
    drawn = sized.select(
        "theme", "code", pmod(xxhash64("code"), "n_groups").alias("group")
    )
    described = salted_join(
        materialize_table(drawn), histories, ["code"], spread_by="theme", how="left"
    )
    stocks = sort_array(collect_list(struct("code", "trade_date", "ret"))).alias(
        "stocks"
    )
    groups = spread(described, "theme", "group").groupBy("theme", "group").agg(stocks)
    tasks = groups.join(
        themes.withColumn("group", expr("explode(sequence(0, n_groups - 1))")),
        ["theme", "group"],
    )
    return tasks.withColumn("basket", _basket_search_column(n_stocks)).select(
        "theme", "n_members", "n_groups", "basket.*"
    )


def _basket_search_column(n_stocks: int) -> Column:
    arrow_type = to_arrow_type(_BASKET_SCHEMA)

    @arrow_udf(_BASKET_SCHEMA)
    def search(dates: pa.Array, returns: pa.Array, stocks: pa.Array) -> pa.Array:
        groups = (
            [column.values for column in group]
            for group in zip(dates, returns, stocks, strict=True)
        )
        return pa.array(
            [_search_group(*group, n_stocks) for group in groups], arrow_type
        )

    return search.asNondeterministic()("trade_date", "ret", "stocks")


def _search_group(
    dates: pa.Array, target: pa.Array, stocks: pa.StructArray, n_stocks: int
) -> tuple:
    codes, own_dates, returns = stocks.flatten()
    gaps = np.tile(-target.to_numpy(), (len(stocks), 1))
    owners = np.repeat(
        np.arange(len(stocks)), returns.value_lengths().fill_null(0).to_numpy()
    )
    days = np.searchsorted(
        *(each.cast(pa.int32()).to_numpy() for each in (dates, own_dates.flatten()))
    )
    gaps[owners, days] += returns.flatten().to_numpy()

    def error(deviation: np.ndarray) -> np.ndarray:
        return np.sqrt(np.mean(deviation**2, axis=-1))

    closest = np.argsort(error(gaps).round(COMPARISON_DECIMALS), kind="stable")[
        :n_stocks
    ]
    chosen, weights = find_best_basket(gaps @ gaps.T, closest.tolist(), n_stocks)
    errors = float(error(weights @ gaps[chosen])), float(
        error(gaps[closest].mean(axis=0))
    )
    return (
        codes.take(chosen).to_pylist(),
        weights.tolist(),
        *errors,
        codes.take(closest).to_pylist(),
    )


def find_best_basket(
    products: np.ndarray, start: list[int], n_stocks: int
) -> tuple[list[int], np.ndarray]:
    """The sorted stocks and weights that a local search from `start` ends at, given their deviations' dot products."""
    subsets = (
        np.array(list(combinations(start, size))) for size in range(1, len(start) + 1)
    )
    loss, chosen, weights = min(
        _select_min_loss_basket(products, baskets) for baskets in subsets
    )
    while len(others := np.setdiff1d(np.arange(len(products)), chosen)):
        kept = [
            *combinations(chosen, len(chosen) - 1),
            *[chosen] * (len(chosen) < n_stocks),
        ]
        moves = (
            np.column_stack([np.tile(np.array(rest, int), (len(others), 1)), others])
            for rest in kept
        )
        if (
            best := min(_select_min_loss_basket(products, baskets) for baskets in moves)
        )[0] >= loss * (1 - _LEAST_GAIN):
            break
        loss, chosen, weights = best
    return chosen, np.array(weights)


def _select_min_loss_basket(
    products: np.ndarray, baskets: np.ndarray
) -> tuple[float, list[int], list[float]]:
    """Among baskets of one size whose optimal weights are all positive, the least loss with its stocks and weights."""
    baskets = np.sort(baskets, axis=1)
    blocks = products[baskets[:, :, None], baskets[:, None, :]]
    size = baskets.shape[1]
    scale = np.trace(blocks, axis1=1, axis2=2).clip(np.finfo(float).tiny)[:, None, None]
    weights = np.linalg.solve(
        blocks / scale + _RIDGE * np.eye(size), np.ones((len(baskets), size, 1))
    )[..., 0]
    weights /= weights.sum(axis=1, keepdims=True)
    losses = np.where(
        (weights > 0).all(axis=1),
        np.einsum("bi,bij,bj->b", weights, blocks, weights).clip(0),
        np.inf,
    )
    best = losses.argmin()
    return losses[best], baskets[best].tolist(), weights[best].tolist()
