"""Invariants that must hold on any data, checked on the edge-case dataset."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketworks.plans import baskets, leaders, rotation, weights
from tests.builders import make_edge_case_tables, day, write_market_data
from tests.compare import assert_same_table


def write_scaled_market(output_dir, scale_fn) -> str:
    """Write the edge-case dataset with every close multiplied by scale_fn(code, date)."""
    tables = make_edge_case_tables()
    prices = [
        (*row[:5], row[5] and row[5] * scale_fn(*row[:2]), *row[6:])
        for row in tables["prices"]
    ]
    return write_market_data(output_dir, **tables | {"prices": prices})


def test_series_are_invariant_to_row_order_and_duplicates(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    rng = random.Random(2)
    for name in ("prices", "members", "holdings", "market_snapshots"):
        tables[name] = rng.sample(tables[name] * 2, 2 * len(tables[name]))
    shuffled_dir = write_market_data(tmp_path, **tables)
    for report in (baskets.equal_weighted_series, weights.cap_weighted_series):
        assert_same_table(report(spark, shuffled_dir), report(spark, awkward_dir))


def test_series_are_invariant_to_price_scaling(spark, awkward_dir, tmp_path):
    rescaled_dir = write_scaled_market(tmp_path, lambda code, _: 1 + int(code) % 7)
    assert_same_table(
        *(
            baskets.equal_weighted_series(spark, data_dir)
            for data_dir in (rescaled_dir, awkward_dir)
        )
    )


def test_monthly_holdings_have_no_lookahead_bias(spark, awkward_dir, tmp_path):
    shocked_dir = write_scaled_market(
        tmp_path,
        lambda code, date: 1 + int(code) % 7 if date >= day("2021-08-01") else 1,
    )
    selection_columns = {
        rotation.momentum_signal: ["theme", "held"],
        rotation.walk_forward_momentum: ["lookback", "top_n"],
        leaders.top_picks_follow_through: ["theme", "n_picks"],
    }
    for report, columns in selection_columns.items():
        results = [
            report(spark, data_dir).select("month_end", *columns)
            for data_dir in (shocked_dir, awkward_dir)
        ]
        assert_same_table(
            *(result.filter("month_end < '2021-09-01'") for result in results)
        )


def test_weights_sum_to_one(spark, awkward_dir):
    for report in (weights.cap_weights, weights.ceiling_weights):
        totals = (
            report(spark, awkward_dir)
            .groupBy("theme", "trade_date")
            .agg(F.sum("weight").alias("total"))
        )
        assert totals.agg(F.max(F.abs(col("total") - 1))).first()[0] < 1e-12
