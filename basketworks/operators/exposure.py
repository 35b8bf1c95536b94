"""Sector exposure, concentration and liquidity of cap-weighted themes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    nullif,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from basketworks.functions.dates import month_start
from basketworks.functions.returns import by_date, zero_if_null
from basketworks.operators.cap_weight import (
    RETURN_VALUE_COLUMNS,
    STOCK_DAY_KEYS,
    THEME_DAY_KEYS,
    deduplicate_reports,
    expand_member_days,
    total,
    get_valid_reports,
)
from basketworks.operators.documents import BLANK_CELL
from basketworks.operators.histories import pack_histories
from basketworks.operators.holdings import (
    UNKNOWN,
    explode_validity_days,
    join_holdings_to_reviews,
)
from basketworks.operators.membership import with_listing
from basketworks.operators.ranking import top_n_per_group
from basketworks.operators.skew import lookup_join, salted_join, spread
from basketworks.operators.trading_calendar import filter_to_days
from basketworks.workspace import materialize

MAX_WEIGHT = 0.25
SURGE_BASELINE_DAYS = 20
# Wide enough to sum bigint market caps without overflow or precision loss.
MARKET_CAP_DECIMAL_TYPE = "decimal(38, 0)"


def _top_n_by_market_cap(members: DataFrame, n: int) -> DataFrame:
    """Return the top `n` members by market cap per theme and date."""
    return top_n_per_group(members, THEME_DAY_KEYS, [desc("market_cap"), "code"], n)


def compute_concentration(
    spells: DataFrame, snapshots: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Compute the largest member's weight, the top-five weight and the effective member count per theme and date.

    A single pass computes partial sums and the five largest members for each theme slice; the slices are then merged.
    """
    members = expand_member_days(
        spells, pack_histories(get_valid_reports(snapshots, trading_days), "market_cap")
    )
    cap = col("market_cap").cast("double")
    sort_key = struct((-col("market_cap")).alias("minus_cap"), "code")
    slice_stats = members.groupBy(*THEME_DAY_KEYS, "slice").agg(
        count("*").alias("n_members"),
        F.sum(cap).alias("cap"),
        F.sum(cap * cap).alias("squares"),
        F.slice(sort_array(collect_list(sort_key)), 1, 5).alias("leaders"),
    )
    theme_cap = F.sum("cap")
    top5_members = F.slice(sort_array(flatten(collect_list("leaders"))), 1, 5)
    top5_cap = aggregate(
        top5_members, lit(0.0), lambda acc, member: acc - member["minus_cap"]
    )
    return slice_stats.groupBy(*THEME_DAY_KEYS).agg(
        F.sum("n_members").alias("n_members"),
        top5_members[0]["code"].alias("top_code"),
        (-top5_members[0]["minus_cap"] / theme_cap).alias("top_weight"),
        (top5_cap / theme_cap).alias("top5_weight"),
        (theme_cap * theme_cap / F.sum("squares")).alias("effective_members"),
    )


def compute_capped_weights(
    spells: DataFrame,
    snapshots: DataFrame,
    days: DataFrame,
    ceiling: float = MAX_WEIGHT,
) -> DataFrame:
    """Compute market-cap weights on `days`, capped at `ceiling` (equal weights if a theme has too few members).

    Excess weight is redistributed pro rata to the other members. With the k largest members capped, the rest get
    (1 - k x ceiling) / (their total market cap) per unit of market cap, and the correct k maximizes this rate.
    Only k < 1 / ceiling needs to be evaluated, which avoids iteration and a full sort of each theme.
    """
    if not 0 < ceiling <= 1:
        raise ValueError("the ceiling must lie above 0 and at most at 1")
    members = expand_member_days(
        spells, pack_histories(get_valid_reports(snapshots, days), "market_cap")
    )
    members = materialize(members.select(*THEME_DAY_KEYS, "code", "market_cap"))
    exact_cap_sum = F.sum(col("market_cap").cast(MARKET_CAP_DECIMAL_TYPE))
    theme_totals = members.groupBy(*THEME_DAY_KEYS).agg(
        exact_cap_sum.alias("theme_cap"),
        greatest(lit(ceiling), 1 / count("*")).alias("ceiling"),
    )
    preceding_cap = exact_cap_sum.over(by_date(*THEME_DAY_KEYS, day="position")) - col(
        "market_cap"
    )
    candidates = (
        _top_n_by_market_cap(members, math.ceil(1 / ceiling))
        .withColumn("larger_cap", preceding_cap)
        .join(theme_totals, THEME_DAY_KEYS)
    )
    remaining_weight = 1 - (col("position") - 1) * col("ceiling")
    remaining_cap = (col("theme_cap") - col("larger_cap")).cast("double")
    rates = candidates.groupBy(*THEME_DAY_KEYS, "theme_cap", "ceiling").agg(
        F.max(remaining_weight / remaining_cap).alias("rate")
    )
    return salted_join(members, rates, THEME_DAY_KEYS, spread_by="code").select(
        *THEME_DAY_KEYS,
        "code",
        (col("market_cap") / col("theme_cap").cast("double")).alias("raw_weight"),
        least("ceiling", col("rate") * col("market_cap")).alias("weight"),
    )


def compute_sector_weights(
    holdings: DataFrame, snapshots: DataFrame, days: DataFrame
) -> DataFrame:
    """Compute each theme's weights on `days` by sector and industry group, with a subtotal row per sector."""

    def normalize_label(name: str) -> Column:
        return coalesce(nullif(col(name), lit(BLANK_CELL)), lit(UNKNOWN)).alias(name)

    labels = F.min(struct(normalize_label("sector"), normalize_label("industry_group")))
    labelled_holdings = holdings.groupBy("theme", "last_update", "code").agg(
        labels.alias("labels")
    )
    holding_intervals = join_holdings_to_reviews(labelled_holdings).select(
        "theme",
        "code",
        "labels.*",
        col("last_update").alias("valid_from"),
        col("next_update").alias("valid_to"),
    )
    market_caps = get_valid_reports(snapshots, days).select(
        *STOCK_DAY_KEYS, "market_cap"
    )
    members = salted_join(
        explode_validity_days(materialize(holding_intervals), days),
        market_caps,
        STOCK_DAY_KEYS,
        spread_by="theme",
    )
    sector_keys = [*THEME_DAY_KEYS, "sector"]
    rollup = members.groupingSets(
        [[*sector_keys, "industry_group"], sector_keys, THEME_DAY_KEYS],
        *sector_keys,
        "industry_group",
    )
    rollup = materialize(
        rollup.agg(count("*").alias("n_members"), total("market_cap").alias("cap"))
    )
    theme_totals = rollup.filter(col("sector").isNull()).select(
        *THEME_DAY_KEYS, col("cap").alias("theme_cap")
    )
    sector_breakdown = rollup.filter(col("sector").isNotNull()).join(
        theme_totals, THEME_DAY_KEYS
    )
    return sector_breakdown.select(
        *sector_keys,
        coalesce("industry_group", lit("")).alias("industry_group"),
        col("industry_group").isNull().alias("is_subtotal"),
        "n_members",
        (col("cap") / col("theme_cap")).alias("weight"),
    )


def compute_sector_attribution(
    spells: DataFrame, stock_returns: DataFrame, listing: DataFrame
) -> DataFrame:
    """Attribute each theme's monthly excess return over the cap-weighted market to sectors (Brinson-Fachler).

    `allocation` is the effect of overweighting or underweighting a sector, and `selection` is the effect of stock
    selection within it. Over the days with a computable theme return, they sum to its returns minus the market's.
    """
    stocks = materialize(
        stock_returns.join(listing.select("code", "sector"), "code", "left").fillna(
            {"sector": UNKNOWN}
        )
    )
    agg_exprs = [
        total("market_cap").alias("cap"),
        F.sum(col("market_cap") * col("ret")).alias("gain"),
    ]
    market_sectors = (
        stocks.filter("ret IS NOT NULL").groupBy("trade_date", "sector").agg(*agg_exprs)
    )
    market_totals = market_sectors.groupBy("trade_date").agg(
        F.sum("cap").alias("market_cap"),
        (F.sum("gain") / F.sum("cap")).alias("market_ret"),
        collect_list(struct("sector", "cap", "gain")).alias("sectors"),
    )
    spells_with_sector = materialize(
        with_listing(spells, listing, "sector").fillna({"sector": UNKNOWN})
    )
    theme_sectors = expand_member_days(
        spells_with_sector, pack_histories(stocks, *RETURN_VALUE_COLUMNS)
    ).groupBy(*THEME_DAY_KEYS, "sector")
    theme_sectors = theme_sectors.agg(
        *agg_exprs,
        bool_or("has_close").alias("has_close"),
        expr("bool_and(ret IS NOT NULL) AS has_base"),
    )
    theme_totals = theme_sectors.groupBy(*THEME_DAY_KEYS).agg(
        (bool_or("has_close") & bool_and("has_base")).alias("ok"),
        F.sum("cap").alias("theme_cap"),
        map_from_entries(collect_list(struct("sector", struct("cap", "gain")))).alias(
            "held"
        ),
    )
    joined = lookup_join(
        spread(theme_totals.filter("ok"), "theme"),
        materialize(market_totals),
        ["trade_date"],
        spread_by="theme",
    )
    by_sector = joined.select("*", inline("sectors")).withColumn(
        "held", try_element_at("held", "sector")
    )

    theme_sector_cap = zero_if_null("held.cap")
    sector_ret = col("gain") / col("cap")
    active_weight = theme_sector_cap / col("theme_cap") - col("cap") / col("market_cap")
    return by_sector.groupBy(
        "theme", month_start("trade_date").alias("month_start"), "sector"
    ).agg(
        F.sum(active_weight * (sector_ret - col("market_ret"))).alias("allocation"),
        F.sum(
            (zero_if_null("held.gain") - theme_sector_cap * sector_ret)
            / col("theme_cap")
        ).alias("selection"),
    )


def compute_liquidity(
    spells: DataFrame,
    snapshots: DataFrame,
    trading_days: DataFrame,
    baseline_days: int = SURGE_BASELINE_DAYS,
) -> DataFrame:
    """Compute each theme's daily traded value relative to its market cap, the market total and its trailing average."""
    reports = deduplicate_reports(filter_to_days(snapshots, trading_days)).select(
        "code",
        "trade_date",
        "market_cap",
        greatest("traded_value", lit(0)).alias("value"),
    )
    reports = materialize(reports)
    market_totals = reports.groupBy("trade_date").agg(
        total("value").alias("market_value")
    )
    members = expand_member_days(
        spells,
        pack_histories(reports.filter(col("market_cap") > 0), "market_cap", "value"),
    )
    theme_totals = members.groupBy(*THEME_DAY_KEYS).agg(
        total("value").alias("theme_value"), total("market_cap").alias("theme_cap")
    )
    baseline_window = by_date("theme").rowsBetween(-baseline_days, -1)
    trailing_avg = when(
        count("*").over(baseline_window) == baseline_days,
        avg("theme_value").over(baseline_window),
    )
    return theme_totals.join(broadcast(market_totals), "trade_date").select(
        *THEME_DAY_KEYS,
        "theme_value",
        (col("theme_value") / col("theme_cap")).alias("turnover"),
        try_divide("theme_value", "market_value").alias("market_share"),
        try_divide("theme_value", trailing_avg).alias("surge"),
    )
