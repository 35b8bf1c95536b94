"""Validate member lists against the security master. Stocks are always matched by code, never by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from basketworks.functions.dates import parse_date
from basketworks.operators.prices import filter_valid_prices
from basketworks.operators.skew import filter_join, replicated_join, salted_join
from basketworks.workspace import materialize


def filter_themes(df: DataFrame, themes: Sequence[str] | None) -> DataFrame:
    """Filter to the given themes, or return all rows if `themes` is None."""
    return df if themes is None else df.filter(col("theme").isin(list(themes)))


def listed_members(members: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the distinct (theme, code) pairs whose code is listed. Series are built from these members."""
    return filter_join(
        members.select("theme", "code").distinct(),
        listing,
        ["code"],
        "theme",
        "left_semi",
    )


def split_members(
    members: DataFrame, listing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split distinct (theme, code) pairs into listed rows and rejected rows with a `reason` (no_code or unlisted)."""
    lookup = listing.select("code", lit(True).alias("is_listed"))
    joined = materialize(replicated_join(members, lookup, ["code"], "theme", "left"))
    reason = when(col("code") != "", "unlisted").otherwise("no_code")
    unlisted = joined.filter("is_listed IS NULL").select(
        "theme", "code", reason.alias("reason")
    )
    return joined.filter("is_listed").select("theme", "code"), unlisted


def find_themes_holding(members: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the distinct themes that hold any of the codes in `stocks`."""
    matched = filter_join(
        members, stocks.select("code").distinct(), ["code"], "theme", "left_semi"
    )
    return matched.select("theme").distinct()


def find_affected_members(members: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all members of the themes that hold any stock in `incoming`."""
    return materialize(
        filter_join(
            members,
            find_themes_holding(members, incoming),
            ["theme"],
            "code",
            "left_semi",
        )
    )


def count_theme_members(members: DataFrame) -> DataFrame:
    """Count each theme's members as `n_members`. Expects deduplicated input."""
    return members.groupBy("theme").agg(count("*").alias("n_members"))


def with_listing(df: DataFrame, listing: DataFrame, *listing_cols: str) -> DataFrame:
    """Left-join `listing_cols` onto `df`, which must have theme and code columns. Unlisted codes get nulls."""
    return salted_join(
        df,
        listing.select("code", *listing_cols),
        ["code"],
        spread_by="theme",
        how="left",
    )


def validate_members(
    members: DataFrame, listing: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per distinct theme and code with `n_rows`, a `verdict` and the listed `name`.

    `verdict` is the first applicable status: no_code, unlisted, unpriced or ok. Codes are not repaired.
    """
    priced_codes = (
        filter_valid_prices(prices)
        .select("code")
        .distinct()
        .withColumn("standing", lit("ok"))
    )
    lookup = (
        listing.select("code", "name")
        .join(priced_codes, "code", "left")
        .fillna({"standing": "unpriced"})
    )
    row_counts = (
        members.fillna({"code": ""})
        .groupBy("theme", "code")
        .agg(count("*").alias("n_rows"))
    )
    has_code = col("code") != ""
    status = when(has_code, coalesce("standing", lit("unlisted"))).otherwise("no_code")
    return with_listing(row_counts, lookup.filter(has_code), "name", "standing").select(
        "theme", "code", "n_rows", status.alias("verdict"), "name"
    )


def enrich_listing(listing: DataFrame) -> DataFrame:
    """Replace the `listed_on` string with a parsed `listed_date`, and flag names shared by multiple codes."""
    duplicate_names = (
        listing.filter(col("name").isNotNull())
        .groupBy("name")
        .count()
        .filter(col("count") > 1)
    )
    return salted_join(
        listing, duplicate_names, ["name"], spread_by="code", how="left"
    ).select(
        *[name for name in listing.columns if name != "listed_on"],
        parse_date(col("listed_on")).alias("listed_date"),
        col("count").isNotNull().alias("name_shared"),
    )
