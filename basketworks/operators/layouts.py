"""Wide-format layouts and chart data. All computation uses long-format tables; pivoting is always the last step."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_format,
    floor,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from basketworks.operators.constituents import build_aligned_panel
from basketworks.operators.ranking import with_position
from basketworks.workspace import materialize

PANEL_WIDTH = 20


def with_panel_positions(
    series: DataFrame, group_cols: Sequence[str], key: str, width: int = PANEL_WIDTH
) -> DataFrame:
    """Split each group's series, ordered by `key`, into panels of `width`, adding 1-based `panel` and `column`."""
    offset = col("position") - 1
    position_cols = [
        (floor(offset / width) + 1).cast("int").alias("panel"),
        (offset % width + 1).alias("column"),
    ]
    return materialize(
        with_position(series, group_cols, [key]).select(*series.columns, *position_cols)
    )


def _pivot(
    long_df: DataFrame, group_cols: Sequence[str], value_col: str, width: int
) -> DataFrame:
    columns = [
        F.max(when(col("column") == n, col(value_col))).alias(f"s{n:02d}")
        for n in range(1, width + 1)
    ]
    return long_df.groupBy(*group_cols, "panel", "trade_date").agg(*columns)


def build_theme_panels(
    series: DataFrame, value_col: str = "cum_ret", width: int = PANEL_WIDTH
) -> DataFrame:
    """Pivot to date-by-theme panels of `width` themes each, in name order, with one column (s01, s02, ...) per theme.

    A fixed width keeps the schema independent of the catalog; `theme_names` maps each column to its theme.
    """
    long_df = materialize(series.select("theme", "trade_date", value_col))
    positions = with_panel_positions(
        long_df.select("theme").distinct(), [], "theme", width
    )
    headers = positions.groupBy("panel").agg(
        sort_array(collect_list("theme")).alias("theme_names")
    )
    panels = _pivot(
        long_df.join(positions, "theme").repartition("panel"), [], value_col, width
    )
    return panels.join(headers, "panel").select(
        "panel", "trade_date", "theme_names", *panels.columns[2:]
    )


def build_member_panels(
    members: DataFrame, closes: DataFrame, width: int = PANEL_WIDTH
) -> DataFrame:
    """Build date-by-member panels of cumulative returns per theme, with codes in `series` and names in `labels`."""
    panel_keys = ["theme", "panel"]
    positions = with_panel_positions(members, ["theme"], "code", width)
    stocks = sort_array(collect_list(struct("code", "name")))
    headers = positions.groupBy(*panel_keys).agg(
        stocks["code"].alias("series"), stocks["name"].alias("labels")
    )
    panels = _pivot(
        build_aligned_panel(positions.drop("name"), closes, gather_by=panel_keys),
        ["theme"],
        "cum_ret",
        width,
    )
    return panels.join(headers, panel_keys).select(
        *panel_keys, "trade_date", "series", "labels", *panels.columns[3:]
    )


def months_after(start: date, end: date) -> list[str]:
    """List the calendar months from that of `start` (exclusive) to that of `end` (inclusive), formatted as yyyyMM."""
    first = 12 * start.year + start.month
    last = 12 * end.year + end.month
    return [f"{month // 12}{month % 12 + 1:02d}" for month in range(first, last)]


def build_pick_matrix(picks: DataFrame, months: list[str]) -> DataFrame:
    """Pivot picks to one row per theme and position, with name_yyyyMM and ret_yyyyMM columns for each of `months`."""
    with_month = picks.withColumn("month", date_format("month_end", "yyyyMM"))
    by_month = map_from_entries(collect_list(struct("month", struct("name", "ret"))))
    exprs = [
        f"pick['{month}'].{field} AS {field}_{month}"
        for field in ("name", "ret")
        for month in months
    ]
    return (
        with_month.groupBy("theme", "position")
        .agg(by_month.alias("pick"))
        .selectExpr("theme", "position", *exprs)
    )


def build_return_chart_data(
    theme_returns: DataFrame, stock_returns: DataFrame
) -> DataFrame:
    """Build line-chart data with the cumulative return, in percent, of every theme and every named stock."""

    def to_chart_rows(
        series: DataFrame, kind: str, key_col: str, label_col: str
    ) -> DataFrame:
        return series.select(
            lit(kind).alias("kind"),
            col(key_col).alias("series"),
            "trade_date",
            coalesce(label_col, key_col).alias("label"),
            (col("cum_ret") * 100).alias("percent"),
        )

    return to_chart_rows(theme_returns, "theme", "theme", "theme").unionByName(
        to_chart_rows(stock_returns, "stock", "code", "name")
    )
