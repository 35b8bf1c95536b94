"""Streaming jobs over the live price feed. Late rows are never dropped, and results do not depend on arrival order.

Each batch's closes are deduplicated first, so frequently polled stocks do not cause skew.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lag,
    lead,
    lit,
)
from pyspark.sql.types import ArrayType

from basketworks.functions.dates import is_in_dates, month_start
from basketworks.functions.returns import by_date, simple_return
from basketworks.operators import equal_weight, picks
from basketworks.operators.histories import pack_histories
from basketworks.operators.membership import (
    find_affected_members,
    find_themes_holding,
    listed_members,
)
from basketworks.operators.prices import (
    clean_closes,
    daily_returns,
    month_closes,
    latest_delivery,
)
from basketworks.operators.ranking import top_n_per_group
from basketworks.operators.trading_calendar import (
    get_date_bounds,
    collect_distinct_days,
)
from basketworks.sinks.price_histories import PriceHistoryTable
from basketworks.sinks.tables import TableSpec, UpsertTable
from basketworks.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    PRICES,
    STRING,
    TIMESTAMP,
    columns,
)
from basketworks.sources.tables import MarketData
from basketworks.streaming.base import TableStream
from basketworks.workspace import materialize

CLOSE_FIELDS = {
    "code": STRING,
    "trade_date": DATE,
    "close": DOUBLE,
    "fetched_at": TIMESTAMP,
}
LATEST_CLOSES = TableSpec(
    "latest_closes",
    columns(
        **CLOSE_FIELDS,
        prev_date=DATE,
        prev_close=DOUBLE,
        prev_fetched_at=TIMESTAMP,
        ret=DOUBLE,
    ),
    key=("code",),
)
STOCK_RETURNS = TableSpec(
    "stock_returns",
    columns(**CLOSE_FIELDS, prev_date=DATE, prev_close=DOUBLE, ret=DOUBLE),
    key=("code", "trade_date"),
    day="trade_date",
)
LAST_CLOSES = TableSpec(
    "last_closes", columns(code=STRING, trade_date=DATE, close=DOUBLE), key=("code",)
)
THEME_RETURNS = TableSpec(
    "theme_returns",
    columns(theme=STRING, trade_date=DATE, n_priced=LONG, ret=DOUBLE),
    key=("theme", "trade_date"),
    day="trade_date",
)
MONTH_CLOSES = TableSpec(
    "month_closes",
    columns(**CLOSE_FIELDS, month_start=DATE),
    key=("code", "month_start"),
    day="month_start",
)
LEADER_SCHEMA = columns(position=INT, code=STRING, ret=DOUBLE)
MONTHLY_LEADERS = TableSpec(
    "monthly_leaders",
    columns(
        theme=STRING, month_start=DATE, month_end=DATE, leaders=ArrayType(LEADER_SCHEMA)
    ),
    key=("theme", "month_start"),
    day="month_start",
)


class PriceHistoryStream(TableStream):
    """Adds each batch to `price_histories`, so downstream analyses can read cleaned, packed closes."""

    name = "price_histories"
    input_schema = PRICES

    def __init__(self, data: MarketData, output_dir: str):
        super().__init__(data, output_dir)
        self.table = PriceHistoryTable(self.spark, f"{output_dir}/{self.name}")

    def apply(self, batch: DataFrame) -> None:
        self.table.extend(batch)

    def result(self) -> DataFrame:
        return self.table.closes()


class LatestCloseStream(TableStream):
    """Maintains `latest_closes`: one row per security with its two latest closes. No other state is needed."""

    name = "latest_closes"
    input_schema = PRICES

    def __init__(self, data: MarketData, output_dir: str):
        super().__init__(data, output_dir)
        self.table = UpsertTable(self.spark, output_dir, LATEST_CLOSES)

    def apply(self, batch: DataFrame) -> None:
        incoming = materialize(
            top_n_per_group(
                clean_closes(batch), ["code"], [desc("trade_date")], 2
            ).drop("position")
        )
        stored = self.table.read(only=incoming.select("code"))
        unpivot_expr = expr(
            "stack(2, trade_date, close, fetched_at, prev_date, prev_close, prev_fetched_at)"
        )
        stored_closes = stored.select("code", unpivot_expr)
        stock_window = by_date("code")
        returns = daily_returns(
            clean_closes(incoming.union(stored_closes).repartition("code"))
        ).withColumns(
            {
                "prev_fetched_at": lag("fetched_at").over(stock_window),
                "ret": simple_return(col("close"), col("prev_close")),
                "is_latest": lead("trade_date").over(stock_window).isNull(),
            }
        )
        self.table.upsert(returns.filter("is_latest"))

    def result(self) -> DataFrame:
        return self.table.read().drop("prev_date", "prev_fetched_at")


class ThemeReturnStream(TableStream):
    """Maintains daily equal-weighted returns in `theme_returns`, restating dates affected by late-arriving closes.

    Each batch recomputes only its own stocks, starting at its earliest date. The preceding close, however old, comes
    from the next stored row, falling back to `last_closes`. Other stocks are read only for the affected dates.
    """

    name = "theme_returns"
    input_schema = PRICES

    def __init__(self, data: MarketData, output_dir: str):
        super().__init__(data, output_dir)
        self.members = materialize(listed_members(data.members, data.listing))
        self.stock_days = UpsertTable(self.spark, output_dir, STOCK_RETURNS)
        self.last_closes = UpsertTable(self.spark, output_dir, LAST_CLOSES)
        self.theme_days = UpsertTable(self.spark, output_dir, THEME_RETURNS)

    def apply(self, batch: DataFrame) -> None:
        incoming = materialize(clean_closes(batch))
        start, _ = get_date_bounds(incoming, "trade_date")
        if start is None:
            return
        recomputed = materialize(self._returns_since(start, incoming))
        affected = recomputed.filter("touched")
        self.stock_days.upsert(affected)
        self.last_closes.upsert(affected.filter("is_last"))

        members = find_affected_members(self.members, incoming)
        days = collect_distinct_days(affected)
        stored = self.stock_days.read(
            days[0], days[-1], only=members.select("code").distinct()
        )
        flags = affected.select(*STOCK_RETURNS.key, "touched")
        flagged = stored.filter(is_in_dates("trade_date", days)).join(
            flags, list(STOCK_RETURNS.key), "left"
        )
        histories = pack_histories(flagged, "ret", "touched")
        self.theme_days.upsert(
            equal_weight.theme_returns(members, histories, "touched").filter("touched")
        )

    def _returns_since(self, start: date, incoming: DataFrame) -> DataFrame:
        """Merge the incoming closes with stored data and recompute those stocks' returns from `start` onward.

        `touched` flags each incoming row and the stock's next date, even if unchanged, so a replay updates the same rows.
        """
        codes = incoming.select("code").distinct()
        stored = self.stock_days.read(start, only=codes)
        base_closes = self.last_closes.read(only=codes).union(
            stored.select("code", "prev_date", "prev_close")
        )
        stored_closes = stored.unionByName(
            base_closes.filter(col("trade_date") < start), allowMissingColumns=True
        )
        closes = (
            stored_closes.unionByName(
                incoming.withColumn("arrived", lit(True)), allowMissingColumns=True
            )
            .repartition("code")
            .groupBy("code", "trade_date")
            .agg(latest_delivery().alias("winner"), bool_or("arrived").alias("arrived"))
            .select("code", "trade_date", "winner.*", "arrived")
        )
        stock_window = by_date("code")
        flags = {
            "touched": coalesce(
                "arrived", lag("arrived").over(stock_window), lit(False)
            ),
            "is_last": lead("trade_date").over(stock_window).isNull(),
        }
        returns = (
            daily_returns(closes).withColumns(flags).filter(col("trade_date") >= start)
        )
        return returns.select(*STOCK_RETURNS.schema.names, *flags)

    def result(self) -> DataFrame:
        return self.theme_days.read()


class MonthlyLeaderStream(TableStream):
    """Maintains `monthly_leaders`: one row of month-to-date top picks per theme and month, replaced atomically."""

    name = "monthly_leaders"
    input_schema = PRICES

    def __init__(self, data: MarketData, output_dir: str, n_picks: int = picks.N_PICKS):
        super().__init__(data, output_dir)
        self.n_picks = n_picks
        self.members = materialize(listed_members(data.members, data.listing))
        self.closes = UpsertTable(self.spark, output_dir, MONTH_CLOSES)
        self.leaders = UpsertTable(self.spark, output_dir, MONTHLY_LEADERS)

    def apply(self, batch: DataFrame) -> None:
        incoming = materialize(month_closes(batch))
        first_month, last_month = get_date_bounds(incoming, "month_start")
        if first_month is None:
            return
        stored = self.closes.read(
            first_month, last_month, only=incoming.select(*MONTH_CLOSES.key)
        )
        self.closes.upsert(month_closes(stored.unionByName(incoming)))

        # A close can affect its own month and, as the base price, the following month, but never an earlier one.
        members = find_affected_members(self.members, incoming)
        monthly_returns = picks.monthly_returns(
            members, self.closes_needed(members, first_month)
        )
        leaderboards = picks.build_leaderboards(
            monthly_returns.filter(col("month_end") >= first_month), self.n_picks
        )
        self.leaders.upsert(
            leaderboards.withColumn("month_start", month_start("month_end"))
        )

    def closes_needed(self, members: DataFrame, first_month: date) -> DataFrame:
        """Read member closes since the month before `first_month`, or the full history if any theme has none that month."""
        codes = members.select("code").distinct()
        base_month = (first_month - timedelta(days=1)).replace(day=1)
        themes_with_base = find_themes_holding(
            members, self.closes.read(base_month, base_month, only=codes)
        )
        all_have_base = members.select("theme").subtract(themes_with_base).isEmpty()
        return self.closes.read(base_month if all_have_base else None, only=codes)

    def result(self) -> DataFrame:
        leaders = self.leaders.read().select(
            "theme", "month_start", "month_end", inline("leaders")
        )
        return leaders.select(
            "theme", "month_start", "position", "month_end", "code", "ret"
        )
