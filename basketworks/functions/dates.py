"""Date expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
# Matches yyyy-MM-dd or yyyyMMdd with no leading or trailing characters.
DATE_PATTERN = r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z"


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first calendar day of its month."""
    return trunc(day, "month")


def day_label(day: Column | str) -> Column:
    """Format a date as yyyyMMdd."""
    return date_format(day, "yyyyMMdd")


def month_label(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(day, "yyyy-MM")


def parse_date(text: Column) -> Column:
    """Parse `text` as yyyy-MM-dd or yyyyMMdd, returning null for other formats and invalid dates."""
    return when(
        text.rlike(DATE_PATTERN),
        regexp_replace(text, DATE_PATTERN, "$1-$3-$4").try_cast("date"),
    )


def is_in_dates(day: str, dates: Collection[date]) -> Column:
    """Check whether a date column is in `dates`, using a predicate that prunes partitions and Parquet row groups."""
    if not dates:
        return lit(False)
    date_literals = ", ".join(f"DATE '{d.isoformat()}'" for d in dates)
    return is_in_date_range(day, min(dates), max(dates)) & expr(
        f"{day} IN ({date_literals})"
    )


def is_in_date_range(day: Column | str, start: date | None, end: date | None) -> Column:
    """Check whether a date column is between `start` and `end`, inclusive. `None` leaves that side unbounded."""
    date_col = col(day) if isinstance(day, str) else day
    condition = lit(True)
    if start is not None:
        condition &= date_col >= start
    if end is not None:
        condition &= date_col <= end
    return condition
