"""A dated series packed into one value, for lookups that need no join or sort of the rows that ask."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    datediff,
    flatten,
    get,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    zip_with,
)

from basketworks.operators.histories import pack_histories


def pack_timelines(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One `timeline` per key, from rows with at most one `value` per `trade_date`.

    A timeline holds its `dates` and `values` in order and, in `slots`, which of them is the latest on each calendar
    day since the first.
    """
    dates = col("trade_date")
    slots = flatten(
        transform(_day_gaps(dates), lambda n_days, slot: array_repeat(slot, n_days))
    )
    timeline = struct(
        dates.alias("dates"), col(value).alias("values"), slots.alias("slots")
    )
    return pack_histories(rows, value, key=key).select(key, timeline.alias("timeline"))


def _day_gaps(dates: Column) -> Column:
    """The number of days from each date to the next, and 1 for the last."""
    following = F.slice(dates, 2, size(dates))
    return zip_with(
        following, dates, lambda later, day: coalesce(datediff(later, day), lit(1))
    )


def asof_slot(day: Column | str) -> Column:
    """The number of the timeline's latest entry on or before `day`; null before the first."""
    age = datediff(day, date_at(0))
    return get("timeline.slots", least(age, size("timeline.slots") - 1))


def date_at(slot: Column | int) -> Column:
    """The date of an entry; null outside the timeline."""
    return get("timeline.dates", slot)


def value_at(slot: Column | int) -> Column:
    """The value of an entry; null outside the timeline."""
    return get("timeline.values", slot)


def pack_dense_series(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One `strip` per key: a lighter timeline for exact dates only, which can be cut without searching it.

    A strip has an entry in `values` for every calendar day from its `start`, null where `rows` have none.
    """

    def padded(entry: Column, n_days: Column) -> Column:
        return concat(array(entry), array_repeat(lit(None), n_days - 1))

    dates = col("trade_date")
    values = flatten(zip_with(value, _day_gaps(dates), padded))
    return pack_histories(rows, value, key=key).select(
        key, _dense_series_struct(get(dates, 0), values).alias("strip")
    )


def _dense_series_struct(start: Column, values: Column) -> Column:
    return struct(start.alias("start"), values.alias("values"))


def slice_dense_series(first: str, until: str) -> Column:
    """The strip from the date `first` up to, but not including, `until`. Either may be null for an open end."""
    start = greatest("strip.start", first)
    n_days = greatest(coalesce(datediff(until, start), size("strip.values")), lit(0))
    return _dense_series_struct(
        start, F.slice("strip.values", datediff(start, "strip.start") + 1, n_days)
    )


def dense_series_value(day: str) -> Column:
    """The strip's value dated exactly `day`, else null."""
    return get("strip.values", datediff(day, "strip.start"))
