"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def columns(**column_types: DataType) -> StructType:
    """Build a schema from column names and their types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise unless `actual` contains every `expected` column with a matching type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{source}: {'; '.join(mismatches)}")


TRADING_DAYS = columns(trade_date=DATE)
THEMES = columns(theme_id=STRING, theme=STRING, origin=STRING)
LISTING = columns(
    code=STRING,
    name=STRING,
    market=STRING,
    sector=STRING,
    industry_group=STRING,
    listed_on=STRING,
    profile=STRING,
)
PRICES = columns(
    code=STRING,
    trade_date=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    fetched_at=TIMESTAMP,
)
MARKET_SNAPSHOTS = columns(
    code=STRING,
    trade_date=DATE,
    close=DOUBLE,
    market_cap=LONG,
    volume=LONG,
    traded_value=LONG,
    shares=LONG,
)
MEMBERS = columns(theme=STRING, code=STRING)
HOLDINGS = columns(
    last_update=DATE,
    theme=STRING,
    code=STRING,
    name=STRING,
    sector=STRING,
    industry_group=STRING,
)
THEME_PAGES = columns(
    fetch_id=LONG, theme=STRING, fetched_at=TIMESTAMP, status=INT, html=STRING
)
PAGE_DOWNLOADS = columns(
    fetch_id=LONG,
    theme=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    content_type=STRING,
    content=BINARY,
)
WORKBOOKS = columns(path=STRING, content=BINARY)
STORED_RETURNS = columns(last_update=DATE, theme=STRING, rtn=DOUBLE)
CORPORATE_ACTIONS = columns(
    notice_id=LONG,
    code=STRING,
    kind=STRING,
    ex_date=DATE,
    ratio=DOUBLE,
    cash=DOUBLE,
    cancelled=BOOLEAN,
    announced_at=TIMESTAMP,
)
WORKBOOK_DOWNLOADS = columns(
    download_id=LONG, path=STRING, fetched_at=TIMESTAMP, content=BINARY
)
WATCHLISTS = columns(
    list_no=INT,
    theme=STRING,
    start=DATE,
    end=DATE,
    lookback=INT,
    top_n=INT,
    benchmark=STRING,
)
