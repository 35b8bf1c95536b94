"""Default job dates, taken from the standard 2021 study."""

from datetime import UTC, date, datetime

STUDY_START = date(2020, 11, 14)
STUDY_END = date(2021, 11, 29)
BACKTEST_END = date(2021, 11, 14)
# Download date of the study's workbooks.
WORKBOOK_DATE = date(2021, 11, 24)
# Run dates for an evening load, its retry and a non-trading day (Saturday).
EVENING_RUNS = (WORKBOOK_DATE, WORKBOOK_DATE, date(2021, 11, 27))
FIRST_PRICE_LOAD = datetime(2021, 11, 24, tzinfo=UTC)
