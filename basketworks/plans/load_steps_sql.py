"""DuckDB SQL for the intermediate tables from ingestion and the daily load."""

from basketworks.plans.documents_sql import LOCATORS, PAGE_CELLS
from basketworks.plans.inputs_sql import CAP_SERIES, LISTED, WEIGHTS

LISTED_DATE = """
    CASE WHEN regexp_full_match(listed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND listed_on >= '0001'
         THEN CAST(try_strptime(replace(listed_on, '-', ''), '%Y%m%d') AS DATE) END"""

THEME_CATALOG = "SELECT *, length(theme) <= 100 AS storable FROM themes"

SOURCE_LOCATOR = f"WITH {LOCATORS} SELECT theme_id, url FROM locators"

LOCATOR_FILE_NAME = f"""
    WITH {LOCATORS}
    SELECT theme_id, file_name, file_name IS NOT DISTINCT FROM theme || '.xlsx' AS findable
    FROM locators WHERE origin = 'workbook'"""

SUCCESSFUL_DOCUMENTS = "SELECT fetch_id, theme, fetched_at, length(html) AS n_chars FROM theme_pages WHERE status = 200"

SKIP_PREAMBLE = f"WITH {PAGE_CELLS} SELECT * FROM page_cells WHERE row_no >= 4"

DIGITS_ONLY_CODE = f"SELECT DISTINCT cell, regexp_replace(cell, '[^0-9]', '', 'g') AS code FROM ({SKIP_PREAMBLE})"

STAMP_HOLDINGS = f"""
    WITH {LISTED}
    SELECT DATE '2021-11-24' AS last_update, theme, code, name, sector, industry_group
    FROM listed JOIN listing USING (code)"""

CONFORM_COLUMNS = "SELECT * FROM market_snapshots renamed(code, trade_date, price_adj, marketcap, tqty, tamt, qty)"

PARSE_DATES = f"SELECT code, listed_on, {LISTED_DATE} AS listed_date, listed_date - 1 AS day_before FROM listing"

FORMAT_DATES = """
    SELECT *, strftime(last_update, '%Y%m%d') AS day_label, strftime(last_update, '%Y-%m') AS month_label
    FROM stored_returns"""

ASOF_TRADING_DAY = """
    SELECT theme, last_update, max(trade_date) AS asof_day, coalesce(asof_day = last_update, false) AS is_trading_day
    FROM (SELECT DISTINCT theme, last_update FROM holdings)
    LEFT JOIN trading_days ON trade_date BETWEEN last_update - 7 AND last_update GROUP BY theme, last_update"""

PREVIOUS_TRADING_DAY = """
    SELECT last_update, theme, rtn, max(trade_date) AS previous_day
    FROM stored_returns LEFT JOIN trading_days ON trade_date BETWEEN last_update - 8 AND last_update - 1 GROUP BY ALL"""

HOLDINGS_SNAPSHOT_JOIN = (
    f"WITH {WEIGHTS} SELECT theme, trade_date, code, close, market_cap FROM weights"
)

GROUP_SHARE = (
    f"WITH {WEIGHTS} SELECT theme, trade_date, code, market_cap, weight FROM weights"
)

WEIGHTS_RETURNS_JOIN = f"""
    WITH {CAP_SERIES}
    SELECT theme, trade_date, code, weight, ret
    FROM weighted_moves JOIN cap_series USING (theme, trade_date) WHERE status = 'ok'"""

WEIGHTED_SUM = f"WITH {CAP_SERIES} SELECT theme, trade_date, rtn FROM cap_series WHERE status = 'ok'"

HIGH_WATER_MARK = "SELECT max(last_update) AS high_water FROM stored_returns"

DISTINCT_KEYS = "SELECT DISTINCT theme, strftime(last_update, '%Y-%m') AS month_label FROM stored_returns"

CREATE_RETURN_TABLE = "SELECT * FROM stored_returns"

KEYED_APPEND = f"""
    WITH {CAP_SERIES}
    SELECT trade_date AS last_update, c.theme, c.rtn
    FROM cap_series c ANTI JOIN stored_returns s ON s.last_update = c.trade_date AND s.theme = c.theme
    WHERE status = 'ok' AND trade_date >= coalesce(({HIGH_WATER_MARK}), trade_date)"""

JDBC_APPEND = (
    "SELECT last_update, theme, if(isfinite(rtn), rtn, NULL) AS rtn FROM stored_returns"
)
