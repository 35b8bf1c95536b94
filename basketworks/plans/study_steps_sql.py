"""DuckDB SQL queries for the intermediate tables of the studies."""

from basketworks.plans.inputs_sql import (
    CLOSES,
    CURATED_SERIES,
    LISTED,
    PANEL,
    STOCK_RETURNS,
    average_rank_sql,
)
from basketworks.plans.leaders_sql import CURATED_RANKS
from basketworks.plans.rotation_sql import CURATED_ROTATION, ROTATION, STRATEGY_GRID

STORED = "(SELECT last_update, theme, if(isfinite(rtn), rtn, NULL) AS rtn FROM stored_returns)"

THEME_FILTER = """
    SELECT * FROM holdings
    WHERE theme = (SELECT theme FROM holdings GROUP BY ALL ORDER BY count(*) DESC, theme LIMIT 1)"""

LISTED_MEMBERS = f"WITH {LISTED} SELECT * FROM listed"

NAME_LOOKUP = "SELECT theme, code, name FROM members LEFT JOIN listing USING (code)"

DAILY_RETURN = f"""
    WITH {CLOSES}, {STOCK_RETURNS}
    SELECT code, trade_date, prev_close, close, ret FROM stock_returns WHERE prev_close IS NOT NULL"""

FORWARD_FILL = f"""
    WITH {CLOSES}, {LISTED}, {PANEL}
    SELECT theme, code, trade_date, filled_close, filled_from FROM panel WHERE close IS NULL AND filled_close > 0"""

EQUAL_WEIGHT_MEAN = f"""
    WITH {CLOSES}, {LISTED}, {PANEL}
    SELECT theme, trade_date, count(*) AS n_members, count(close) AS n_priced, avg(ret) AS ret
    FROM panel GROUP BY ALL"""

COMPLETE_DATES = f"""
    WITH {CLOSES}, {LISTED}, {PANEL}
    SELECT theme, trade_date, avg(ret) AS ret FROM panel GROUP BY ALL HAVING count(raw_ret) = count(*)"""

ALIGN_SERIES = f"""
    WITH {CURATED_SERIES}
    SELECT theme, trade_date, ret, cum_ret
    FROM (SELECT DISTINCT theme FROM series) CROSS JOIN (SELECT DISTINCT trade_date FROM series)
    LEFT JOIN series USING (theme, trade_date)"""

FILL_MISSING = f"SELECT last_update, theme, coalesce(s.rtn, 0) AS rtn, s.rtn IS NULL AS was_missing FROM {STORED} s"

CUMULATIVE_RETURN = f"""
    SELECT *, if(rtn IS NULL, NULL, product(1 + rtn) OVER (PARTITION BY theme ORDER BY last_update) - 1) AS cum_ret
    FROM {STORED}"""

ROUND_RETURNS = (
    f"SELECT last_update, theme, round_even(rtn * 1000, 0) / 1000 AS rtn FROM {STORED}"
)

AVERAGE_RANK = (
    f"SELECT *, {average_rank_sql('rtn', 'last_update')} AS avg_rank FROM {STORED}"
)

SELECTION_FLAG = f"SELECT last_update, theme, if(avg_rank <= 5, 1, 0) AS selected FROM ({AVERAGE_RANK})"

TOP_K_PER_PERIOD = f"""
    SELECT last_update, theme, rtn, row_number() OVER (PARTITION BY last_update ORDER BY rtn DESC, theme) AS position,
           avg_rank
    FROM ({AVERAGE_RANK}) WHERE avg_rank <= 5"""

MONTH_END_SAMPLE = (
    f"WITH {CURATED_RANKS} SELECT theme, month_end, code, close FROM member_months"
)

DROP_FIRST_PERIOD = f"""
    WITH {CURATED_RANKS}
    SELECT theme, lag(month_end) OVER (PARTITION BY theme ORDER BY month_end) AS prev_month_end, month_end
    FROM theme_months QUALIFY prev_month_end IS NOT NULL"""

MONTHLY_RETURN = (
    f"WITH {CURATED_RANKS} SELECT theme, month_end, code, ret FROM member_ranks"
)

ORDER_WINNERS = f"""
    WITH {CURATED_RANKS}
    SELECT theme, month_end, coalesce(list(code ORDER BY position) FILTER (selected = 1), []) AS codes
    FROM member_ranks GROUP BY ALL"""

MOMENTUM_SCORE = f"WITH {CURATED_ROTATION} SELECT month_end, theme, score FROM signal WHERE score IS NOT NULL"

LAG_SIGNAL = (
    f"WITH {CURATED_ROTATION} SELECT month_end, theme FROM signal WHERE held = 1"
)

DAILY_SIGNAL = f"WITH {CURATED_ROTATION} SELECT trade_date, theme, held FROM allocation"

SIGNAL_RETURNS_JOIN = f"""
    WITH {CURATED_ROTATION}
    SELECT trade_date, theme, contribution FROM allocation WHERE held = 1 AND theme_ret IS NOT NULL"""

PORTFOLIO_SUM = f"""
    WITH {CURATED_SERIES}, {STRATEGY_GRID}, {ROTATION} SELECT lookback, top_n, trade_date, ret FROM strategy_days"""
