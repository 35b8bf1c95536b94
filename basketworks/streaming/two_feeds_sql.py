"""DuckDB reference query for the expected final output of the two-feed stream, computed over all rows of both feeds."""

from basketworks.plans.inputs_sql import CAP_SERIES

CAP_WEIGHTED_DAYS = f"""
    WITH {CAP_SERIES}
    SELECT theme, trade_date, n_members, count(*) - count(base_close) AS n_no_base,
           count(*) - count(feed_close) AS n_no_close, status, rtn
    FROM cap_series JOIN weighted_moves USING (theme, trade_date) GROUP BY ALL"""
