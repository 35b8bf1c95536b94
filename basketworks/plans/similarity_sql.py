"""DuckDB SQL for the membership overlap reports, comparing every pair of themes that share a stock."""

from basketworks.plans.inputs_sql import LISTED

OVERLAPS = f"""{LISTED},
    sized AS (SELECT *, count(*) OVER (PARTITION BY theme) AS n FROM listed),
    overlapping AS (
        SELECT a.theme AS theme_a, b.theme AS theme_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
               n_shared / (a.n + b.n - n_shared) AS jaccard
        FROM sized a JOIN sized b USING (code)
        GROUP BY a.theme, b.theme, a.n, b.n HAVING 3 * n_shared >= a.n + b.n)"""

THEME_OVERLAP = f"WITH {OVERLAPS} SELECT * FROM overlapping WHERE theme_a < theme_b"

THEME_FAMILIES = f"""
    WITH RECURSIVE {OVERLAPS},
    reachable AS (
        SELECT theme_a AS theme, theme_b AS kin FROM overlapping
        UNION
        SELECT theme, theme_b FROM reachable JOIN overlapping ON theme_a = kin)
    SELECT theme, min(kin) AS family, count(*) AS family_size FROM reachable GROUP BY ALL"""

SIMILAR_THEMES = f"""
    WITH {LISTED},
    provided AS (
        SELECT DISTINCT theme, code FROM holdings
        QUALIFY last_update = max(last_update) OVER (PARTITION BY theme) AND code IN (SELECT code FROM listing))
    SELECT a.theme, b.theme AS provider_theme, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS jaccard
    FROM (SELECT *, count(*) OVER (PARTITION BY theme) AS n FROM listed) a
    JOIN (SELECT *, count(*) OVER (PARTITION BY theme) AS n FROM provided) b USING (code)
    GROUP BY a.theme, b.theme, a.n, b.n HAVING 7 * n_shared >= 2 * (a.n + b.n)"""
