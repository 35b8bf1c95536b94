"""DuckDB reference queries for the document reports. The regexes cover typical pages; SQL cannot read workbooks."""

LOCATORS = """
    locators AS (
        SELECT *, if(origin = 'page', 'https://themes.example/detail?code=' || theme_id,
                     'https://indices.example/' || theme_id || '/provider%20' || theme || '/price/uncapped') AS url,
               if(origin = 'page', NULL, string_split(string_split(url, '/')[-3], '%20')[2] || '.xlsx') AS file_name
        FROM themes WHERE origin IN ('page', 'workbook'))"""

PAGE_CELLS = r"""
    visible AS (
        SELECT fetch_id, theme, regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g') AS markup
        FROM theme_pages WHERE status = 200),
    first_tables AS (
        SELECT fetch_id, theme, regexp_extract(markup, '(?is)<table\b[^>]*>(.*)', 1) AS rest,
               regexp_replace(regexp_replace(rest, '(?is)<table\b.*?</table>', '', 'g'), '(?is)</table>.*', '') AS body,
               regexp_split_to_array(body, '(?i)<tr\b[^>]*>')[2:] AS table_rows
        FROM visible),
    first_cells AS (
        SELECT fetch_id, theme, CAST(generate_subscripts(table_rows, 1) - 1 AS INT) AS row_no,
               regexp_extract(unnest(table_rows), '(?is)(<t[dh]\b.*?)(</?t[dh]\b|$)', 1) AS markup
        FROM first_tables),
    cell_texts AS (
        SELECT *, coalesce(TRY_CAST(regexp_extract(markup, '(?i)^[^>]*rowspan="(\d+)', 1) AS INT), 1) AS span,
               regexp_replace(regexp_replace(markup, '(?i)<br\s*/?>', ' ', 'g'), '<("[^"]*"|[^>"])*>', '', 'g')
                   .replace('&nbsp;', ' ').replace('&#40;', '(').replace('&#x29;', ')').replace('&quot;', '"')
                   .replace('&#x27;', '''').replace('&amp;', '&').regexp_replace('\s+', ' ', 'g').trim() AS cell
        FROM first_cells),
    page_cells AS (
        SELECT r.fetch_id, r.row_no, r.theme, arg_min(covering.cell, covering.row_no) AS cell
        FROM cell_texts r
        JOIN (SELECT *, unnest(range(row_no, row_no + span)) AS covered FROM cell_texts) covering
            ON covering.fetch_id = r.fetch_id AND covering.covered = r.row_no
        GROUP BY ALL)"""

PAGE_MEMBERS = f"""{PAGE_CELLS},
    page_members AS (
        SELECT theme, row_no - 3 AS position, regexp_replace(cell, '[^0-9]', '', 'g') AS code
        FROM page_cells
        WHERE row_no >= 4 AND theme IN (SELECT theme FROM themes WHERE origin = 'page')
          AND fetch_id IN (SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM theme_pages GROUP BY theme))"""

DOCUMENT_LOCATORS = f"""
    WITH {LOCATORS}
    SELECT *, if(origin = 'page', theme IN (SELECT theme FROM theme_pages),
                 coalesce('landing/' || file_name IN (SELECT path FROM workbooks), false)) AS landed
    FROM locators"""

HTML_TABLE_SCAN = f"WITH {PAGE_CELLS} SELECT * FROM page_cells"

THEME_MEMBERS = f"WITH {PAGE_MEMBERS} SELECT * FROM page_members"
