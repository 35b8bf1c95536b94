"""A deliberately naive reference parser for the sample workbooks, used to verify the production reader."""

import re
from html import unescape
from io import BytesIO
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

# Reference SQL for the day's holdings. Requires `sheet_cells` to be registered as a view.
PARSED_HOLDINGS = """
    SELECT DATE '2021-11-24' AS last_update, theme, string_split(col_c, 'A')[2] AS code, coalesce(col_d, '0') AS name,
           col_a AS sector, coalesce(col_b, '0') AS industry_group
    FROM (SELECT DISTINCT theme FROM themes WHERE origin = 'workbook')
    JOIN sheet_cells ON path = 'landing/' || theme || '.xlsx' WHERE row_no >= 8"""


def sheet_cells(
    data_dir: str, table: str = "workbooks", key_col: str = "path"
) -> pa.Table:
    files = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    defaults = {"row_no": 0} | dict.fromkeys(
        ["col_a", "col_b", "col_c", "col_d", "error"]
    )
    rows = [
        {key_col: file[key_col]} | defaults | row
        for file in files
        for row in _rows(file["content"])
    ]
    return pa.Table.from_pylist(rows)


def _rows(content: bytes) -> list[dict]:
    try:
        archive = ZipFile(BytesIO(content))
    except BadZipFile:
        return [{"error": "unreadable"}]
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(
        r'name="Constituents"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return [{"error": "no_sheet"}]
    file_name = re.search(
        rf'Id="{sheet_match[1]}"[^>]*/(sheet\d+\.xml)',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    sheet_xml = parts[f"xl/worksheets/{file_name}"]
    rows = {}
    for column, row_no, attributes, body in re.findall(
        r'(?s)<c r="(\D+)(\d+)"(.*?)>(.*?)</c>', sheet_xml
    ):
        if text := _strip_markup(
            shared_strings[int(_strip_markup(body))] if 't="s"' in attributes else body
        ):
            rows.setdefault(int(row_no), {})[f"col_{column.lower()}"] = text
    if (
        max((column for cells in rows.values() for column in cells), default="")
        != "col_d"
    ):
        return [{"error": "bad_layout"}]
    return [{"row_no": row_no} | cells for row_no, cells in rows.items()]


def _strip_markup(markup: str) -> str:
    return unescape(re.sub("<[^>]*>", "", markup))
