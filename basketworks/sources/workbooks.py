"""Source for constituent workbooks: reads XLSX files and parses their constituent sheet."""

import posixpath
from decimal import Decimal
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from basketworks.functions.codes import LANDING_FOLDER
from basketworks.sources.landed_files import stream_files, read_files
from basketworks.sources.schemas import INT, STRING, columns

SHEET_NAME = "Constituents"
SHEET_WIDTH = 4
SHEET_ROW_SCHEMA = columns(
    row_no=INT, col_a=STRING, col_b=STRING, col_c=STRING, col_d=STRING
)
SHEET_SCHEMA = columns(rows=ArrayType(SHEET_ROW_SCHEMA), error=STRING)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in `folder`, including empty ones, as (path, content), where path is `landing/<file name>`."""
    return _to_workbook_rows(read_files(spark, folder))


def stream_workbook_folder(
    spark: SparkSession, folder: str, listings_dir: str
) -> DataFrame:
    """Stream new or overwritten files in the same format as `read_workbook_folder`; see `stream_files`."""
    return _to_workbook_rows(stream_files(spark, folder, listings_dir))


def _to_workbook_rows(files: DataFrame) -> DataFrame:
    return files.select(concat(lit(LANDING_FOLDER), "name").alias("path"), "content")


def parse_constituent_sheet(content: Column | str) -> Column:
    """Parse a workbook's constituent sheet into a struct of `rows` and `error`. On error, `rows` is empty."""
    arrow_type = to_arrow_type(SHEET_SCHEMA)

    @arrow_udf(SHEET_SCHEMA)
    def read_workbooks(files: pa.Array) -> pa.Array:
        return pa.array([read_sheet(file.as_py() or b"") for file in files], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter on its result.
    return read_workbooks.asNondeterministic()(content)


def read_sheet(content: bytes) -> tuple[list[tuple], str | None]:
    """Return the non-empty rows as (row number, columns A to D), along with an error code or None."""
    try:
        with ZipFile(BytesIO(content)) as archive:
            values = _read_sheet_values(archive)
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise a zip, zlib, XML, lookup or numeric error, depending on which part is corrupt.
        return [], "unreadable"
    if values is None:
        return [], "no_sheet"
    if (
        max((column for cells in values.values() for column in cells), default=0)
        != SHEET_WIDTH
    ):
        return [], "bad_layout"
    return [
        (row_no, *map(cells.get, range(1, SHEET_WIDTH + 1)))
        for row_no, cells in values.items()
    ], None


def _read_sheet_values(archive: ZipFile) -> dict[int, dict[int, str]] | None:
    """Return non-blank cell values keyed by row and column number, or None if the constituent sheet is missing."""

    def read_part(rel: Element) -> Element:
        return fromstring(
            archive.read(
                posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
            )
        )

    sheet_entry = fromstring(archive.read("xl/workbook.xml")).find(
        f"{{*}}sheets/{{*}}sheet[@name='{SHEET_NAME}']"
    )
    if sheet_entry is None:
        return None
    rels = {
        rel.get("Id"): rel
        for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    }
    (rel_id,) = [value for name, value in sheet_entry.items() if name.endswith("}id")]
    sheet = read_part(rels[rel_id])
    ns = sheet.tag[: sheet.tag.find("}") + 1]
    string_parts = [
        read_part(rel)
        for rel in rels.values()
        if rel.get("Type").endswith("/sharedStrings")
    ]
    shared_strings = [
        _extract_text(item, ns)
        for part in string_parts
        for item in part.findall(f"{ns}si")
    ]

    values: dict[int, dict[int, str]] = {}
    row_no = 0
    for row in sheet.iterfind(f"{ns}sheetData/{ns}row"):
        row_no, column = int(row.get("r", row_no + 1)), 0
        if not 0 < row_no < 2**31:
            raise ValueError(f"impossible row number {row_no}")
        for cell in row.findall(f"{ns}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if value := _parse_cell_value(cell, shared_strings, ns):
                values.setdefault(row_no, {})[column] = value
    return values


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: Element, ns: str) -> str:
    """Extract the text of a plain or rich text element, ignoring phonetic hints."""
    return "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )


def _parse_cell_value(cell: Element, shared_strings: list[str], ns: str) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{ns}v")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item, ns) for item in cell.findall(f"{ns}is"))
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n" and float(raw_value).is_integer():
        return str(round(Decimal(raw_value)))
    return raw_value
