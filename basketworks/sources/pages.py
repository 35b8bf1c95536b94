"""HTML parser that extracts the first column of the first table on a theme page."""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<tag>/?[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate decimal character references to eight digits, which is already outside the Unicode range. Python raises
# an error when parsing integers with thousands of digits.
NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Elements whose content browsers do not render as markup.
SKIPPED_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "template",
    "iframe",
    "noembed",
    "noframes",
    "xmp",
}
ROW_GROUP_TAGS = {
    "thead",
    "/thead",
    "tbody",
    "/tbody",
    "tfoot",
    "/tfoot",
    "caption",
    "/caption",
    "colgroup",
}
ROW_TAGS = ROW_GROUP_TAGS | {"tr", "/tr"}
CELL_TAGS = ROW_TAGS | {"td", "/td", "th", "/th"}


def extract_first_column_cells(html: Column | str) -> Column:
    """Return the text of the first cell in each row of a page's first table, or an empty array if there is no table.

    Invalid UTF-8 is replaced with U+FFFD, which keeps stock codes readable. Unparseable pages yield an empty array.
    """

    @arrow_udf("array<string>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_try_parse_first_column(page.as_py() or "") for page in pages],
            pa.list_(pa.string()),
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return parse_pages.asNondeterministic()(make_valid_utf8(html))


def _try_parse_first_column(html: str) -> list[str]:
    try:
        return parse_first_column(html)
    except (ValueError, LookupError, ArithmeticError, RecursionError):
        return []


def parse_first_column(html: str) -> list[str]:
    """Parse the first table's first column as a browser would: end tags are optional and rowspan cells repeat."""
    rows: list[list[str]] = []
    cell_open_stack: list[bool] = (
        []
    )  # For each open table, outermost first, whether one of its cells is open.
    row_open = expect_first_cell = in_first_cell = False
    remaining_rowspan = 0.0
    for tag, text in _tokenize_html(html):
        if tag in ("", "br", "/br"):
            if in_first_cell:
                rows[-1].append(
                    " " if tag else unescape(NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                )
        elif tag in ("table", "/table"):
            # A <table> tag outside a cell implicitly closes the current table.
            if cell_open_stack and (tag == "/table" or not cell_open_stack[-1]):
                cell_open_stack.pop()
                if not cell_open_stack:
                    break
            if tag == "table":
                cell_open_stack.append(False)
        elif cell_open_stack and tag in CELL_TAGS:
            starts_cell = tag in ("td", "th")
            cell_open_stack[-1] = starts_cell or tag == "caption"
            if len(cell_open_stack) > 1:
                continue
            if tag in ROW_GROUP_TAGS:
                remaining_rowspan = 0
            if tag == "tr" or (starts_cell and not row_open):
                remaining_rowspan -= 1
                row_open = True
                expect_first_cell = remaining_rowspan <= 0
                rows.append([] if expect_first_cell else rows[-1])
            elif tag in ROW_TAGS:
                row_open = False
            in_first_cell = starts_cell and expect_first_cell
            if in_first_cell:
                expect_first_cell = False
                remaining_rowspan = _parse_rowspan(text)
    return [" ".join("".join(fragments).split()) for fragments in rows]


def _tokenize_html(html: str) -> Iterator[tuple[str, str]]:
    """Yield (lowercase tag, attributes) or ("", text) tokens, skipping comments and the content of `SKIPPED_TAGS`."""
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield "", html[position : match.start()]
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag in SKIPPED_TAGS:
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
        elif tag:
            yield tag, match["attributes"]
    yield "", html[position:]


def _parse_rowspan(attributes: str) -> float:
    """Return a cell's rowspan, defaulting to 1. A rowspan of 0 covers the rest of the row group and maps to infinity."""
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == "rowspan":
            match = re.match(r"""["']?\s*\+?([0-9]+)""", value)
            return (float(match[1]) or float("inf")) if match else 1
    return 1
