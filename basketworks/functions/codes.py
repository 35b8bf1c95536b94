"""Column expressions for provider-specific stock codes, document URLs and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
    try_element_at,
)

# Download URL templates in Java's format syntax: the first argument is the theme id, the second the theme name.
PAGE_URL_TEMPLATE = "https://themes.example/detail?code=%1$s"
WORKBOOK_URL_TEMPLATE = "https://indices.example/%1$s/provider%%20%2$s/price/uncapped"

LANDING_FOLDER = "landing/"
WORKBOOK_SUFFIX = ".xlsx"


def digits_only(cell: Column | str) -> Column:
    """Extract the code from a page cell such as `name(001234)`. Keeps all ASCII digits, including any in the name."""
    return regexp_replace(cell, "[^0-9]", "")


def without_prefix(cell: Column | str) -> Column:
    """Extract the code from a workbook cell such as `A001234`: the second `A`-delimited token, or null if absent."""
    return get(split(cell, "A"), 1)


def download_url(template: str, theme_id: Column | str, theme: Column | str) -> Column:
    """Build a download URL from a template. Values are not URL-encoded."""
    return format_string(template, theme_id, theme)


def download_file_name(url: Column | str) -> Column:
    """Derive a workbook's file name from its URL, or return null if the URL does not match the expected format."""
    title_segment = try_element_at(split(url, "/"), lit(-3))
    return concat(get(split(title_segment, "%20"), 1), lit(WORKBOOK_SUFFIX))


def workbook_path(theme: Column | str) -> Column:
    """Build the expected landing path of a theme's workbook."""
    return concat(lit(LANDING_FOLDER), theme, lit(WORKBOOK_SUFFIX))


def workbook_theme(path: Column | str) -> Column:
    """Extract the theme name from a workbook's file path."""
    return regexp_replace(substring_index(path, "/", -1), r"\.xlsx\z", "")
