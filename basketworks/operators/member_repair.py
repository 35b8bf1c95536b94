"""Recover members whose codes are corrupted by the providers' cleaning rules.

Those rules extract every digit in a page cell, including any in the company name, and require the prefix `A` in
workbooks. Rows whose resulting code is unlisted are rematched by the last number in the cell, then by company name.
"""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    inline,
    left,
    length,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract_all,
    substring_index,
    translate,
    try_element_at,
    when,
)

from basketworks.functions import codes
from basketworks.operators.documents import PAGE_PREAMBLE_ROWS
from basketworks.operators.skew import salted_join
from basketworks.workspace import materialize_table

CODE_DIGITS = 6
MEMBER_KEYS = ["origin", "theme", "code"]


def extract_member_cells(pages: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Extract member rows from the results of `get_latest_pages` and `current_workbooks`.

    Output columns: origin, theme, row_no, read_code, code_text, name.
    """
    cell = col("cell")
    name = when(
        cell.contains("("),
        left(cell, length(cell) - length(substring_index(cell, "(", -1)) - 1),
    )
    page_rows = pages.select(
        "theme", posexplode("cells").alias("row_no", "cell")
    ).select(
        lit("page").alias("origin"),
        "theme",
        "row_no",
        codes.digits_only(cell).alias("read_code"),
        cell.alias("code_text"),
        name.otherwise(cell).alias("name"),
    )
    workbook_rows = workbooks.select("theme", inline("rows")).select(
        lit("workbook"),
        "theme",
        "row_no",
        codes.without_prefix("col_c"),
        "col_c",
        "col_d",
    )
    return page_rows.filter(col("row_no") >= PAGE_PREAMBLE_ROWS).union(workbook_rows)


def split_listed_cells(
    cells: DataFrame, listing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `extract_member_cells` output into distinct members whose `read_code` is listed, and unmatched rows."""
    lookup = listing.select(col("code").alias("read_code"), "code")
    joined = materialize_table(
        salted_join(
            materialize_table(cells),
            lookup,
            ["read_code"],
            spread_by="theme",
            how="left",
        )
    )
    return joined.filter("code IS NOT NULL").select(
        *MEMBER_KEYS
    ).distinct(), joined.filter("code IS NULL").drop("code")


def match_unlisted_cells(
    unlisted: DataFrame, listed: DataFrame, listing: DataFrame
) -> DataFrame:
    """Add a `verdict` (code, name, ambiguous or unmatched), the matched `code` and `is_new` (match not in `listed`)."""
    with_keys = materialize_table(
        unlisted.withColumns(
            {
                "number": _extract_padded_code("code_text"),
                "name_key": _name_join_key("name"),
            }
        )
    )
    code_lookup = listing.select(
        col("code").alias("number"), col("code").alias("numbered")
    )
    names = listing.select(_name_join_key("name").alias("name_key"), "code").filter(
        "name_key IS NOT NULL"
    )
    name_lookup = names.groupBy("name_key").agg(
        count("*").alias("n_named"), F.min("code").alias("named")
    )
    code_joined = salted_join(
        with_keys, code_lookup, ["number"], spread_by="theme", how="left"
    )
    candidates = salted_join(
        materialize_table(code_joined),
        name_lookup,
        ["name_key"],
        spread_by="theme",
        how="left",
    )

    n_name_matches = col("n_named")
    match_type = (
        when(col("numbered").isNotNull(), "code")
        .when(n_name_matches == 1, "name")
        .when(n_name_matches > 1, "ambiguous")
    )
    code = coalesce("numbered", when(n_name_matches == 1, col("named")))
    classified = candidates.select(
        *unlisted.columns,
        match_type.otherwise("unmatched").alias("verdict"),
        code.alias("code")
    )
    joined = classified.join(
        listed.withColumn("is_new", lit(False)), MEMBER_KEYS, "left"
    )
    return joined.select(
        *classified.columns, coalesce("is_new", col("code").isNotNull()).alias("is_new")
    )


def _extract_padded_code(text_col: str) -> Column:
    digits = try_element_at(
        regexp_extract_all(_normalize_nfkc(text_col), lit("[0-9]+"), 0), lit(-1)
    )
    return lpad(digits, greatest(length(digits), lit(CODE_DIGITS)), "0")


def _name_join_key(name_col: str) -> Column:
    """Normalize a name with NFKC, remove spaces and lowercase ASCII letters. Return null if the result is empty."""
    return nullif(
        translate(
            _normalize_nfkc(name_col),
            string.ascii_uppercase + " ",
            string.ascii_lowercase,
        ),
        lit(""),
    )


def _normalize_nfkc(text_col: str) -> Column:
    """Apply NFKC to compose Hangul and convert full-width digits and letters to ASCII. Spark has no built-in for it."""

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and unicodedata.normalize("NFKC", text)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return normalize(make_valid_utf8(text_col))
