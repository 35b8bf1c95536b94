"""Charset detection and decoding for raw pages in UTF-8 or the legacy Korean encoding CP949."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_validate_utf8,
    when,
)

UTF_8, CP949 = "utf-8", "cp949"
# Charset labels used in headers and meta tags. Pages labelled EUC-KR often use characters from its superset CP949.
CHARSET_ALIASES = {
    UTF_8: ("utf-8", "utf8", "unicode-1-1-utf-8"),
    CP949: (
        "euc-kr",
        "cseuckr",
        "cp949",
        "ms949",
        "windows-949",
        "ks_c_5601-1987",
        "ksc5601",
        "korean",
    ),
}

_CHARSET_PATTERN = r"""(?<![\w-])charset\s*=\s*["']?\s*([\w-]+)"""
# Match comments and scripts only to skip any meta tags inside them.
_META_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script[\s>].*?(?:</script|\z)|(<meta[\s/][^>]*)"
)
_HTTP_EQUIV_PATTERN = r"""(?i)http-equiv\s*=\s*["']?content-type"""
_CONTENT_ATTRIBUTE_PATTERN = r"""(?i)content\s*=\s*("[^"]*"|'[^']*')"""


def parse_declared_charset(declaration: Column) -> Column:
    """Return the charset declared in a Content-Type header or meta tag, or null if it is missing or unsupported."""
    label = regexp_extract(lower(declaration), _CHARSET_PATTERN, 1)
    return coalesce(
        *[
            when(label.isin(*aliases), charset)
            for charset, aliases in CHARSET_ALIASES.items()
        ]
    )


def extract_meta_charset(content: Column) -> Column:
    """Return the first supported charset declared in a meta tag.

    Markup is ASCII in both supported encodings, so tags can be parsed before the charset is known.
    """

    def parse_tag_charset(tag: Column) -> Column:
        without_content_attr = regexp_replace(tag, _CONTENT_ATTRIBUTE_PATTERN, "")
        return parse_declared_charset(
            when(tag.rlike(_HTTP_EQUIV_PATTERN), tag).otherwise(without_content_attr)
        )

    tags = regexp_extract_all(
        F.decode(content, "ISO-8859-1"), lit(_META_TAG_PATTERN), 1
    )
    return get(array_compact(transform(tags, parse_tag_charset)), 0)


def decode_pages(downloads: DataFrame) -> DataFrame:
    """Decode the binary `content` column, adding `html`, the `charset` used and its detection method, `basis`.

    The nullable `content_type` takes precedence (`header`), then a meta tag (`meta`). The fallback (`guess`) is UTF-8
    if the bytes are valid UTF-8, otherwise CP949. Decoding is strict: invalid bytes produce a null `html` rather than
    replacement characters.
    """
    content = col("content")
    header = parse_declared_charset(col("content_type"))
    utf8_text = try_validate_utf8(content.cast("string"))
    declared_df = downloads.withColumns(
        {
            "_header": header,
            "_meta": when(header.isNull(), extract_meta_charset(content)),
        }
    )
    basis = (
        when(col("_header").isNotNull(), "header")
        .when(col("_meta").isNotNull(), "meta")
        .otherwise("guess")
    )
    charset = coalesce(
        "_header", "_meta", when(utf8_text.isNotNull(), UTF_8).otherwise(CP949)
    )
    resolved_df = declared_df.withColumns({"charset": charset, "basis": basis}).drop(
        "_header", "_meta"
    )
    is_cp949 = col("charset") == CP949
    return resolved_df.withColumn(
        "html",
        when(is_cp949, _decode_cp949(when(is_cp949, content))).otherwise(utf8_text),
    )


def _decode_cp949(content: Column) -> Column:
    """Decode CP949 in a UDF because Spark's `decode` does not support it. Only CP949 pages are sent to Python."""

    def try_decode(data: bytes | None) -> str | None:
        try:
            return None if data is None else data.decode(CP949)
        except UnicodeDecodeError:
            return None

    @arrow_udf("string")
    def decode(pages: pa.Array) -> pa.Array:
        return pa.array([try_decode(page.as_py()) for page in pages], pa.string())

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return decode.asNondeterministic()(content)
