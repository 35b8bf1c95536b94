"""Test decoding of pages ingested as raw bytes. All pages, including the corrupt ones, are synthetic."""

import pyarrow.parquet as pq

from basketworks.jobs import page_decoding
from basketworks.plans import documents
from basketworks.sinks.tables import AppendTable
from basketworks.sources.charsets import decode_pages
from basketworks.sources.schemas import PAGE_DOWNLOADS, THEMES
from tests.builders import make_arrow_table, day, make_df, make_timestamp, page
from tests.compare import assert_rows

# The first syllable is in CP949, but not in EUC-KR.
COMPANY_NAME = "똠방전자"
HTTP_EQUIV = (
    "<META HTTP-EQUIV='Content-Type' CONTENT='text/html; Charset=KS_C_5601-1987'>"
)
MISLEADING_MARKUP = """<!-- <meta charset=utf-8> --><script>'<meta charset=utf-8>'</script>
    <meta name=about content="charset=utf-8"><meta data-charset=utf-8><meta charset=utf-88>"""
# Each case is (content type, markup, actual encoding, expected detection method).
CASES = [
    (None, "", "utf-8", "guess"),
    ("text/html", "", "cp949", "guess"),
    ("text/html; charset=EUC-KR", "<meta charset=utf-8>", "cp949", "header"),
    ('text/html;CHARSET="Utf-8"', "<meta charset=euc-kr>", "utf-8", "header"),
    (
        "text/html; charset=iso-8859-1",
        '<meta charset="EUC-kr"/><meta charset=utf-8>',
        "cp949",
        "meta",
    ),
    (None, " " * 100_000 + f"<meta charset=koi8-r>{HTTP_EQUIV}", "cp949", "meta"),
    (None, "\ufeff<meta\ncharset = utf-8>", "utf-8", "meta"),
    ("", MISLEADING_MARKUP, "cp949", "guess"),
]


def test_charset_precedence_is_header_then_meta_tag_then_heuristic(spark):
    rows = [
        (content_type, (markup + COMPANY_NAME).encode(charset))
        for content_type, markup, charset, _ in CASES
    ]
    edge_case_rows = [
        (None, None),
        (None, b""),
        (None, b"\xff\xff"),
        ("text/html; charset=utf-8", COMPANY_NAME.encode("cp949")),
    ]
    decoded_df = decode_pages(
        make_df(spark, "content_type string, content binary", rows + edge_case_rows)
    )
    assert_rows(
        decoded_df.select("html", "charset", "basis"),
        [(markup + COMPANY_NAME, charset, basis) for _, markup, charset, basis in CASES]
        + [
            (None, "cp949", "guess"),
            ("", "utf-8", "guess"),
            (None, "cp949", "guess"),
            (None, "utf-8", "header"),
        ],
    )


def test_cp949_pages_match_utf8_equivalents_in_downstream_jobs(spark, tmp_path):
    cells = [f"{COMPANY_NAME}(000001)", "\u1112\u1161\u11ab 😀(000002)"]
    html, fetch_date = page(*cells), day("2021-11-24")
    cp949_bytes = html.encode("cp949", "xmlcharrefreplace")
    pages = [
        ("twin", html.encode()),
        ("legacy", cp949_bytes),
        ("broken", cp949_bytes),
        ("broken", cp949_bytes + b"\xb0"),
    ]
    rows = [
        (fetch_id, theme, make_timestamp(fetch_date, fetch_id), 200, None, content)
        for fetch_id, (theme, content) in enumerate(pages)
    ]
    rows += [rows[1], (4, "timed out", make_timestamp(fetch_date), None, None, None)]
    pq.write_table(
        make_arrow_table(rows, PAGE_DOWNLOADS), tmp_path / "downloads.parquet"
    )
    pq.write_table(
        make_arrow_table([(name, name, "page") for name, _ in pages[:3]], THEMES),
        tmp_path / "themes.parquet",
    )

    for _ in range(2):
        result_df = page_decoding.page_charset_job(
            spark, f"{tmp_path}/downloads.parquet", str(tmp_path)
        )
    assert_rows(
        result_df.filter("row_no >= 4").select("fetch_id", "cell"),
        [(fetch_id, cell) for fetch_id in range(3) for cell in cells],
    )
    members_df = documents.theme_members(spark, str(tmp_path)).select("theme", "code")
    assert_rows(
        members_df,
        [(theme, cell[-7:-1]) for theme in ("twin", "legacy") for cell in cells],
    )
    assert (
        AppendTable(spark, str(tmp_path), page_decoding.DECODED_PAGES).read().count()
        == 5
    )
    undecodable_df = AppendTable(
        spark, str(tmp_path), page_decoding.UNDECODABLE_PAGES
    ).read()
    assert_rows(
        undecodable_df.select("fetch_id", "charset", "content"),
        [(3, "cp949", cp949_bytes + b"\xb0")],
    )
