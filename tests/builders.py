"""Builders for small test inputs. All companies, themes, prices, pages and corrupt files are synthetic."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketworks.sources import schemas

TABLE_NAMES = """trading_days themes listing prices market_snapshots members holdings theme_pages workbooks
                 stored_returns corporate_actions workbook_downloads""".split()
SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_timestamp(base_date: date, hours: float = 8) -> datetime:
    return datetime.combine(base_date, time(), UTC) + timedelta(hours=hours)


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def write_market_data(folder: Path, **tables: list[tuple]) -> str:
    """Write each market data table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_NAMES:
        pq.write_table(
            make_arrow_table(tables.get(name, []), getattr(schemas, name.upper())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def price(code: str, trade_date: date, close: float | None, hours: float = 8) -> tuple:
    return (
        code,
        trade_date,
        None,
        None,
        None,
        close,
        1,
        make_timestamp(trade_date, hours),
    )


def make_price_rows(
    codes: str, closes_by_date: dict[str, list[float | None]]
) -> list[tuple]:
    """Build price feed rows from a list of closing prices per date. A None close omits that stock's row."""
    cells = [
        (code, iso_date, close)
        for iso_date, row in closes_by_date.items()
        for code, close in zip(codes, row, strict=True)
    ]
    return [
        price(code, day(iso_date), close)
        for code, iso_date, close in cells
        if close is not None
    ]


def report(code: str, snapshot_date: date, market_cap: int | None) -> tuple:
    return code, snapshot_date, 1.0, market_cap, 1, 1, 1


def listed(code: str, name: str | None = None, sector: str | None = None) -> tuple:
    return code, name, "MAIN", sector, None, "2020-01-02", None


def page(*cells: str) -> str:
    rows = "".join(
        f"<tr><td>{escape(cell)}</td><td>note 1</td></tr>"
        for cell in ("title", "", "2021", "name", *cells)
    )
    return f"<html><body><table>{rows}</table><table><tr><td>other(999999)</td></tr></table></body></html>"


def workbook(
    rows: dict[int, list],
    string_format: str = "shared",
    sheet_name: str = "Constituents",
) -> bytes:
    """Build an XLSX file with `rows` (keyed by row number) on its second sheet, using shared, inline or rich strings."""
    shared_strings = []

    def render_cell(address: str, value: str | float) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if string_format == "rich":
            text = f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r><rPh><t>hint</t></rPh>"
        if string_format == "inline":
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = [
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    body = "".join(
        render_row(row_number, values) for row_number, values in sorted(rows.items())
    )
    parts = {
        "xl/workbook.xml": f"""<workbook xmlns="{SHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>
            <sheet name="Cover" r:id="r1"/><sheet name="{sheet_name}" r:id="r2"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="r1" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet2.xml"/>
            <Relationship Id="r2" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet1.xml"/>
            <Relationship Id="r3" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SHEET_NS}"><sheetData>{body}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SHEET_NS}"><sheetData/></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_member_workbook(*codes: str) -> bytes:
    members = {
        8 + i: ["sector", "group", f"A{code}", f"name {code}"]
        for i, code in enumerate(codes)
    }
    return workbook(
        {1: ["Sector", "Group", "Code", "Name"], 3: ["base", 1000], **members}
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate a small market dataset with gaps, ties, duplicates, corrections, nulls and near-identical names."""
    rng = random.Random(seed)
    weekdays = [
        calendar_date
        for n in range(400)
        if (calendar_date := day("2020-11-02") + timedelta(days=n)).weekday() < 5
    ]
    days = [
        weekday
        for weekday in weekdays
        if weekday.month != 4 and (weekday >= day("2021-11-19") or rng.random() < 0.3)
    ]
    codes = [f"{n:06d}" for n in range(1, 17)]
    baskets = {
        "wide": codes,
        "copy": codes[:4],
        "copy ": codes[:4],
        "Copy": codes[:4],
        "\uac00 composed": codes[:6],
        "\u1100\u1161 decomposed": codes[2:8],
        "\U0001f600 'a/b' & c": codes[4:11],
        "\uff21" * 101: [codes[1], codes[8]],
        "flat": [codes[10]],
        "late": [codes[11]],
        "gone": [codes[12], "900001"],
        "never priced": codes[13:],
        "nothing valid": ["", None, " 000001", "1"],
    }
    prices, snapshots = [], []
    for code in ["000000", *codes[:13], "900001"]:
        active_days = {codes[11]: days[-12:], codes[12]: days[:25]}.get(code, days)
        close = 100.0
        shares = rng.choice([10, 10, 500, 10**16 if code == codes[0] else 40])
        for trade_date in active_days:
            close = (
                close
                if code == codes[10]
                else max(20.0, close + rng.choice([-10, -5, 0, 0, 5, 10]))
            )
            shares += 10 * (rng.random() < 0.05)
            prices += _make_edge_case_price_rows(rng, code, trade_date, close)
            market_cap = rng.choice([int(close) * shares] * 20 + [0, None, -5])
            row = (
                code,
                trade_date,
                rng.choice([close] * 9 + [2 * close, 0.0, None, math.nan]),
                market_cap,
                1,
            )
            row += (
                rng.choice([5, 70, 900, 0, None, -3]),
                rng.choice([shares] * 20 + [0, None]),
            )
            snapshots += [row] * rng.choice([1] * 12 + [0, 2])

    holdings = [
        (
            review_date,
            theme,
            code,
            None,
            rng.choice(["a", "b", "0", None]),
            rng.choice(["x", "", "0", None]),
        )
        for theme, basket in baskets.items()
        for review_date in [
            day("2020-10-20") + timedelta(days=rng.randrange(395)) for _ in range(5)
        ]
        for code in (basket * 2 if rng.random() < 0.9 else [None])
        if code is None or rng.random() < 0.6
    ]
    fetches = [
        (
            theme,
            make_timestamp(day("2021-11-25"), rng.randrange(3)),
            rng.choice([200] * 8 + [503, None]),
            html,
        )
        for theme, basket in baskets.items()
        for html in [
            page(*[f"Q&Z({code})" for code in basket * 2 if rng.random() < 0.6])
            for _ in range(4)
        ]
    ]
    fetches += [
        ("flat", make_timestamp(day("2021-11-26")), 200, None),
        ("stray", make_timestamp(days[-1]), 200, page("x(000001)")),
    ]
    catalog = [
        (theme, origin)
        for theme in [*baskets, "wide", "absent"]
        for origin in ("page", "workbook", "manual")
    ]
    return {
        "trading_days": [(trade_date,) for trade_date in days],
        "themes": [(f"id{i}", *entry) for i, entry in enumerate(catalog)],
        "listing": [
            listed(
                code,
                rng.choice(["same", "same ", None, code]),
                rng.choice(["a", "b", None]),
            )
            for code in codes
        ],
        "prices": rng.sample(prices, len(prices)),
        "market_snapshots": [*snapshots, report(codes[0], day("2021-04-04"), 7)],
        "members": [
            (theme, code)
            for theme, basket in baskets.items()
            for code in [*basket, basket[0]]
        ],
        "holdings": [
            *holdings,
            (day("2022-03-01"), "future", codes[0], None, None, None),
        ],
        "theme_pages": [
            (i, *fetch)
            for i, fetch in zip(rng.sample(range(99), 99), fetches, strict=False)
        ],
        "workbooks": [
            (
                f"landing/{theme}.xlsx",
                (
                    b""
                    if theme == "gone"
                    else make_member_workbook(*filter(None, basket * 2))
                ),
            )
            for theme, basket in baskets.items()
        ],
        "stored_returns": [
            (
                trade_date,
                theme,
                rng.choice([0.0625, 0.0125, 0.5015, -1.0, 0.0, None, math.nan]),
            )
            for trade_date in [*days[-20:-8], day("2021-04-04")]
            for theme in [*baskets, "retired"]
            if rng.random() < 0.8
        ],
        "corporate_actions": [
            _make_edge_case_notice(rng, notice_id, codes, days)
            for notice_id in range(200)
        ],
    }


def _make_edge_case_notice(
    rng: random.Random, notice_id: int, codes: list[str], days: list[date]
) -> tuple:
    ex_date = rng.choice(
        [
            *days[::20],
            day("2020-01-01"),
            day("2021-04-04"),
            day("2021-04-05"),
            day("2022-01-01"),
        ]
    )
    ratio, cash = (
        rng.choice([0.5, 2.0, 2.0, 1.0, 4.0, None, math.nan, 0.0]) for _ in range(2)
    )
    kind = rng.choice(["split", "dividend", "dividend", "merger"])
    cancelled = rng.choice([False, False, None, True])
    return (
        notice_id,
        rng.choice(codes[::2]),
        kind,
        ex_date,
        ratio,
        cash,
        cancelled,
        make_timestamp(days[0], rng.randrange(2)),
    )


def _make_edge_case_price_rows(
    rng: random.Random, code: str, trade_date: date, close: float
) -> list[tuple]:
    valid_row = price(code, trade_date, close)
    variants = [
        [],
        [valid_row, valid_row],
        [valid_row, price(code, trade_date, close - 1)],
        [
            price(code, trade_date, close + 7, hours=0),
            price(code, trade_date, close, hours=24),
        ],
        [price(code, trade_date, close, hours=24 * 20)],
        [
            valid_row,
            price(
                code,
                trade_date,
                rng.choice([None, math.nan, math.inf, 0.0, -1.0]),
                hours=9,
            ),
        ],
        [price(code, trade_date, math.nan)],
        [
            valid_row,
            price(
                code,
                trade_date + timedelta(days=5 - trade_date.weekday()),
                close,
                hours=-1,
            ),
        ],
    ]
    return rng.choice(variants) if rng.random() < 0.2 else [valid_row]
