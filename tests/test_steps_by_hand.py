"""Check individual steps against hand-computed results on a minimal dataset."""

import pytest

from basketworks.plans import load_steps, study_steps
from tests.builders import day, listed, make_price_rows, write_market_data
from tests.compare import assert_rows

JANUARY, FEBRUARY, MARCH = map(day, ("2021-01-29", "2021-02-26", "2021-03-31"))
MAX_LENGTH_NAME = "한" * 100
THEMES = [
    ("1", "a b", "workbook"),
    ("2", "a/b", "workbook"),
    ("3", "a%20b", "workbook"),
]
THEMES += [("4", MAX_LENGTH_NAME, "page"), ("5", MAX_LENGTH_NAME + " ", "manual")]
HOLDINGS = [
    (JANUARY, theme, code, None, None, None)
    for theme, code in [("U", "A"), ("U", "B"), *[("T", None)] * 2]
]
MARKET = {
    "themes": THEMES,
    "listing": [listed("A", "Alpha", "tools"), listed("B"), listed("C")],
    "members": [("T", code) for code in ("A", "A", "B", "C", "unlisted", None)],
    "holdings": HOLDINGS,
    "prices": make_price_rows(
        "ABC",
        {
            "2021-01-29": [10, 10, 10],
            "2021-02-26": [11, 13, 11],
            "2021-03-31": [None, 12, 12],
        },
    ),
    "stored_returns": [
        (day("2021-01-28"), "T", None),
        (JANUARY, "T", 0.0),
        (FEBRUARY, "T ", -0.5),
    ],
}
EXPECTED = {
    load_steps.theme_catalog: [(*theme, theme[0] != "5") for theme in THEMES],
    load_steps.source_locator: [
        ("1", "https://indices.example/1/provider%20a b/price/uncapped"),
        ("2", "https://indices.example/2/provider%20a/b/price/uncapped"),
        ("3", "https://indices.example/3/provider%20a%20b/price/uncapped"),
        ("4", "https://themes.example/detail?code=4"),
    ],
    load_steps.locator_file_name: [
        ("1", "a b.xlsx", True),
        ("2", None, False),
        ("3", "a.xlsx", False),
    ],
    load_steps.stamp_holdings: [
        (day("2021-11-24"), "T", *stock, None)
        for stock in [("A", "Alpha", "tools"), ("B", None, None), ("C", None, None)]
    ],
    load_steps.distinct_keys: [("T", "2021-01"), ("T ", "2021-02")],
    load_steps.high_water_mark: [(FEBRUARY,)],
    study_steps.theme_filter: HOLDINGS[2:],
    study_steps.order_winners: [
        ("T", FEBRUARY, ["B", "A", "C"]),
        ("T", MARCH, ["C", "A", "B"]),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_market_data(tmp_path_factory.mktemp("steps"), **MARKET)


@pytest.mark.parametrize("step", EXPECTED, ids=lambda step: step.__name__)
def test_step_returns_expected_rows(spark, data_dir, step):
    assert_rows(step(spark, data_dir), EXPECTED[step])


def test_only_null_returns_are_filled_and_flagged(spark, data_dir):
    filled = study_steps.fill_missing(spark, data_dir).select("rtn", "was_missing")
    assert_rows(filled, [(0.0, True), (0.0, False), (-0.5, False)])
