import math

import pytest
from pyspark.sql.functions import col

from basketworks.functions import codes, dates, returns
from tests.builders import day, make_df, make_timestamp

NOV_24 = day("2021-11-24")
CASES = {
    codes.digits_only: (
        "string",
        {"가나(001230)": "001230", "3S(004560)": "3004560", "(１２３)": "", None: None},
    ),
    codes.without_prefix: (
        "string",
        {
            "A005930": "005930",
            "005930": None,
            "a005930": None,
            "A00A930": "00",
            "A": "",
            " A1 ": "1 ",
            None: None,
        },
    ),
    codes.download_file_name: (
        "string",
        {
            "x://h/i%20a b/p/u": "a b.xlsx",
            "x://h/i%20a/b/p/u": None,
            "x://h/i%20a%20b/p/u": "a.xlsx",
            "": None,
        },
    ),
    codes.workbook_theme: (
        "string",
        {"landing/a/b.xlsx": "b", "c.xlsx.xlsx": "c.xlsx", "d/e.XLSX": "e.XLSX"},
    ),
    dates.parse_date: (
        "string",
        {"2021-11-24": NOV_24, "20211124": NOV_24, "20200229": day("2020-02-29")}
        | dict.fromkeys(
            [
                "2021-02-29",
                "2021-1124",
                "2021-1-2",
                " 20211124",
                "20211124\n",
                "00000101",
                "soon",
                None,
            ]
        ),
    ),
    dates.utc_date: (
        "timestamp",
        {make_timestamp(NOV_24, 0): NOV_24, make_timestamp(NOV_24, 23.9999): NOV_24},
    ),
    dates.day_label: ("date", {NOV_24: "20211124"}),
    dates.month_label: ("date", {day("2021-01-01"): "2021-01"}),
    returns.is_usable: (
        "double",
        {1e-9: True} | dict.fromkeys([0.0, -1.0, math.nan, math.inf, None], False),
    ),
    returns.finite: (
        "double",
        {-1.0: -1.0} | dict.fromkeys([math.nan, math.inf, -math.inf, None]),
    ),
    returns.round_for_display: (
        "double",
        {0.0625: 0.062, 0.0125: 0.012, 0.5015: 0.501, -0.0635: -0.064},
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function(spark, function):
    data_type, expected = CASES[function]
    result_df = make_df(
        spark, f"x {data_type}", [(value,) for value in expected]
    ).select(function(col("x")))
    assert [result for (result,) in result_df.collect()] == list(expected.values())


def test_cumulative_return_skips_nulls_and_handles_total_loss(spark):
    returns_df = make_df(
        spark,
        "trade_date int, ret double",
        list(enumerate([0.5, None, 1.0, -1.0, 0.5])),
    )
    cumulative_df = returns_df.select(returns.cumulative(col("ret"), returns.by_date()))
    assert [value for (value,) in cumulative_df.collect()] == [
        0.5,
        None,
        2.0,
        -1.0,
        -1.0,
    ]
