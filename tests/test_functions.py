"""Column expressions: markers, codes, month headers, numbers, years, months, ratios."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthwise.functions.calendar import month_name, month_number, period_date
from monthwise.functions.numbers import amount, amount_out_of_range, ratio, strict_year
from monthwise.functions.text import code_normalize, label_column_name, marker_normalize, missing_to_null, strip
from monthwise.operators import sheets as W


def _one(spark, expr, *values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_marker_normalize(spark):
    got = _one(spark, marker_normalize("v"), "NOT ADJUSTED", "ADJUSTED (2)", " not  adjusted\t", None, "straße")
    assert got == ["NOTADJUSTED", "ADJUSTED(2)", "NOTADJUSTED", "", "STRASSE"]


def test_code_normalize(spark):
    df = spark.createDataFrame(
        [("441.0", True), ("44-45", False), ("441.0", False), (" 4413 ", False), ("  ", False), ("7.5", True)],
        "v string, n boolean",
    )
    got = [r[0] for r in df.select(code_normalize(F.col("v"), F.col("n"))).collect()]
    assert got == ["441", "44-45", "441.0", "4413", None, "7.5"]


def test_month_header_detection(spark):
    header = ["Code", "Trade", "MAR 2026", "jun.2026 (r)", "oct\u00a02026", "Dec. 2025", "Sept. 2026", "nov. 2026(p)",
              "NOV\u20092026\u00a0(r)", "TOTAL", "May 20 26", "Aug. 2026 (a)(b)"]
    rows = [("b", "2026", 4, i, v, False) for i, v in enumerate(header)]
    cells = spark.createDataFrame(rows, "workbook string, sheet string, row_idx int, col_idx int, value string, "
                                        "is_numeric boolean")
    got = {r["month"]: r["col_idx"] for r in W.month_columns(cells).collect()}
    assert got == {"Mar": 2, "Jun": 3, "Oct": 4, "Nov": 8}


def test_strip_covers_tabs_and_no_break_spaces(spark):
    assert _one(spark, strip("v"), "  a b\t", "x") == ["a b", "x"]


def test_amount_parsing(spark):
    values = [" 12 ", "1e3", "12.345", ".5", "(S)", "(NA)", "$5", "1,234", "4 521", "inf", "nan", "NA", None,
              "1e17", "-12.345"]
    got = _one(spark, amount("v"), *values)
    assert got == [Decimal("12.00"), Decimal("1000.00"), Decimal("12.35"), Decimal("0.50"), None, None, None,
                   None, None, None, None, None, None, None, Decimal("-12.35")]
    flags = _one(spark, amount_out_of_range("v"), *values)
    assert flags == [False] * 13 + [True, False]


def test_strict_year(spark):
    got = _one(spark, strict_year("v"), "2021", " 2021", "2025.0", "2025.7", "70000", "abc", "20O4", "", None, "0")
    assert got == [2021, 2021, 2025, None, None, None, None, None, None, None]


def test_month_names_and_numbers(spark):
    name = month_name("v")
    got = _one(spark, F.struct(name, month_number(name)), " jAN ", "January", "Sept", "13", "Mey", "NaN", None, "dec")
    assert [tuple(r) for r in got] == [("Jan", 1), ("January", None), ("Sept", None), ("13", None),
                                       ("Mey", None), (None, None), (None, None), ("Dec", 12)]


def test_period_date(spark):
    df = spark.createDataFrame([(2024, 2), (None, 3), (2024, None), (2024, 13)], "y int, m int")
    got = [r[0] for r in df.select(period_date("y", "m")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-02-01", None, None, None]


def test_ratio_follows_signed_infinity(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)], "n double, d double")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(1.5)


def test_missing_tokens(spark):
    got = _one(spark, missing_to_null("v"), "", "NULL", "#N/A", "-1.#QNAN", "n/a", "null ", "x")
    assert got == [None, None, None, None, None, "null ", "x"]


def test_label_column_name():
    assert label_column_name("Bicycle shops, all districts") == "bicycle_shops_all_districts"
    assert label_column_name("Children's wear — Ruñokamer borough") == "children_s_wear_runokamer_borough"
