"""Operators on small made-up tables whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.operators import checks
from monthwise.operators import extract as X
from monthwise.operators import series as S

SCHEMA = "sales_date date, year int, month int, month_name string, naics_code string, kind_of_business string, sales decimal(18,2)"


def _table(spark, rows):
    """``rows`` are (year, month, code, label, sales)."""
    full = [(dt.date(y, m, 1), y, m, f"M{m}", c, k, None if v is None else float(v)) for y, m, c, k, v in rows]
    df = spark.createDataFrame(full, SCHEMA.replace("decimal(18,2)", "double"))
    return df.withColumn("sales", F.col("sales").cast("decimal(18,2)"))


ROWS = [
    (2020, 1, "1", "Inns", 10), (2020, 2, "1", "INNS", 30), (2021, 1, "1", "inns", 50), (2021, 2, "1", "Inns", None),
    (2020, 1, "2", "Cafés", 1), (2021, 1, "2", "Cafes", 4), (2021, 1, "3", "Cafés and bars", 7), (2021, 3, None, "Shut", None),
]


@pytest.fixture(scope="module")
def sales(spark):
    return _table(spark, ROWS)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_canonical_project_strips_labels_and_renames(spark):
    columns = "source_file string, file_time timestamp, line_no long, year string, month string, naics_code string, kind_of_business string, sales string"
    line = ("f", None, 2, " 2020", "jan", "NULL", "  Inns\t", "1,0")
    extract = spark.createDataFrame([(*line, "x"), (*line[:6], None, None, "x")], columns + ", extra string")
    projected = X.canonical_project(extract)
    assert projected.columns == ["source_file", "file_time", "line_no", "year", "month_name", "naics_code", "kind_of_business", "sales"]
    assert _rows(projected.drop("file_time")) == [("f", 2, " 2020", "jan", "NULL", "Inns", "1,0"), ("f", 2, " 2020", "jan", "NULL", None, None)]


def test_constraint_violations(spark):
    good = ("2020-01-01", 2020, 1, "Jan", "1", "Inns", 1.0)
    rows = [good, (*good[:6], 2.0), ("2020-02-01", 2020, 13, "Feb", "1", "Inns", None), ("2020-03-01", 2020, 3, "Mar", "1", None, 1.0), (None, *good[1:])]
    df = spark.createDataFrame([(i, *r, "2020-01-01") for i, r in enumerate(rows)], "sales_id long, d string, year int, month int, month_name string, naics_code string, kind_of_business string, s double, t string")
    df = df.select("sales_id", F.col("d").cast("date").alias("sales_date"), "year", "month", "month_name", "naics_code", "kind_of_business",
                   F.col("s").cast("decimal(18,2)").alias("sales"), F.col("t").cast("timestamp").alias("created_at"))
    found = {r.rule: r.violations for r in checks.constraint_violations(df).collect()}
    assert {rule: n for rule, n in found.items() if n} == {"sales_date_not_null": 1, "month_range": 1, "label_width": 1, "unique_key": 1}


def test_requested_series_without_figures(spark, sales):
    groups = spark.createDataFrame([("g", "CAFES", 1), ("g", "shut", 2), ("h", "Missing", 1)], "group_name string, kind_of_business string, position int")
    assert sorted(_rows(checks.missing_series(groups, sales).select("group_name", "kind_of_business"))) == [("g", "shut"), ("h", "Missing")]


def test_wide_tables(sales):
    day = lambda y, m: dt.date(y, m, 1)
    monthly = S.monthly_pivot(sales, ["inns", "Cafés"])
    assert monthly.columns == ["sales_date", "inns", "cafes"]
    assert _rows(monthly) == [(day(2020, 1), 10, 1), (day(2020, 2), 30, None), (day(2021, 1), 50, 4)]
    assert _rows(S.annual_pivot(sales, ["Cafés", "Inns"])) == [(2020, 1, 40), (2021, 4, 50)]
    assert _rows(S.rolling_comparison(sales, ["Inns", "Cafés"], 2)) == [(day(2020, 1), None, None), (day(2020, 2), 20.0, None), (day(2021, 1), 40.0, None)]


def test_order_and_preview(sales):
    day = lambda y, m: dt.date(y, m, 1)
    assert _rows(S.series_order(sales, ["Inns", "cafés"])) == [
        (1, day(2020, 1), "cafés", 1), (2, day(2020, 1), "Inns", 10), (3, day(2020, 2), "Inns", 30),
        (4, day(2021, 1), "cafés", 4), (5, day(2021, 1), "Inns", 50),
    ]
    assert _rows(S.series_preview(sales, "Inns", 2)) == [(day(2020, 1), 10), (day(2020, 2), 30)]
