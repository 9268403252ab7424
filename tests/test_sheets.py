"""Worksheet reshaping on one hand-made year sheet and its broken variants."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthwise.operators import sheets as W
from monthwise.operators.checks import duplicate_keys, total_surplus

CELL_SCHEMA = "workbook string, sheet string, row_idx int, col_idx int, value string, is_numeric boolean"
BOOK = "book.xlsx"


def _num(v):
    return (repr(float(v)), True)


def _txt(v):
    return (v, False)


# row -> {col: (value, is_numeric)}
LAYOUT = {
    0: {0: _txt("Monthly sales")},
    4: {
        0: _txt("Code"),
        1: _txt("Kind of Business"),
        2: _txt("Jan. 2026"),
        3: _txt("feb 2026"),
        4: _txt("Feb. 2026(r)"),
        5: _txt("Apr. 2026(p)"),
        6: _txt("Sept. 2026"),
        7: _txt("Dec. 2025"),
        8: _txt("CY CUM"),
    },
    5: {1: _txt(" not  adjusted ")},
    6: {1: _txt(" All stores, total"), 2: _num(100), 3: _num(1), 4: _num(110), 5: _num(130), 6: _num(9),
        7: _num(9), 8: _num(340)},
    7: {0: _num(441), 1: _txt("  Auto dealers "), 2: _num(40), 3: _num(1), 4: _txt("(S)"), 5: _txt("1,234"),
        6: _num(9), 7: _num(9), 8: _num(40)},
    8: {0: _num(999), 1: _txt("  "), 2: _num(5)},
    9: {0: _txt("44-45"), 1: _txt("Book stores"), 2: _num(7.5), 4: _num(0)},
    10: {1: _txt("ADJUSTED (2)")},
    11: {0: _num(441), 1: _txt("Auto dealers"), 2: _num(41)},
}


def cells(spark, layout=None, sheet="2026", extra_sheets=()):
    layout = LAYOUT if layout is None else layout
    rows = [(BOOK, sheet, r, c, v, n) for r, cols in layout.items() for c, (v, n) in cols.items()]
    for name in extra_sheets:
        rows.append((BOOK, name, 0, 0, "a note", False))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def test_layout_discovery(spark):
    c = cells(spark)
    markers = W.marker_rows(c).first()
    assert (markers["start_row"], markers["stop_row"]) == (5, 10)
    months = {r["month"]: r["col_idx"] for r in W.month_columns(c).collect()}
    assert months == {"Jan": 2, "Feb": 4, "Apr": 5}


def test_reshape_gives_twelve_rows_per_business(spark):
    t = W.Transform(cells(spark))
    rows = t.rows.collect()
    assert len(rows) == 36
    assert sum(r["sales"] is None for r in rows) == 30
    values = {(r["kind_of_business"], r["month"]): r["sales"] for r in rows if r["sales"] is not None}
    assert values == {
        ("All stores, total", "Jan"): Decimal("100.00"),
        ("All stores, total", "Feb"): Decimal("110.00"),
        ("All stores, total", "Apr"): Decimal("130.00"),
        ("Auto dealers", "Jan"): Decimal("40.00"),
        ("Book stores", "Jan"): Decimal("7.50"),
        ("Book stores", "Feb"): Decimal("0.00"),
    }
    codes = {r["kind_of_business"]: r["naics_code"] for r in rows}
    assert codes == {"All stores, total": None, "Auto dealers": "441", "Book stores": "44-45"}
    assert t.rejected.count() == 0
    stats = t.stats().first()
    assert (stats["worksheets"], stats["records"], stats["null_sales"]) == (1, 36, 30)


def test_non_year_sheets_are_skipped(spark):
    c = cells(spark, extra_sheets=["Notes", "2019 (old)"])
    assert W.Transform(c).rows.count() == 36
    assert {r["sheet"] for r in W.skipped_sheets(c).collect()} == {"Notes", "2019 (old)"}


def _reason(spark, c):
    return [(r["sheet"], r["reason"]) for r in W.Transform(c).rejected.collect()]


def test_no_year_sheet(spark):
    assert _reason(spark, cells(spark, sheet="Notes")) == [(None, "no year sheet")]


def test_too_small_sheet(spark):
    small = {r: v for r, v in LAYOUT.items() if r <= 5}
    assert _reason(spark, cells(spark, small)) == [("2026", "unexpected structure")]


def test_header_for_another_year(spark):
    assert _reason(spark, cells(spark, sheet="2024")) == [("2024", "no month header")]


@pytest.mark.parametrize("row,reason", [(5, "no start marker"), (10, "no stop marker")])
def test_missing_marker(spark, row, reason):
    layout = {r: v for r, v in LAYOUT.items() if r != row}
    assert _reason(spark, cells(spark, layout)) == [("2026", reason)]


def test_repeated_business_rejects_the_workbook(spark):
    layout = dict(LAYOUT)
    layout[8] = LAYOUT[6]
    c = cells(spark, layout)
    assert _reason(spark, c) == [(None, "duplicate key")]
    union = W.sheet_union(c)
    assert union.count() == 48
    dups = duplicate_keys(union, ["workbook", "year", "month", "naics_code", "kind_of_business"])
    assert total_surplus(dups) == 12


def test_marker_match_is_whole_value_and_column_one(spark):
    layout = dict(LAYOUT)
    layout[5] = {1: _txt("Not adjusted estimates follow")}
    layout[3] = {2: _txt("NOT ADJUSTED")}
    assert _reason(spark, cells(spark, layout)) == [("2026", "no start marker")]


def test_placeholder_row_of_an_empty_sheet(spark):
    c = cells(spark).unionByName(
        spark.createDataFrame([(BOOK, "2025", None, None, None, None)], CELL_SCHEMA)
    )
    reasons = _reason(spark, c)
    assert reasons == [("2025", "unexpected structure")]
    assert W.year_sheets(c).filter(F.col("sheet") == "2025").count() == 1
