"""Reshaping worksheet cells into the long monthly table.

Input is a cell table ``(workbook, sheet, row_idx, col_idx, value, is_numeric)`` with one
row per non-empty cell at its 0-based position; a sheet without cells has one placeholder
row with NULL position. Positions are data, since DataFrames have no row order.

A year sheet has a name that is four digits once stripped. Its layout: row 4 holds month
headers; column 1 holds labels and the section markers; a ``NOT ADJUSTED`` marker opens
the section that is kept and the next ``ADJUSTED(2)`` marker closes it; column 0 holds the
industry code. Every labelled row strictly inside the section is a business and yields
twelve monthly rows.

Everything here is grouped by sheet or row with partial aggregation. The per-sheet tables
(markers, month columns, rejected workbooks) are small, and adaptive execution turns their
joins into broadcast joins once it has measured them; an oversized sheet is never gathered
into one task, only its individual rows are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.calendar import MONTH_ABBREVIATIONS, header_month
from monthwise.functions.numbers import amount
from monthwise.functions.text import code_normalize, marker_normalize, strip
from monthwise.sources.tables import work_root, write_once

SHEET = ["workbook", "sheet"]
ROW = ["workbook", "sheet", "row_idx"]
CELL_COLUMNS = ["workbook", "sheet", "row_idx", "col_idx", "value", "is_numeric"]
LONG_COLUMNS = ["workbook", "year", "month", "naics_code", "kind_of_business", "sales"]

# The section markers, in their normalized form (upper case, white space deleted).
START_MARKER = "NOTADJUSTED"
STOP_MARKER = "ADJUSTED(2)"
# 0-based position of the month header row, and of the code and label columns.
HEADER_ROW = 4
CODE_COL = 0
LABEL_COL = 1
# A year sheet needs at least this many rows and columns.
MIN_ROWS = 7
MIN_COLS = 3

# Sheet problems, in the order they are checked.
REASON_STRUCTURE = "unexpected structure"
REASON_HEADER = "no month header"
REASON_START = "no start marker"
REASON_STOP = "no stop marker"
REASON_NO_YEAR_SHEET = "no year sheet"
REASON_DUPLICATE = "duplicate key"
REASON_ADJUSTED_DUPLICATE = "duplicate adjusted key"


def sheet_year(sheet: str | Column) -> Column:
    """The year of a sheet named by four digits (outer white space allowed), else NULL."""
    name = strip(sheet)
    return F.when(name.rlike(r"^[0-9]{4}$"), name.cast("int"))


def year_sheets(cells: DataFrame) -> DataFrame:
    """One row per (workbook, sheet) whose name is a year, with that year."""
    return (
        cells.select(*SHEET)
        .distinct()
        .withColumn("year", sheet_year("sheet"))
        .filter(F.col("year").isNotNull())
    )


def skipped_sheets(cells: DataFrame) -> DataFrame:
    """Sheets that are not year sheets and are skipped."""
    return cells.select(*SHEET).distinct().filter(sheet_year("sheet").isNull())


def label_markers(cells: DataFrame) -> DataFrame:
    """Normalized column-1 cells, the form markers are compared in."""
    return cells.filter(F.col("col_idx") == LABEL_COL).select(*ROW, marker_normalize("value").alias("marker"))


def codes(cells: DataFrame) -> DataFrame:
    """Normalized column-0 cells: industry codes without spreadsheet artifacts."""
    return cells.filter(F.col("col_idx") == CODE_COL).select(
        *ROW, code_normalize(F.col("value"), F.col("is_numeric")).alias("naics_code")
    )


def sheet_facts(cells: DataFrame) -> DataFrame:
    """One row per sheet of every workbook, from one aggregation pass over the cells.

    ``year`` (NULL unless a year sheet), the extent (``_max_row``, ``_max_col``), the first
    start-marker row, ``_m_<Mon>`` the rightmost header column of each month of the sheet's
    year, and the first stop-marker row after the start (from a second pass over the few
    stop-marker cells). Header and marker tests only run on row-4 and column-1 cells.
    """
    year = sheet_year("sheet")
    with_year = cells.withColumn("year", year)
    label_cell = F.col("col_idx") == LABEL_COL
    marker = F.when(label_cell, marker_normalize("value"))
    month = F.when(F.col("row_idx") == HEADER_ROW, header_month("value", "year"))
    facts = with_year.groupBy(*SHEET, "year").agg(
        F.max("row_idx").alias("_max_row"),
        F.max("col_idx").alias("_max_col"),
        F.min(F.when(marker == START_MARKER, F.col("row_idx"))).cast("int").alias("start_row"),
        *[F.max(F.when(month == m, F.col("col_idx"))).alias(f"_m_{m}") for m in MONTH_ABBREVIATIONS],
    )
    stops = (
        with_year.filter(label_cell & (marker_normalize("value") == STOP_MARKER))
        .select(*SHEET, "row_idx")
        .join(facts.select(*SHEET, "start_row"), SHEET)
        .filter(F.col("row_idx") > F.col("start_row"))
        .groupBy(*SHEET)
        .agg(F.min("row_idx").cast("int").alias("stop_row"))
    )
    return facts.join(stops, SHEET, "left")


def _year_facts(cells: DataFrame, facts: DataFrame | None) -> DataFrame:
    facts = sheet_facts(cells) if facts is None else facts
    return facts.filter(F.col("year").isNotNull())


def marker_rows(cells: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Per year sheet: the first start-marker row and the first stop-marker row after it."""
    return _year_facts(cells, facts).select(*SHEET, "start_row", "stop_row")


def month_columns(cells: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Per year sheet and month: the rightmost header column for that month of its year."""
    per_month = F.array(
        *[F.struct(F.lit(m).alias("month"), F.col(f"_m_{m}").alias("col_idx")) for m in MONTH_ABBREVIATIONS]
    )
    return (
        _year_facts(cells, facts)
        .select(*SHEET, F.explode(per_month).alias("_h"))
        .select(*SHEET, "_h.month", F.col("_h.col_idx").cast("int").alias("col_idx"))
        .filter(F.col("col_idx").isNotNull())
    )


def _has_header() -> Column:
    return F.coalesce(*[F.col(f"_m_{m}") for m in MONTH_ABBREVIATIONS]).isNotNull()


def section_cells(cells: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Cells strictly between each year sheet's start and stop markers."""
    bounds = _year_facts(cells, facts).filter(F.col("stop_row").isNotNull()).select(*SHEET, "start_row", "stop_row")
    inside = cells.join(bounds, SHEET).filter(
        (F.col("row_idx") > F.col("start_row")) & (F.col("row_idx") < F.col("stop_row"))
    )
    return inside.select(*CELL_COLUMNS)


def business_rows(section: DataFrame) -> DataFrame:
    """Section rows whose stripped column-1 text is not empty, with that label."""
    label = strip("value")
    return section.filter((F.col("col_idx") == LABEL_COL) & F.col("value").isNotNull() & (label != "")).select(
        *ROW, label.alias("kind_of_business")
    )


def monthly_cells(cells: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Twelve rows per business row: month, year, label, code and the month's cell text.

    A row's cells are gathered into a map by column (bounded by the sheet width), with the column of
    each month of its sheet. Label, code and months are all taken from there, so the cells meet the
    sheets' facts once. Sheets without any month header give nothing.
    """
    months = F.array(
        *[F.struct(F.lit(m).alias("month"), F.col(f"_m_{m}").cast("int").alias("column")) for m in MONTH_ABBREVIATIONS]
    )
    bounds = _year_facts(cells, facts).filter(_has_header() & F.col("stop_row").isNotNull())
    inside = cells.join(bounds.select(*SHEET, "start_row", "stop_row", months.alias("_months")), SHEET).filter(
        (F.col("row_idx") > F.col("start_row")) & (F.col("row_idx") < F.col("stop_row"))
    )
    rows = inside.groupBy(*ROW).agg(
        F.map_from_entries(F.collect_list(F.struct("col_idx", F.struct("value", "is_numeric")))).alias("_cells"),
        F.any_value("_months").alias("_months"),
    )
    cell = lambda column: F.try_element_at(F.col("_cells"), column)
    rows = rows.withColumn("kind_of_business", strip(cell(F.lit(LABEL_COL))["value"])).filter(F.col("kind_of_business") != "")
    code = cell(F.lit(CODE_COL))
    return rows.select(*ROW, "kind_of_business", "_cells", F.inline("_months")).select(
        *ROW,
        "month",
        sheet_year("sheet").alias("year"),
        code_normalize(code["value"], code["is_numeric"]).alias("naics_code"),
        "kind_of_business",
        F.when(F.col("column").isNotNull(), cell(F.col("column"))["value"]).alias("sales_value"),
    )


def sheet_problems(cells: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Year sheets that cannot be reshaped, with the first reason, and workbooks without
    any year sheet (``sheet`` NULL)."""
    facts = sheet_facts(cells) if facts is None else facts
    too_small = (
        F.col("_max_row").isNull()
        | (F.col("_max_row") + 1 < MIN_ROWS)
        | F.col("_max_col").isNull()
        | (F.col("_max_col") + 1 < MIN_COLS)
    )
    reason = (
        F.when(too_small, F.lit(REASON_STRUCTURE))
        .when(~_has_header(), F.lit(REASON_HEADER))
        .when(F.col("start_row").isNull(), F.lit(REASON_START))
        .when(F.col("stop_row").isNull(), F.lit(REASON_STOP))
    )
    bad_sheets = (
        facts.filter(F.col("year").isNotNull())
        .select(*SHEET, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    no_year = (
        facts.groupBy("workbook")
        .agg(F.count_if(F.col("year").isNotNull()).alias("_year_sheets"))
        .filter(F.col("_year_sheets") == 0)
        .select("workbook", F.lit(None).cast("string").alias("sheet"), F.lit(REASON_NO_YEAR_SHEET).alias("reason"))
    )
    return bad_sheets.unionByName(no_year)


def long_rows(monthly: DataFrame) -> DataFrame:
    """Monthly cells with the code and amount converted, in the interchange layout."""
    return monthly.select(
        "workbook",
        "year",
        "month",
        "naics_code",
        "kind_of_business",
        amount("sales_value").alias("sales"),
        "sheet",
    )


def sheet_union(cells: DataFrame) -> DataFrame:
    """Long rows of every year sheet that passes the structure check, repeats kept."""
    work_root(cells.sparkSession)
    facts = sheet_facts(cells).checkpoint(eager=True)
    problems = sheet_problems(cells, facts).filter(F.col("sheet").isNotNull()).select(*SHEET)
    sound = facts.join(problems, SHEET, "left_anti")
    return long_rows(monthly_cells(cells, sound)).select(*LONG_COLUMNS)


class Transform:
    """The transform of a cell table: accepted long rows, rejected workbooks, statistics.

    A workbook is rejected whole when it has no year sheet, a year sheet fails the
    structure check, or its long rows repeat (year, month, code, label), NULL codes equal.
    """

    def __init__(self, cells: DataFrame, materialize: bool = True):
        self.cells = cells
        self.facts = sheet_facts(cells)
        if materialize:  # one row per sheet, read for every output
            work_root(cells.sparkSession)
            self.facts = self.facts.checkpoint(eager=True)
        self.problems = sheet_problems(cells, self.facts)
        monthly = long_rows(monthly_cells(cells, self.facts))
        if materialize:
            # The long rows feed both the repeated-key check and the output: write them once
            # to the shared checkpoint folder instead of reshaping the cells twice.
            monthly = monthly.checkpoint(eager=True)
        repeated = (
            monthly.groupBy("workbook", "year", "month", "naics_code", "kind_of_business")
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select("workbook")
            .distinct()
            .select("workbook", F.lit(None).cast("string").alias("sheet"), F.lit(REASON_DUPLICATE).alias("reason"))
        )
        findings = self.problems.unionByName(repeated)
        order = (
            F.when(F.col("reason") == REASON_NO_YEAR_SHEET, 0)
            .when(F.col("reason") == REASON_DUPLICATE, 2)
            .otherwise(1)
        )
        first = findings.groupBy("workbook").agg(
            F.min(F.struct(order.alias("o"), F.coalesce(F.col("sheet"), F.lit("")).alias("s"), "reason", "sheet")).alias("f")
        )
        self.rejected = first.select("workbook", F.col("f.sheet").alias("sheet"), F.col("f.reason").alias("reason"))
        keep = self.rejected.select("workbook")
        self.monthly = monthly.join(keep, "workbook", "left_anti")
        self.rows = self.monthly.select(*LONG_COLUMNS)

    def stats(self) -> DataFrame:
        """Per accepted workbook: year sheets, records, NULL sales and the year range."""
        sheets = self.facts.filter(F.col("year").isNotNull()).groupBy("workbook").agg(
            F.count(F.lit(1)).alias("worksheets"),
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
        )
        records = self.rows.groupBy("workbook").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("sales").isNull()).alias("null_sales")
        )
        keep = self.rejected.select("workbook")
        return (
            sheets.join(keep, "workbook", "left_anti")
            .join(records, "workbook", "left")
            .select(
                "workbook",
                "worksheets",
                F.coalesce("records", F.lit(0)).alias("records"),
                F.coalesce("null_sales", F.lit(0)).alias("null_sales"),
                "earliest_year",
                "latest_year",
            )
        )


class AdjustedSales(NamedTuple):
    rows: DataFrame
    rejected: DataFrame


def official_adjusted_sales(cells: DataFrame, folder: str) -> AdjustedSales:
    """The figures below the marker that ends the kept section: the official seasonally adjusted ones.

    Beside each stand the unadjusted figure of the same workbook, month, code and label, and the factor
    between both. Only figures give rows, so footnotes and suppressed months don't. A workbook is also
    rejected if a code and label repeat among a year's adjusted rows with figures.
    """
    transform = Transform(cells)
    below = transform.facts.withColumn("start_row", F.col("stop_row")).withColumn("stop_row", F.col("_max_row") + 1)
    figures = monthly_cells(cells, below).withColumn("adjusted_sales", amount("sales_value")).where("adjusted_sales is not null")
    figures = write_once(figures.drop("sales_value"), folder, "adjusted_cells")
    repeated = (
        figures.select(*ROW, "year", "naics_code", "kind_of_business").distinct()
        .groupBy("workbook", "year", "naics_code", "kind_of_business").count().where(F.col("count") > 1)
        .select("workbook").distinct()
    )
    further = repeated.join(transform.rejected, "workbook", "left_anti").select(
        "workbook", F.lit(None).cast("string").alias("sheet"), F.lit(REASON_ADJUSTED_DUPLICATE).alias("reason")
    )
    rejected = write_once(transform.rejected.union(further), folder, "quarantine")
    adjusted, plain = figures.join(rejected, "workbook", "left_anti").alias("a"), transform.rows.alias("p")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"p.{c}")) for c in LONG_COLUMNS if c != "sales"]
    factor = F.when(F.col("adjusted_sales") != 0, F.col("sales").cast("double") / F.col("adjusted_sales").cast("double"))
    rows = adjusted.join(plain, same, "left").select(
        *[f"a.{c}" for c in LONG_COLUMNS if c != "sales"], "sales", "adjusted_sales", factor.alias("seasonal_factor")
    )
    return AdjustedSales(rows, rejected)
