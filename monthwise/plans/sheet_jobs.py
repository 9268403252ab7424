"""Jobs over worksheet cells (the ``sheet_cells`` table): layout discovery and reshaping.

Each job takes a Spark session and the folder holding ``sheet_cells.parquet`` and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators import sheets as W
from monthwise.sources import csv_files
from monthwise.sources.tables import read_table, run_folder, write_once

CELLS_TABLE = "sheet_cells"


def cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CELLS_TABLE)


def year_sheet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year sheets of each workbook; the others are listed in the run folder's ``skipped``."""
    cells = cell_table(spark, data_dir)
    write_once(W.skipped_sheets(cells), run_folder(spark, "year_sheet_filter"), "skipped")
    return W.year_sheets(cells)


def skipped_sheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets skipped because their name is not a year."""
    return W.skipped_sheets(cell_table(spark, data_dir))


def marker_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.label_markers(cell_table(spark, data_dir))


def code_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.codes(cell_table(spark, data_dir))


def marker_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.marker_rows(cell_table(spark, data_dir))


def section_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.section_cells(cell_table(spark, data_dir))


def month_header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.month_columns(cell_table(spark, data_dir))


def label_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.business_rows(W.section_cells(cell_table(spark, data_dir)))


def month_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.monthly_cells(cell_table(spark, data_dir))


def sheet_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.sheet_problems(cell_table(spark, data_dir))


def sheet_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.sheet_union(cell_table(spark, data_dir))


def write_transform(transform: W.Transform, folder: str, rejected: DataFrame | None = None) -> dict[str, str]:
    """Write a transform's outputs under ``folder``: the rejected workbooks with their reason
    (quarantine), the long table (Parquet, and the interchange CSV with a header and NULL
    for missing values) and the per-workbook statistics. Returns the paths by name."""
    spark = transform.cells.sparkSession
    paths = {name: f"{folder}/{name}" for name in ("quarantine", "long", "interchange", "stats")}
    (transform.rejected if rejected is None else rejected).write.parquet(paths["quarantine"])
    transform.rows.write.parquet(paths["long"])
    long = spark.read.parquet(paths["long"])
    csv_files.write_interchange_csv(
        long.select("year", F.col("month").alias("month_name"), "naics_code", "kind_of_business", "sales"),
        paths["interchange"],
    )
    transform.stats().write.parquet(paths["stats"])
    return paths


def workbook_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape every workbook's year sheets, quarantining rejected workbooks and writing the
    long table, its CSV and the statistics into a new run folder; returns the long rows."""
    paths = write_transform(W.Transform(cell_table(spark, data_dir)), run_folder(spark, "workbook_to_long"))
    return spark.read.parquet(paths["long"])


def transform_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks the transform rejects, with the first failing sheet and reason."""
    return W.Transform(cell_table(spark, data_dir)).rejected


def transform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.Transform(cell_table(spark, data_dir)).stats()


def official_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worksheets' own seasonally adjusted figures; rejected workbooks are in ``quarantine``."""
    return W.official_adjusted_sales(cell_table(spark, data_dir), run_folder(spark, "official_adjusted_sales")).rows
