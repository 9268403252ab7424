"""Jobs over raw workbook files (the ``workbook_files`` table): decoding and reshaping.

Each job takes a Spark session and the folder holding ``workbook_files.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators import sheets as W
from monthwise.sources import workbook
from monthwise.sources.tables import read_table, run_folder, work_root

FILES_TABLE = "workbook_files"
REASON_UNDECODABLE = "undecodable workbook"


def workbook_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILES_TABLE)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbook.workbook_scan(workbook_file_table(spark, data_dir))


class FileIngest:
    """Decoded workbook files reshaped as the cell transform does; files that cannot be
    decoded are rejected like malformed workbooks."""

    def __init__(self, files: DataFrame):
        work_root(files.sparkSession)
        # Decode each file once: the reshape reads the cells several times.
        decoded = workbook.decode_workbooks(files).checkpoint(eager=True)
        self.cells = decoded.filter(F.col("decode_error").isNull()).drop("decode_error")
        undecodable = decoded.filter(F.col("decode_error").isNotNull()).select(
            "workbook", F.lit(None).cast("string").alias("sheet"), F.lit(REASON_UNDECODABLE).alias("reason")
        )
        self.transform = W.Transform(self.cells)
        self.rows = self.transform.rows
        self.rejected = self.transform.rejected.unionByName(undecodable)


def workbook_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and reshape the workbook files, quarantining undecodable or rejected ones and
    writing the long table into a new run folder; returns the long rows."""
    from monthwise.plans.sheet_jobs import write_transform

    ingest = FileIngest(workbook_file_table(spark, data_dir))
    paths = write_transform(ingest.transform, run_folder(spark, "workbook_file_ingest"), ingest.rejected)
    return spark.read.parquet(paths["long"])
