"""Workbook files as a stream: append each accepted workbook's long monthly rows once.

Files arriving in a landing folder are read with the binary file source, oldest first.
Each micro-batch decodes and reshapes its workbooks exactly as the batch file ingest
does; accepted workbooks' rows are appended as the batch's committed output, rejected
workbooks go to a quarantine output. Outputs are committed per batch (see
:mod:`monthwise.streaming.batch_log`), so a restart between or during files neither loses
nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.sheets import LONG_COLUMNS
from monthwise.plans.workbook_jobs import FileIngest
from monthwise.streaming.batch_log import BatchLog

ROWS_SCHEMA = (
    "workbook string, year int, month string, naics_code string, kind_of_business string, sales decimal(18,2)"
)
QUARANTINE_SCHEMA = "workbook string, sheet string, reason string"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def relative_path(path: Column, landing: str) -> Column:
    """The file's path relative to the landing folder (URI scheme and folder removed)."""
    folder = landing.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_replace(path, r"^[a-zA-Z]+:/*" + folder.replace(".", r"\.") + "/", "")


def ingest_batch(log: BatchLog, files: DataFrame, batch_id: int, landing: str) -> None:
    named = files.select(relative_path(F.col("path"), landing).alias("path"), "content")
    ingest = FileIngest(named)
    attempt = log.new_attempt()
    log.write(ingest.rows.select(*LONG_COLUMNS), "rows", batch_id, attempt)
    log.write(ingest.rejected, "quarantine", batch_id, attempt)
    log.commit(batch_id, attempt)


def run(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> None:
    """Ingest every .xlsx file now in ``landing`` (any depth) and stop; run again to pick up
    files that arrived since."""
    log = BatchLog(spark, root)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.load(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(log, df, batch_id, landing))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows appended so far."""
    return BatchLog(spark, root).read_all("rows", ROWS_SCHEMA)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, root).read_all("quarantine", QUARANTINE_SCHEMA)
