"""Delivered extract files as a stream: keep the latest typed figure per natural key.

Each micro-batch holds whole files (the file source never splits a file across batches).
Its file versions are typed and checked as a load batch is; rejected versions go to a
quarantine output; accepted rows are merged into the latest-value table, where the row of
the latest ``file_time`` wins per key (ties to the higher ``line_no``). The result does not
depend on arrival order or batching, and a restart resumes from the stream checkpoint
without loss or repeats (see :mod:`monthwise.streaming.batch_log`).

The latest-value table has one folder per year. A batch writes new folders for the years it
touches and a list of the current folder of every year; the other years' folders are reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators import extract as X
from monthwise.operators import publish as P
from monthwise.sources.tables import literal_rows
from monthwise.streaming.batch_log import BatchLog

EXTRACT_SCHEMA = (
    "source_file string, file_time timestamp, line_no bigint, year string, month string, "
    "naics_code string, kind_of_business string, sales string"
)
LATEST_SCHEMA = (
    "sales_date date, year int, month int, month_name string, naics_code string, kind_of_business string, "
    "sales decimal(18,2), source_file string, file_time timestamp, line_no bigint"
)
QUARANTINE_SCHEMA = (
    "source_file string, file_time timestamp, rows bigint, null_sales bigint, accepted boolean, reason string"
)
#: For each year the batch and attempt that wrote its current folder.
CURRENT_SCHEMA = "year int, batch_id bigint, attempt string"
LATEST_COLUMNS = [c.split()[0] for c in LATEST_SCHEMA.split(", ")]
KEY = ["sales_date", "naics_code", "kind_of_business"]
RESULT_COLUMNS = [*X.LOAD_COLUMNS, "source_file"]


def merge_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    # The batch is read twice (audit, then accepted rows); keep it cached for this batch only.
    typed = X.typed_lines(batch).persist()
    try:
        attempt = log.new_attempt()
        audit = log.write_audit(X.batch_audit(typed), batch_id, attempt)
        accepted = X.accepted_lines(typed, audit).select(*LATEST_COLUMNS)
        current = current_years(log, before=batch_id)
        touched = P.touched_years(accepted)
        if touched:
            previous = read_years(log, {y: current[y] for y in touched if y in current})
            latest = X.latest_per_key(previous.unionByName(accepted), KEY).withColumn("_year", F.col("year"))
            # whole years in few files; adaptive execution splits a large one
            latest.hint("rebalance", "_year").write.partitionBy("_year").parquet(log.folder("latest", batch_id, attempt))
        current |= {year: (batch_id, attempt) for year in touched}
        log.write(literal_rows(log.spark, CURRENT_SCHEMA, [(y, *at) for y, at in current.items()]), "current", batch_id, attempt)
        log.commit(batch_id, attempt)
    finally:
        typed.unpersist()


def current_years(log: BatchLog, before: int | None = None) -> dict[int, tuple[int, str]]:
    """The batch and attempt that wrote each year last: at most one entry per calendar year."""
    return {r["year"]: (r["batch_id"], r["attempt"]) for r in log.read_last("current", CURRENT_SCHEMA, before).collect()}


def read_years(log: BatchLog, years: dict[int, tuple[int, str]]) -> DataFrame:
    """The latest-value rows of some years, given where each lies."""
    if not years:
        return literal_rows(log.spark, LATEST_SCHEMA, [])
    folders = [f"{log.folder('latest', *at)}/_year={year}" for year, at in years.items()]
    return log.spark.read.schema(LATEST_SCHEMA).parquet(*folders)


def run(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> None:
    """Process every file now in ``landing`` (Parquet files of extract lines) and stop.

    ``root`` holds the stream checkpoint and the outputs; running again later picks up only
    files that arrived since."""
    log = BatchLog(spark, root)
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(log, df, batch_id))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The current latest-value table."""
    log = BatchLog(spark, root)
    return read_years(log, current_years(log)).select(*RESULT_COLUMNS)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected file version with its reason."""
    return BatchLog(spark, root).read_all("quarantine", QUARANTINE_SCHEMA)
