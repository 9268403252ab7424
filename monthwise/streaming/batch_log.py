"""Exactly-once outputs for ``foreachBatch`` streams on plain Parquet folders.

Each micro-batch writes its outputs into fresh attempt folders
(``<root>/<output>/batch=<id>/attempt=<uuid>``) and then a commit marker for that attempt.
A batch that runs again after a restart writes a new attempt; readers take exactly one
committed attempt per batch (the first by name), so rows are never doubled or lost, and
nothing is deleted. Batches are deterministic in their input files, so every committed
attempt of a batch holds the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.sources.tables import literal_rows

_COMMITS = "_commits"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def folder(self, output: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{output}/batch={batch_id}/attempt={attempt}"

    def write(self, df: DataFrame, output: str, batch_id: int, attempt: str) -> str:
        path = self.folder(output, batch_id, attempt)
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_audit(self, audit: DataFrame, batch_id: int, attempt: str) -> DataFrame:
        """Write a batch's audit once, and its rejected file versions as ``quarantine``.

        Returns the audit as written. It has one row per file version of the batch, so joins may send it to
        every task: a stream's plans don't adapt to its size, and would move all lines instead."""
        written = self.spark.read.schema(audit.schema).parquet(self.write(audit, "audit", batch_id, attempt))
        self.write(written.where("not accepted"), "quarantine", batch_id, attempt)
        return F.broadcast(written)

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = literal_rows(self.spark, "batch_id bigint, attempt string", [(batch_id, attempt)])
        marker.coalesce(1).write.mode("errorifexists").json(self.folder(_COMMITS, batch_id, attempt))

    def committed(self, before: int | None = None) -> list[tuple[int, str]]:
        """(batch, attempt) of every committed batch, one attempt each, in batch order.

        One small row per batch reaches the driver."""
        try:
            marks = self.spark.read.schema("batch_id bigint, attempt string").json(f"{self.root}/{_COMMITS}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        if before is not None:
            marks = marks.filter(F.col("batch_id") < before)
        rows = marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).orderBy("batch_id").collect()
        return [(r["batch_id"], r["attempt"]) for r in rows]

    def read_all(self, output: str, schema: str) -> DataFrame:
        """The committed rows of ``output`` over all batches."""
        paths = [self.folder(output, b, a) for b, a in self.committed()]
        if not paths:
            return literal_rows(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(*paths)

    def read_last(self, output: str, schema: str, before: int | None = None) -> DataFrame:
        """The committed rows of ``output`` written by the last committed batch (before
        ``before`` when given): the current version of a table rewritten per batch."""
        done = self.committed(before)
        if not done:
            return literal_rows(self.spark, schema, [])
        b, a = done[-1]
        return self.spark.read.schema(schema).parquet(self.folder(output, b, a))
