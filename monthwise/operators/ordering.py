"""Global row numbers without a single-partition window, and rows brought together by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.sources.tables import work_root

#: Rows of a partition in :func:`bring_together`, and partitions at most: up to so many, Spark writes
#: shuffled rows straight to files, without holding them.
ROWS_TOGETHER = 50_000
MOST_PARTITIONS = 200


def bring_together(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` with those of equal ``key`` in one partition, to be grouped there.

    Grouped where they are read, rows whose keys rarely repeat fill a task's memory with all keys of its part
    of the files, and a small file may hold many millions. ``rows`` are counted first, so they should be cheap to count.
    """
    return rows.repartition(min(rows.count() // ROWS_TOGETHER + 2, MOST_PARTITIONS), *key)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Add a consecutive 1-based number in the given order, without a single-partition window.

    The rows are range-partitioned and sorted, the sorted result is checkpointed to the
    shared checkpoint folder so partition ids and in-partition positions are fixed even if
    executors are lost, and each partition's offset comes from a per-partition count, which
    has one row per partition.
    """
    spark = df.sparkSession
    work_root(spark)
    ranked = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r["_part"], r["n"]) for r in ranked.groupBy("_part").agg(F.count("*").alias("n")).collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets += [F.lit(part), F.lit(running)]
        running += n
    offset = F.create_map(*offsets) if offsets else F.create_map().cast("map<int,bigint>")
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        ranked.withColumn(name, (F.element_at(offset, F.col("_part")) + position + 1).cast("bigint"))
        .drop("_part", "_mono")
    )
