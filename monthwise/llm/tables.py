"""Intermediate tables of the corpus jobs, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new subfolder of ``folder`` and read it back.

    The result has no lineage: a lost executor costs only the tasks it ran, and several
    readers of the result don't compute it again.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """A text column without nulls: a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


#: A word is a run of characters other than the ASCII white space (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def word_count(column: str) -> Column:
    """Number of words in a text (0 for a missing one)."""
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")
