"""Comparing rows that share a key, in bounded memory, however many rows a key has.

``blocked`` deals the rows of each key into blocks of a bounded size, so that every two rows of
a key meet in exactly one block as a countable pair. ``complete_runs`` and ``pairs`` then
compare the rows of all blocks in an Arrow batch at once, without a Python loop over keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize

#: Rows of one key that are compared in one piece; a block holds at most about twice as many.
CHUNK_ROWS = 4096


def blocked(rows: DataFrame, key: str, member: str, folder: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The rows whose ``key`` occurs more than once, dealt into sorted blocks.

    A key with up to ``chunk_rows`` rows is one block. A larger one is cut by a hash of ``member``
    into chunks, and each two chunks meet in a block of their own. Adds ``_block`` (equal within
    a block) and ``_chunk`` (-1 where all pairs of a block count; elsewhere only pairs of different
    chunks do).
    """
    sizes = materialize(
        rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), folder, "bucket_sizes"
    )
    chunks = F.ceil(F.col("_rows") / chunk_rows)
    own = F.pmod(F.xxhash64(member, F.lit(1)), chunks)
    return (
        rows.join(sizes, key)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn(
            "_block", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
        )
        .withColumn("_chunk", F.when(F.col("_own") == F.col("_other"), -1).otherwise(F.col("_own")))
        .drop("_rows", "_own", "_other")
    )


def complete_runs(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 17) -> Iterator[pa.Table]:
    """Join a partition's sorted batches into tables of about ``rows`` rows that never cut a key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        count = table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def pairs(
    run: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) of the rows of equal ``run``, all first neighbours, then all second ones.

    ``near`` may end the search for a row early: it says for which pairs the sort order still
    allows a match, and must stay false for later neighbours once it is false.
    """
    left, step = np.arange(len(run)), 0
    while True:
        step += 1
        left = left[left < len(run) - step]
        left = left[run[left] == run[left + step]]
        if near is not None:
            left = left[near(left, left + step)]
        if not left.size:
            return
        yield left, left + step


class Forest:
    """Groups of linked rows, kept as each row's smallest linked row."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One link for each row that isn't its group's smallest: never all pairs of a group."""
        child = np.flatnonzero(self.root != np.arange(len(self.root)))
        return child, self.root[child]
