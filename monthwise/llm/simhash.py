"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its
word shingles, so documents with mostly equal shingles differ in few bits. Fingerprints that
differ in at most ``max_distance`` bits are linked, and linked documents form a group.

Candidates: among any ``max_distance + 1`` parts of a fingerprint one is equal in both, and
again one of as many parts of the other bits. Fingerprints that share such a key are compared
through a pivot table, each one's Hamming distances to reference fingerprints, computed once: two fingerprints can't
be closer to each other than their distances to any reference differ, so a pair with one
larger difference is discarded, and the survivors' own distance decides. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import connected_components
from monthwise.llm.runs import Forest, blocked, complete_runs, pairs
from monthwise.llm.tables import materialize, whole_text
from monthwise.sources.tables import run_folder

HASH_SEED = 42
#: Reference fingerprints of the pivot table: fixed random bits, eight to a column of the table.
PIVOTS = np.random.default_rng(2024).integers(-(2**63), 2**63, (2, 8), dtype=np.int64)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words (of all words if there are fewer), A-Z in lower case."""
    words = text.lower().split()
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)][: len(words)], np.uint64)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths)[: 1 - size].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - size + 1)


def fingerprint(text: bytes, size: int) -> int:
    """The SimHash of one text, as a signed 64-bit number; 0 without words."""
    hashes = shingle_hashes(text, size)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [fingerprint(text.as_py(), shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _key_masks(max_distance: int) -> list[int]:
    """Bit masks of which at least one selects equal bits of any two linked fingerprints."""
    parts = max_distance + 1
    masks = []
    for part in np.array_split(np.arange(64), parts):
        rest = np.setdiff1d(np.arange(64), part)
        for second in np.array_split(rest, parts):
            masks.append(sum(1 << int(bit) for bit in (*part, *second)))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def pivot_distances(prints: DataFrame) -> DataFrame:
    """Each ``fingerprint`` with its Hamming distances to the pivots, a byte each in ``near_0`` and ``near_1``."""
    packed = []
    for n, pivots in enumerate(PIVOTS.tolist()):
        distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).cast("long") for pivot in pivots]
        packed.append(reduce(Column.bitwiseOR, (F.shiftleft(d, 8 * byte) for byte, d in enumerate(distances))).alias(f"near_{n}"))
    return prints.select("fingerprint", *packed)


def near_links(prints: DataFrame, max_distance: int, folder: str) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``max_distance`` bits.

    They span each group rather than list all its pairs.
    """
    keys = [
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for n, mask in enumerate(_key_masks(max_distance))
    ]
    keyed = materialize(pivot_distances(prints), folder, "pivot_distances").select("*", F.explode(F.array(*keys)).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "_block"):
            block = table["_block"].to_numpy()
            bits = table["fingerprint"].to_numpy().view(np.uint64)
            packed = np.column_stack([table["near_0"].to_numpy(), table["near_1"].to_numpy()])
            distances = packed.astype("<i8").view(np.int8)
            order = np.lexsort((distances[:, 0], block))
            block, bits, distances = block[order], bits[order], distances[order]
            first, forest = distances[:, 0], Forest(len(bits))
            for i, j in pairs(block, lambda i, j: first[j] - first[i] <= max_distance):
                for pivot in range(1, distances.shape[1]):
                    keep = np.abs(distances[i, pivot] - distances[j, pivot]) <= max_distance
                    i, j = i[keep], j[keep]
                keep = np.bitwise_count(bits[i] ^ bits[j]) <= max_distance
                forest.link(i[keep], j[keep])
            a, b = forest.edges()
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits[a].view(np.int64)), pa.array(bits[b].view(np.int64))], ["a", "b"]
            )

    return (
        blocked(keyed, "key", "fingerprint", folder)
        .select("_block", "fingerprint", "near_0", "near_1")
        .repartition("_block")
        .sortWithinPartitions("_block")
        .mapInArrow(run, "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Every row's ``id``, ``fingerprint`` (signed long) and ``group_id``, the smallest id of its group.

    Two rows are in one group if a chain of fingerprints that differ in at most ``max_distance``
    bits joins them. Texts without words have fingerprint 0. Repeated rows stay, each with the same
    result. Null ids are never the smallest; a group with no other id has a null ``group_id``.
    Other columns are ignored. An empty table gives an empty result.
    """
    folder = run_folder(docs.sparkSession, "simhash_groups")
    prints = materialize(simhash(docs, id_col, text_col, shingle_words), folder, "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), folder, "classes")
    roots = connected_components(near_links(classes, max_distance, folder), folder)
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = materialize(rooted, folder, "rooted")
    least = materialize(rooted.groupBy("root").agg(F.min("least").alias("group_id")), folder, "group_ids")
    groups = materialize(rooted.join(least, "root").select("fingerprint", "group_id"), folder, "groups")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "group_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """The rows of ``docs``, one of each group of near duplicates: that with the smallest id.

    Of rows that repeat an id one stays at most. Rows with a null id can't be told apart, so they
    all stay. All columns stay as they are.
    """
    groups = simhash_groups(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, max_distance)
    folder = run_folder(docs.sparkSession, "drop_near_duplicates")
    ids = groups.groupBy(F.col("id").alias(id_col)).agg(
        F.count(F.lit(1)).alias("rows_of_id"), F.min("group_id").alias("group_id")
    )
    ids = materialize(ids.where(f"rows_of_id > 1 or `{id_col}` <> group_id"), folder, "not_single")
    again = materialize(ids.where(f"`{id_col}` = group_id").select(id_col), folder, "repeated")
    single = docs.join(ids.select(id_col), id_col, "left_anti")
    return single.unionByName(docs.join(again, id_col, "left_semi").dropDuplicates([id_col]))
