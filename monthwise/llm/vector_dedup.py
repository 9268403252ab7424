"""Near-duplicate vectors by binary codes that iterative quantisation learns.

Vectors are projected to their principal directions and rotated so that the signs of the
coordinates lose as little as possible: alternately the nearest signs are taken and the rotation
that fits them best. Close vectors agree in most signs. Several rotations give a long code, which
is cut into keys of a multi-index Hamming table. Vectors that share a key are compared by the cosine
of the original vectors. The keys get longer with the number of vectors, so that few unlike vectors
meet, and their number follows from the wanted recall. Codes are taken of the vectors less their mean.
If all vectors share a direction, that parts close ones more, and there are more keys or shorter ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import connected_components
from monthwise.llm.runs import Forest, blocked, complete_runs, pairs
from monthwise.llm.tables import materialize
from monthwise.sources.tables import run_folder

#: Vectors from which the rotations are learned, about.
SAMPLE_VECTORS = 20_000
#: Vectors with the same key that are compared in one piece.
BLOCK_VECTORS = 1024
#: Above so many tables, keys are shortened, as each table holds every vector once.
MANY_TABLES = 256


@dataclass(frozen=True)
class HammingTables:
    """``directions`` turn a unit vector less ``mean`` into code bits; a table's key is ``key_bits`` of them."""

    mean: np.ndarray
    directions: np.ndarray
    key_bits: int
    tables: int

    def keys(self, units: np.ndarray) -> np.ndarray:
        bits = ((units - self.mean) @ self.directions > 0)[:, : self.tables * self.key_bits]
        return bits.reshape(len(units), self.tables, self.key_bits) @ (1 << np.arange(self.key_bits))


def learn_rotation(projected: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation after which the vectors lie closest to corners of the cube."""
    size = projected.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def bit_agreement(sample: np.ndarray, mean: np.ndarray, min_cosine: float) -> np.ndarray:
    """The share of equal code bits in made pairs: vectors of the sample and others at ``min_cosine``.

    A bit differs between two vectors with probability angle / pi, seen from ``mean``.
    """
    some = np.resize(sample, (max(len(sample), 2000), sample.shape[1]))
    aside = np.random.default_rng(3).normal(size=some.shape)
    aside -= np.einsum("ij,ij->i", aside, some)[:, None] * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    a, b = some - mean, min_cosine * some + math.sqrt(1 - min_cosine**2) * aside - mean
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return 1 - np.arccos(np.clip(np.einsum("ij,ij->i", a, b) / np.maximum(lengths, 1e-12), -1, 1)) / math.pi


def tables_needed(agreement: np.ndarray, key_bits: int, recall: float) -> int:
    """The least number of tables in which a share ``recall`` of the pairs is expected to share a key."""
    apart = 1 - agreement**key_bits
    low, high = 0, 1
    while 1 - (apart**high).mean() < recall and high < 1 << 40:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if 1 - (apart**middle).mean() >= recall else (middle, high)
    return high


def learn_tables(sample: np.ndarray, vectors: int, min_cosine: float, recall: float) -> HammingTables:
    """Tables for a number of vectors, learned from a sample of unit vectors.

    The number of tables is such that a pair at ``min_cosine`` shares a key with probability
    ``recall``; closer pairs do so more often. Bits aren't quite independent, so half as many misses
    are aimed at. Where no key tells vectors apart, it has no bits, and all are compared.
    """
    key_bits = min(48, max(8, math.ceil(math.log2(max(vectors, 2))) + 2))
    mean = sample.mean(axis=0)
    agreement = bit_agreement(sample, mean, min_cosine)
    while (tables := tables_needed(agreement, key_bits, (1 + recall) / 2)) > MANY_TABLES and key_bits:
        key_bits -= 1
    _, main = np.linalg.eigh(np.cov((sample - mean).T).reshape(sample.shape[1], -1) + 1e-12 * np.eye(sample.shape[1]))
    codes = max(1, math.ceil(tables * key_bits / sample.shape[1]))
    rotations = [main @ learn_rotation((sample - mean) @ main, seed) for seed in range(codes)]
    return HammingTables(mean, np.hstack(rotations), key_bits, tables)


def _units(column: pa.Array) -> np.ndarray:
    """The vectors of a list column in double precision, with length 1."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _keyed(classes: DataFrame, tables: HammingTables) -> DataFrame:
    """``class``, ``table``, ``key`` for each table, and all keys of the class as ``code``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = tables.keys(_units(batch.column(1))).astype("<i8") if batch.num_rows else np.zeros((0, 1), "<i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))],
                ["class", "code", "keys"],
            )

    return classes.select("class", "vector").mapInArrow(run, "class long, code binary, keys array<long>")


def _compare(met: DataFrame, min_cosine: float) -> DataFrame:
    """Links that span the groups (``a``, ``b``), and numbers of linked vectors (``a`` = ``b``, ``links``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "_block", 1 << 15):
            block, chunk, own = (table[n].to_numpy() for n in ("_block", "_chunk", "table"))
            classes, copies = table["class"].to_numpy(), table["copies"].to_numpy()
            units = _units(table["vector"].combine_chunks())
            codes = np.frombuffer(b"".join(x.as_py() for x in table["code"]), "<i8").reshape(len(block), -1)
            forest, links = Forest(len(block)), np.zeros(len(block), np.int64)
            for i, j in pairs(block):
                close = np.einsum("ij,ij->i", units[i], units[j]) >= min_cosine
                i, j = i[close], j[close]
                forest.link(i, j)
                # a pair counts once: in the first table where it shares a key, and in one block there
                first = (codes[i] == codes[j]).argmax(axis=1) == own[i]
                once = first & ((chunk[i] < 0) | (chunk[i] != chunk[j]))
                np.add.at(links, i[once], copies[j[once]])
                np.add.at(links, j[once], copies[i[once]])
            a, b = forest.edges()
            some = np.flatnonzero(links)
            columns = (classes[a], classes[b], np.zeros(len(a), np.int64)), (classes[some], classes[some], links[some])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], ["a", "b", "links"])

    return met.mapInArrow(run, "a long, b long, links long")


def _links(classes: DataFrame, many: int, min_cosine: float, recall: float, folder: str) -> DataFrame:
    """The links (see ``_compare``) of ``many`` different vectors of one length."""
    sampled = classes.where(F.pmod(F.xxhash64("class"), F.lit(many)) < SAMPLE_VECTORS)
    sample = sampled.select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = classes.limit(1).select("vector").toArrow()["vector"].combine_chunks()
    coded = materialize(_keyed(classes, learn_tables(_units(sample), many, min_cosine, recall)), folder, "codes")
    keyed = coded.select("class", F.posexplode("keys").alias("table", "value")).select(
        "class", "table", F.xxhash64("table", "value").alias("key")
    )
    places = blocked(keyed, "key", "class", folder, BLOCK_VECTORS).groupBy("class").agg(
        F.collect_list(F.struct("table", "_block", "_chunk")).alias("places")
    )
    met = (
        classes.select("class", "vector", "copies")
        .join(coded.select("class", "code"), "class")
        .join(places, "class")
        .select("class", "vector", "copies", "code", F.inline("places"))
        .repartition("_block")
        .sortWithinPartitions("_block")
    )
    return materialize(_compare(met, min_cosine), folder, "links")


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.95,
    recall: float = 0.99,
) -> DataFrame:
    """Every row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their vectors' cosine is at least ``min_cosine``; ``n_links`` counts a
    row's links, ``component_id`` is the smallest id that links lead to, and ``kept`` marks the row
    with that id. ``recall`` is the least share of links found at ``min_cosine`` itself; closer
    pairs, and equal vectors, are found almost always and always. Equal vectors are compared as one.

    Vectors that are null, zero or hold null or non-finite numbers link with nothing, and vectors
    only with others of their length. A row without links is its own component.
    Repeated rows link with each other. Null ids are never the smallest. Other columns are ignored.
    """
    folder = run_folder(vectors.sparkSession, "near_vectors")
    vector = F.col("vector")
    sound = (
        vector.isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = rows.where("sound").groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    classes = materialize(classes.withColumn("class", F.monotonically_increasing_id()), folder, "classes")

    result = classes.select("class", "vector", "copies", "least", F.col("class").alias("root"), F.lit(0).cast("long").alias("links"))
    lengths = classes.groupBy(F.size("vector").alias("length")).count().where(F.col("count") > 1).collect()
    if lengths:
        found = reduce(
            DataFrame.union,
            (
                _links(classes.where(F.size("vector") == n), many, min_cosine, recall, f"{folder}/length-{n}")
                for n, many in lengths
            ),
        )
        roots = connected_components(found.where("a <> b").select("a", "b"), folder)
        degrees = found.where("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
        result = (
            classes.join(degrees, "class", "left")
            .join(roots.withColumnRenamed("node", "class"), "class", "left")
            .select("class", "vector", "copies", "least", F.coalesce("root", "class").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
        )
    result = materialize(result, folder, "linked")
    least = materialize(result.groupBy("root").agg(F.min("least").alias("component")), folder, "components")
    result = materialize(result.join(least, "root").select("vector", "component", F.expr("links + copies - 1").alias("links")), folder, "found")
    linked = rows.where("sound").join(result, "vector").select("id", "links", "component")
    alone = rows.where("not sound").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return linked.union(alone).select(
        F.col("id").alias(id_col),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
