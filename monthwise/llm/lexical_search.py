"""The documents that best match each text of a query set, by weighted terms.

Documents are reduced to the terms that some query holds. A task puts its documents into a tree:
each is a path of its terms, the most frequent first, so that documents with the same frequent terms
share the start of their path. Every branch knows the highest count of each term and the least
length norm below it, which bound the score that any document there can reach. The search goes down
the tree and leaves a branch as soon as no query can improve its best documents there. Only each
task's best documents per query are merged.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize, whole_text
from monthwise.sources.tables import run_folder

#: Text of the queries that are searched in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Terms of the queries that go down a tree together.
GROUP_TERMS = 1 << 15
#: Documents and term counts that one tree holds at most (but always one document).
TREE_ROWS, TREE_TERMS = 1 << 14, 1 << 21
#: Documents that are scored at once at the end of a path.
LEAF_ROWS = 64
#: Stands for a missing document id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max

# Terms consist of ASCII letters and digits and of all characters beyond ASCII; A-Z become a-z.
_TERM_CHARACTERS = bytes(
    c if c >= 128 or chr(c).isalnum() and not chr(c).isupper() else ord(chr(c).lower()) if chr(c).isupper() else 32
    for c in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in their order."""
    return text.translate(_TERM_CHARACTERS).split()


@dataclass
class Queries:
    """Some queries' terms: ``term`` occurs ``count`` times in query number ``owner`` (ascending)."""

    owner: np.ndarray
    term: np.ndarray
    count: np.ndarray
    first: int
    size: int

    def sums(self, terms: np.ndarray, values: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
        """Each query's sum of ``values``, whose rows belong to the ascending ``terms``."""
        at = np.minimum(np.searchsorted(terms, self.term), len(terms) - 1)
        held = terms[at] == self.term
        if wanted is not None:
            held &= wanted[self.owner]
        out = np.zeros((self.size, *values.shape[1:]), np.int64)
        owner = self.owner[held]
        if owner.size:
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            count = self.count[held].reshape(-1, *[1] * (values.ndim - 1))
            out[owner[starts]] = np.add.reduceat(values[at[held]] * count, starts)
        return out


def number_queries(texts: list[bytes]) -> tuple[dict[bytes, int], list[Queries]]:
    """The numbers of the queries' terms, and the queries in groups of a bounded number of terms."""
    numbers: dict[bytes, int] = {}
    groups, rows, first = [], [], 0
    for place, text in enumerate(texts):
        counts = Counter(terms_of(text))
        if rows and len(rows) + len(counts) > GROUP_TERMS:
            groups.append((rows, first, place - first))
            rows, first = [], place
        rows += [(place - first, numbers.setdefault(t, len(numbers)), n) for t, n in counts.items()]
    groups.append((rows, first, len(texts) - first))
    return numbers, [Queries(*np.array(r, np.int64).reshape(-1, 3).T, start, size) for r, start, size in groups]


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (all terms) and the ``terms`` of ``numbers`` with their counts ``tfs`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                found.append(Counter(map(numbers.get, words)))
                found[-1].pop(None, None)
            lists = [pa.array([list(f) for f in found], pa.list_(pa.int32())), pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "tfs"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, tfs array<long>")


def term_scores(weights: np.ndarray, tfs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to the score of a document that holds it ``tfs`` times."""
    return weights * ((1_000_000_000 * tfs) // (1000 * tfs + 12 * norms))


@dataclass
class Branch:
    """The documents from ``low`` up to ``high``, with the most that any of them has of each term."""

    low: int
    high: int
    below: list[Branch] = field(default_factory=list)
    terms: np.ndarray | None = None
    most: np.ndarray | None = None
    norm: int = 0


def _parts(paths: list[bytes], low: int, high: int) -> list[tuple[int, int]]:
    """Cut sorted paths where they part, keeping neighbours together while they fit a leaf."""
    shared = len(commonprefix([paths[low], paths[high - 1]])) // 4 * 4
    parts, start = [], low
    while start < high:
        path = paths[start]
        if len(path) == shared:  # these documents end here
            end = min(bisect_right(paths, path, start, high), start + LEAF_ROWS)
        else:
            end = bisect_left(paths, path[: shared + 4] + b"\xff" * 4, start, high)
        if parts and end - parts[-1][0] <= LEAF_ROWS:
            parts[-1] = (parts[-1][0], end)
        else:
            parts.append((start, end))
        start = end
    return parts


class Tree:
    """Documents as paths of terms; a term's number is its place in the order of frequency."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, starts: np.ndarray, terms: np.ndarray, tfs: np.ndarray) -> None:
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))
        order = np.lexsort((terms, rows))
        terms, tfs = terms[order], tfs[order]
        packed = terms.astype(">u4").tobytes()
        paths = [packed[4 * a : 4 * b] for a, b in zip(starts[:-1], starts[1:])]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        paths = [paths[n] for n in order]
        sizes = np.diff(starts)[order]
        self.starts = np.r_[0, np.cumsum(sizes)]
        moved = np.repeat(starts[:-1][order] - self.starts[:-1], sizes) + np.arange(self.starts[-1])
        self.ids, self.norms, self.terms, self.tfs = ids[order], norms[order], terms[moved], tfs[moved]
        self.root = Branch(0, len(ids))
        branches = [self.root]
        for branch in branches:  # grows meanwhile
            if branch.high - branch.low > LEAF_ROWS:
                branch.below = [Branch(*part) for part in _parts(paths, branch.low, branch.high)]
                branches += branch.below
        for branch in reversed(branches):
            self._bound(branch)

    def _bound(self, branch: Branch) -> None:
        if branch.below:
            terms = np.concatenate([b.terms for b in branch.below])
            most = np.concatenate([b.most for b in branch.below])
        else:
            some = slice(self.starts[branch.low], self.starts[branch.high])
            terms, most = self.terms[some], self.tfs[some]
        branch.norm = int(self.norms[branch.low : branch.high].min())
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if terms.size else np.zeros(0, np.int64)
        branch.terms = terms[starts]
        branch.most = np.maximum.reduceat(most[order], starts) if terms.size else most

    def leaf_scores(self, leaf: Branch, weights: np.ndarray) -> np.ndarray:
        """What each term of the leaf adds to the score of each of its documents."""
        some = slice(self.starts[leaf.low], self.starts[leaf.high])
        rows = np.repeat(np.arange(leaf.high - leaf.low), np.diff(self.starts[leaf.low : leaf.high + 1]))
        values = np.zeros((len(leaf.terms), leaf.high - leaf.low), np.int64)
        terms = self.terms[some]
        values[np.searchsorted(leaf.terms, terms), rows] = term_scores(weights[terms], self.tfs[some], self.norms[leaf.low + rows])
        return values


class Best:
    """The ``top`` best documents that a group of queries has met so far."""

    def __init__(self, queries: Queries, top: int) -> None:
        self.queries, self.top = queries, top
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.floor = np.ones(queries.size, np.int64)  # a lower score changes nothing

    def search(self, tree: Tree, weights: np.ndarray) -> None:
        branches = [tree.root]
        while branches:
            branch = branches.pop()
            if not branch.terms.size:
                continue
            reach = self.queries.sums(branch.terms, term_scores(weights[branch.terms], branch.most, branch.norm))
            open_ = reach >= self.floor
            if not open_.any():
                continue
            if branch.below:
                branches += branch.below
                continue
            scores = self.queries.sums(branch.terms, tree.leaf_scores(branch, weights), open_)
            query, row = np.nonzero(scores >= self.floor[:, None])
            if query.size:
                self.add(query, scores[query, row], tree.ids[branch.low + row])

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        starts = np.searchsorted(query, np.arange(self.queries.size))
        rank = np.arange(len(query)) - starts[query]
        last = rank == self.top - 1
        self.floor[query[last]] = score[last]
        kept = rank < self.top
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]


def _trees(batches: Iterator[pa.RecordBatch], places: np.ndarray, many: int, length: int) -> Iterator[Tree]:
    """The documents of a partition in trees of a bounded size; ``places`` orders the terms by frequency."""

    def grow(held: list[pa.RecordBatch]) -> Tree:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table["id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)
        terms, tfs = table["terms"].combine_chunks(), table["tfs"].combine_chunks()
        starts = np.r_[0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
        norms = 75 + 25 * table["n"].to_numpy() * many // max(length, 1)
        return Tree(ids, norms, starts, places[terms.flatten().to_numpy()], tfs.flatten().to_numpy())

    held, rows, size = [], 0, 0
    for batch in batches:
        for part in (batch.slice(n, 1024) for n in range(0, batch.num_rows, 1024)):
            more = len(part.column("terms").flatten())
            if held and (rows + part.num_rows > TREE_ROWS or size + more > TREE_TERMS):
                yield grow(held)
                held, rows, size = [], 0, 0
            held.append(part)
            rows, size = rows + part.num_rows, size + more
    if held:
        yield grow(held)


def _best_of_block(docs: DataFrame, block: DataFrame, top: int, folder: str, number: int) -> DataFrame:
    """Each task's best documents for a block of queries: ``query``, ``place``, ``id``, ``score``."""
    queries = block.toArrow()
    numbers, groups = number_queries([text.encode() for text in queries["text"].to_pylist()])
    counted = materialize(count_terms(docs, numbers), folder, f"terms-{number}")
    many, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # one row for each term of the block at most
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(numbers), np.int64)
    holders[held["term"].to_numpy()] = held["count"].to_numpy()
    order = np.argsort(-holders, kind="stable")
    places = np.argsort(order, kind="stable")
    weights = np.array([math.floor(1000 * math.log((2 * many + 2) / (2 * n + 1))) for n in holders[order].tolist()], np.int64)
    for group in groups:
        group.term = places[group.term]
    ids = queries["query"].combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(group, top) for group in groups]
        for tree in _trees(batches, places, many, length):
            for best in found:
                best.search(tree, weights)
        for best in found:
            place = best.query + best.queries.first
            columns = [ids.take(pa.array(place)), pa.array(place), pa.array(best.id, mask=best.id == NO_ID), pa.array(best.score)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "place", "id", "score"])

    schema = f"query {block.schema['query'].dataType.simpleString()}, place long, id long, score long"
    return materialize(counted.where("size(terms) > 0").mapInArrow(run, schema), folder, f"best-{number}")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents for each query: its id, ``rank`` (from 1), the document's id and ``score``.

    Terms are runs of ASCII letters, ASCII digits and characters beyond ASCII, without regard to the
    case of A-Z. A term weighs more the fewer documents hold it; a document's score grows with the
    times it holds the query's terms, less so the longer it is. Each occurrence of a term in the query
    counts. Only scores above 0 are listed, fewer than ``top`` if there are no more; equal ones by id.

    Queries are read in blocks of bounded size, and each block is searched in all documents. Missing
    texts have no terms. A query row that is repeated counts once; different texts under one id are
    ranked apart. A repeated document takes a rank each time, and one without an id comes last among
    equals. Ids of documents are whole numbers. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "best_documents")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query"), whole_text(query_text_col).alias("text")).distinct()
    asked = materialize(asked, folder, "queries")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("query", "text"), F.lit(blocks))
    found = [_best_of_block(rows, asked.where(block == n), top, folder, n) for n in range(blocks)]
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    every = reduce(DataFrame.union, (f.select(F.lit(n).alias("block"), "*") for n, f in enumerate(found)))
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
