"""Packing tokenized documents into training sequences of one length with little padding.

Documents longer than a sequence are cut into full ones; what remains of each is placed by
best-fit decreasing. As lengths are whole numbers up to the sequence length, how many pieces
have each length decides the packing: it is planned once for those counts, whatever the number
of documents, and each piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize, whole_text
from monthwise.sources.tables import run_folder

END_OF_TEXT = 1
#: How the vocabulary writes a space.
SPACE = "\u0120"
#: Words whose tokens a worker remembers at most (about 100 MB).
REMEMBERED_WORDS = 400_000
TEXTS_AT_ONCE = 50
WORDS_AT_ONCE = 100


class WordTokenizer:
    """Token ids of whole texts; the tokenizer sees each distinct word of a batch once.

    The byte-level tokenizer never joins characters across a single space between two other
    characters, so a text's tokens are those of its first word and of each later word with
    its space. Texts with other white space around a space are tokenized in one piece.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[n for token, n in vocabulary.items() if token.startswith(SPACE)]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Tokenize words side by side; each one's tokens begin at the one that holds its space."""
        for some in batched(words, WORDS_AT_ONCE):
            ids = self._encode(" " + " ".join(some))
            cuts = [*(4 * np.flatnonzero(self.opens_word[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self.known.update(zip(some, [data[a:b] for a, b in pairwise(cuts)], strict=True))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for some in batched(texts, TEXTS_AT_ONCE):
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            split = [text.split(" ") for text in some]
            new = set().union(*(words[1:] for words in split)).difference(self.known)
            self._learn([word for word in new if word and not word[0].isspace() and not word[-1].isspace()])
            for text, (first, *words) in zip(some, split):
                found = list(map(self.known.get, words))
                if None in found or first[-1:].isspace() or (words and not first):
                    yield self._encode(text)
                else:
                    yield np.frombuffer(self._encode(first).tobytes() + b"".join(found), "<u4")


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's tokens, with an end mark, cut into full sequences and a rest.

    Adds ``part`` and ``rank``: the task that made the piece, and its number there among pieces of
    its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = _tokenizer(tokenizer_file), TaskContext.get().partitionId()
        made = np.zeros(length + 1, np.int64)
        for batch in batches:
            rows = []
            for row, ids in enumerate(words.encode(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(END_OF_TEXT))
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, made[len(piece)]))
                    made[len(piece)] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank"],
            )

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, part long, rank long"
    )


class CapacityTree:
    """A segment tree over remaining capacities, to find the tightest one that is open."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest open capacity of at least ``least``."""
        node = least + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: what follows it is further up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Rows are (length, first rank, pieces, first sequence, offset): pieces of successive rank go to
    successive sequences at one offset. Windows with equal room are handled together, so the
    work depends on ``capacity`` and not on the number of pieces.
    """
    plan, tree, sequences = [], CapacityTree(capacity), 0
    room: dict[int, deque[tuple[int, int]]] = {}  # by remaining capacity: (first sequence, how many)

    def put(left: int, first: int, many: int) -> None:
        if left and many:
            room.setdefault(left, deque()).append((first, many))
            tree.set(left, True)

    for length in sorted(counts, reverse=True):
        rank, pieces = 0, counts[length]
        while rank < pieces:
            left = tree.tightest(length)
            if left is None:  # open as many windows as the other pieces fill, up to a last one
                each = capacity // length
                first, many = sequences, -(-(pieces - rank) // each)
                sequences += many
                put(capacity, first, many)
                left = capacity
            first, many = room[left].popleft()
            take = min(many, pieces - rank)
            plan.append((length, rank, take, first, capacity - left))
            if take < many:
                room[left].appendleft((first + take, many - take))
            elif not room[left]:
                tree.set(left, False)
            put(left - length, first, take)
            rank += take
    return plan


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` tokens it holds (the last is
    the end mark), ``ids_crc32`` is a checksum of the ids as little-endian 32-bit numbers, and
    ``sequence_id`` and ``offset`` say where it lies. Each token is in one piece, and a sequence's
    pieces lie side by side from 0. Null and empty texts have only the end mark. Repeated rows
    are packed each; null ids are kept; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "pack_documents")
    pieces = materialize(token_pieces(docs, tokenizer_file, length, id_col, text_col), folder, "pieces")
    parts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("first_rank", F.coalesce(F.sum("pieces").over(before), F.lit(0))).drop("pieces")
    offsets = materialize(offsets, folder, "first_ranks")
    counts = {n: many for n, many in pieces.groupBy("length").count().collect()}  # at most one row per length
    columns = np.array(best_fit_plan(counts, length), np.int64).reshape(-1, 5).T
    names = ["length", "from_rank", "placed", "first_sequence", "offset"]
    plan = docs.sparkSession.createDataFrame(pa.table([pa.array(c) for c in columns], names=names))
    ranked = pieces.join(offsets, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("first_rank"))
    here = F.col("rank").between(F.col("from_rank"), F.col("from_rank") + F.col("placed") - 1)
    # the plan's size depends on the sequence length alone: about ten rows for each piece length
    placed = ranked.alias("r").join(F.broadcast(plan.alias("p")), (F.col("r.length") == F.col("p.length")) & here)
    return placed.select(
        F.col("id").alias(id_col), "start", "r.length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset",
    )
