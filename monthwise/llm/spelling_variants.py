"""Words that differ by one letter, grouped under the spelling that most texts use.

Comparing all words with each other is avoided by pairs of letters. A word's rarest pairs are its
prefix, and two of them that don't overlap are its pivots. One changed, missing or additional letter
lies behind the first pivot, and all up to that pivot's end is equal in both words, or it lies before the
second one, and all from there on is equal. Of two near words, one has such a pivot in the other's prefix.
Only words that agree in this and in most of their letters are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize
from monthwise.sources.tables import run_folder

#: Classes of letter pairs whose frequencies are told apart, whatever the alphabet's size.
PAIR_CLASSES = 1 << 16
#: Pairs in a word's prefix; three are the least that always hold two apart.
PREFIX_PAIRS = 5
#: Words that still agree after each further letter, as an estimate.
SHARE = 1 / 8


def pivots(pairs: list[tuple[int, float, float]]) -> tuple[int, int]:
    """Positions of two pairs of letters that don't overlap, with the least total cost.

    ``pairs`` are (position, cost as the first one, cost as the second one) by position. Going along
    the word, the best first pair that ends before each pair is known when that pair's turn comes.
    """
    first = last = (math.inf, -2)
    both = (math.inf, -2, -2)
    for position, as_first, as_second in pairs:
        before = first if last[1] == position - 1 else min(first, last)
        both = min(both, (before[0] + as_second, before[1], position))
        first, last = min(first, last), (as_first, position)
    return both[1:]


def letter_sketch(word: str) -> int:
    """Bits for letters that occur an odd number of times: one changed letter changes two at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def _with_pairs(words: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``words`` (``word``, ``n``) with ``sketch``, both ``pivots`` and the positions of their ``prefix`` pairs."""

    class Ranks(dict):
        def __missing__(self, pair: str) -> tuple[int, str]:
            self[pair] = int(frequencies[crc32(pair.encode()) % PAIR_CLASSES]), pair
            return self[pair]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Ranks()
        for batch in batches:
            chosen, prefixes, sketches = [], [], []
            for word in batch.column(0).to_pylist():
                ranked = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
                last = sorted(ranked)[:PREFIX_PAIRS][-1]
                prefix = [i for i, rank in enumerate(ranked) if rank <= last]
                end = len(ranked) - 1
                costs = [(i, ranked[i][0] * SHARE**i, ranked[i][0] * SHARE ** (end - i)) for i in prefix]
                prefixes.append(prefix)
                chosen.append(dict(zip(("first", "second"), pivots(costs))))
                sketches.append(letter_sketch(word))
            columns = [pa.array(sketches, pa.int64()), pa.array(chosen, places), pa.array(prefixes, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["word", "n", "sketch", "pivots", "prefix"])

    places = pa.struct([("first", pa.int32()), ("second", pa.int32())])
    schema = "word string, n long, sketch long, pivots struct<first int, second int>, prefix array<int>"
    return words.select("word", "n").mapInArrow(run, schema)


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Each two of the distinct ``words`` (``word``, ``n``) that differ by one letter, both ways.

    Returns ``word``, ``near`` and ``near_n``. Words need at least four letters.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substr("word", i, F.lit(2))))
    classes = F.pmod(F.crc32("pair"), F.lit(PAIR_CLASSES)).alias("at")
    found = words.select(pair.alias("pair")).groupBy(classes).count().toArrow()
    frequencies = np.zeros(PAIR_CLASSES, np.int64)
    frequencies[found["at"].to_numpy()] = found["count"].to_numpy()
    placed = materialize(_with_pairs(words, frequencies), folder, "pairs")

    # equal text up to the end of a pair, or from its start on
    up_to = lambda at: F.xxhash64(F.lit(0), F.substr("word", F.lit(1), at + 2))
    since = lambda at: F.xxhash64(F.lit(1), F.substr("word", at + 1, F.char_length("word")))
    word = ["word", "n", "sketch"]
    a = placed.select(*word, F.explode(F.array(up_to(F.col("pivots.first")), since(F.col("pivots.second")))).alias("key")).alias("a")
    b = placed.select(*word, F.explode("prefix").alias("at")).select(
        *word, F.explode(F.array(up_to(F.col("at")), since(F.col("at")))).alias("key")
    ).alias("b")
    near = (
        (F.col("a.key") == F.col("b.key"))
        & (F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= 2)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    both = F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")),
    )
    return a.join(b, near).select(F.inline(both)).distinct()


def spelling_forms(
    words: DataFrame, word_col: str = "word", min_letters: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Each distinct word with the spelling it is likely a variant of.

    ``words`` has a row for each occurrence. Words of fewer than ``min_letters`` letters (at least 4)
    or ``min_count`` occurrences are left out, as are null ones. Returns ``word``, ``form``, ``root``,
    ``n`` (occurrences), ``n_near`` (other words that differ by one inserted, deleted or replaced
    letter) and ``form_n``. ``form`` is the most frequent near word, the smallest in code-point order
    among equals, if it is at least ``ratio`` times as frequent; else null. ``root`` is the last form
    that forms lead to, or the word itself. Case and accents count. Other columns are ignored.
    """
    if min_letters < 4 or ratio < 2:
        raise ValueError("words need at least four letters, and forms twice their occurrences")
    folder = run_folder(words.sparkSession, "spelling_forms")
    counted = words.where(F.char_length(word_col) >= min_letters).groupBy(F.col(word_col).alias("word"))
    counted = materialize(counted.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), folder, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(counted, folder).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.near"))
    forms = counted.join(nearest, "word", "left").withColumn("form", form)
    forms = forms.select(
        "word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form.isNotNull(), -F.col("best.less")).alias("form_n")
    )
    forms = materialize(forms, folder, "forms")

    # Each step doubles the way from a word to its root; forms are ever more frequent, so ways are short.
    ways, step = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")), folder, "ways-0"), 0
    while True:
        further = ways.alias("a").join(ways.alias("b"), F.col("a.root") == F.col("b.word"))
        if further.isEmpty():
            break
        step += 1
        doubled = ways.alias("a").join(ways.alias("b"), F.col("a.root") == F.col("b.word"), "left")
        ways = materialize(doubled.select("a.word", F.coalesce("b.root", "a.root").alias("root")), folder, f"ways-{step}")
    return forms.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
