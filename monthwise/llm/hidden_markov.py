"""A hidden Markov language model of any corpus, and exact likelihoods of texts under it.

Each latent state emits word classes. The most frequent words are classes of their own; the others
share one by their ending, and a word's share of its class comes from its count in the corpus. So
the states' tables have a fixed size, while the word counts, which grow with the corpus, stay in a
table that is joined to the texts' words. The probability of a text is that of its classes, by the
scaled forward recursion over all state paths, times each word's share of its class.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize, whole_text
from monthwise.sources.tables import run_folder

#: The token after a text's last word; no word contains it.
END = b"\n"
FREQUENT_WORDS = 16_384
ENDINGS = 4_096
#: Tokens of a piece of text from which the first states are learned.
PIECE_TOKENS = 250
#: Text positions times texts that are computed at once (about 40 MB of state probabilities).
CELLS = 600_000
#: Distinct words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end token."""
    return [*text.lower().split(), END]


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Class 0 to ``len(frequent) - 1``: a frequent word each; then one for each ending."""

    frequent: dict[bytes, int]
    frequent_counts: np.ndarray
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    total_tokens: int = 0
    total_words: int = 0

    @property
    def prior(self) -> np.ndarray:
        """Each class' share of the corpus, plus one token for each."""
        seen = np.concatenate([self.frequent_counts, self.ending_tokens]) + 1.0
        return seen / seen.sum()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word``, ``ending`` and ``count`` of all tokens of ``text``, added up in the tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = list(counts)
            columns = [pa.array(words, pa.binary()), pa.array(map(_ending, words), pa.int32()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "ending", "count"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(tokens(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    partial = texts.select("text").mapInArrow(run, "word binary, ending int, count long")
    return partial.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _by_length(sequences: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Groups of sequences of like length, longest first: positions in the list, lengths, and
    the classes by step and sequence."""
    order = sorted(range(len(sequences)), key=lambda n: -len(sequences[n]))
    while order:
        many = max(1, CELLS // len(sequences[order[0]]))
        group, order = order[:many], order[many:]
        lengths = np.array([len(sequences[n]) for n in group])
        steps = np.zeros((lengths[0], len(group)), np.int32)
        for column, n in enumerate(group):
            steps[: lengths[column], column] = sequences[n]
        yield group, lengths, steps


def _forward(model: HiddenMarkovModel, lengths: np.ndarray, steps: np.ndarray, keep: bool):
    """Natural log likelihoods, or with ``keep`` each step's state probabilities and scales."""
    likelihood = np.zeros(len(lengths))
    kind = np.float32 if keep else np.float64  # training needs no more
    first, moves, emit = model.start.astype(kind), model.move.astype(kind), model.emit.astype(kind)
    states = np.zeros((*steps.shape, len(first)), kind) if keep else None
    scales = np.ones(steps.shape, kind) if keep else None
    going = np.searchsorted(-lengths, -np.arange(len(steps)), side="left")  # sequences longer than the step
    now, ones = np.tile(first, (len(lengths), 1)), np.ones(len(first), kind)
    for t, many in enumerate(going.tolist()):
        now = now[:many] @ moves if t else now
        now *= emit.take(steps[t, :many], axis=0)
        scale = now @ ones
        now /= scale[:, None]
        if keep:
            states[t, :many], scales[t, :many] = now, scale
        else:
            likelihood[:many] += np.log(scale)
    return likelihood, states, scales, going


def log_likelihoods(model: HiddenMarkovModel, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each class sequence, summed over all paths of states."""
    result = np.zeros(len(sequences))
    for group, lengths, steps in _by_length(sequences):
        result[group] = _forward(model, lengths, steps, keep=False)[0]
    return result


def expected_counts(model: HiddenMarkovModel, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often the sequences are expected to start in, move between and emit from the states."""
    start, move, emit = np.zeros_like(model.start), np.zeros_like(model.move), np.zeros_like(model.emit)
    back, emissions = model.move.T.astype(np.float32), model.emit.astype(np.float32)
    for _, lengths, steps in _by_length(sequences):
        _, states, scales, going = _forward(model, lengths, steps, keep=True)
        after = np.ones((0, len(start)), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            many, more = len(after), going[t]
            now = np.ones((more, len(start)), np.float32)
            if many:
                np.matmul(after, back, out=now[:many])
                move += states[t, :many].T @ after
            states[t, :more] *= now
            now *= emissions.take(steps[t, :more], axis=0)
            now /= scales[t, :more, None]
            after = now
        start += states[0].sum(axis=0)
        used = np.arange(len(steps))[:, None] < lengths
        seen, weight = steps[used], np.ascontiguousarray(states[used].T)
        for state in range(len(start)):
            emit[:, state] += np.bincount(seen, weight[state], len(emit))
    return start, move * model.move, emit


def improved(model: HiddenMarkovModel, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> HiddenMarkovModel:
    """The model that the expected counts make likeliest, each state's classes drawn slightly to the corpus'."""
    start, move = start + 0.1, move + 0.1
    emit = emit + 200.0 * model.prior[:, None]
    return replace(model, start=start / start.sum(), move=move / move.sum(axis=1, keepdims=True), emit=emit / emit.sum(axis=0))


def _first_guess(model: HiddenMarkovModel, sequences: list[np.ndarray], states: int, passes: int) -> HiddenMarkovModel:
    """States that a few passes over a small sample tell apart, from random ones that tend to stay."""
    random = np.random.default_rng(5)
    emit = model.prior[:, None] * random.uniform(0.5, 1.5, (len(model.prior), states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = replace(model, start=np.full(states, 1 / states), move=move, emit=emit / emit.sum(axis=0))
    for _ in range(passes if sequences else 0):
        model = improved(model, *expected_counts(model, sequences))
    return model


def _sampled_pieces(encoded: DataFrame, pieces: int) -> list[np.ndarray]:
    """About ``pieces`` pieces of ``PIECE_TOKENS`` tokens, from all along all texts and evenly from all tasks."""
    size = 2 * PIECE_TOKENS  # in bytes
    every = encoded.select("row", "classes", F.explode(F.sequence(F.lit(0), F.floor((F.length("classes") - 1) / size))).alias("n"))
    many = every.count()
    chosen = every.where(F.pmod(F.xxhash64("row", "n"), F.lit(max(many, 1))) < pieces)
    found = chosen.select("row", "n", F.substring("classes", F.col("n").cast("int") * size + 1, F.lit(size)).alias("piece"))
    return [np.frombuffer(r["piece"], "<u2") for r in sorted(found.collect())]


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), "<u2") for x in column]


def _baum_welch(encoded: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One pass over all texts: each task's expected counts are added up by class, then collected."""
    states, classes = len(model.start), len(model.emit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes + 1 + states, states))
        for batch in batches:
            start, move, emit = expected_counts(model, _sequences(batch.column(0)))
            total += np.vstack([emit, start, move])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, total[rows].T)], ["row", *names])

    names = [f"s{n}" for n in range(states)]
    partial = encoded.select("classes").mapInArrow(run, "row long, " + ", ".join(f"{n} double" for n in names))
    total = np.zeros((classes + 1 + states, states))
    for row, *values in partial.groupBy("row").agg(*[F.sum(n) for n in names]).collect():  # one row per class
        total[row] = values
    return improved(model, total[classes], total[classes + 1 :], total[:classes])


def _vocabulary(counts: DataFrame) -> HiddenMarkovModel:
    """The classes and their counts; the states' tables are still empty."""
    ending_tokens, ending_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).collect():
        ending_tokens[r["ending"]], ending_words[r["ending"]] = r["tokens"], r["words"]
    total_tokens, total_words = int(ending_tokens.sum()), int(ending_words.sum())
    # Only words about as frequent as the last one that counts are sorted and sent on.
    share = max(0.0, 1 - 1.01 * FREQUENT_WORDS / max(total_words, 1))
    least = counts.agg(F.percentile_approx("count", F.lit(share), F.lit(100_000))).first()[0] or 0
    top = counts.where(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    frequent = {bytes(r["word"]): n for n, r in enumerate(top)}
    for r in top:
        ending_tokens[r["ending"]] -= r["count"]
        ending_words[r["ending"]] -= 1
    none = np.zeros(0)
    frequent_counts = np.array([r["count"] for r in top], float)
    return HiddenMarkovModel(frequent, frequent_counts, ending_tokens, ending_words, none, none, none, total_tokens, total_words)


def _encode(rows: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Each row's classes (16-bit numbers), and the hashes of its words that aren't frequent."""

    frequent = model.frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, first = TaskContext.get().partitionId() << 33, len(frequent)
        known, hashes = dict(frequent), {}
        for batch in batches:
            classes, rare = [], []
            for text in batch.column(2).cast(pa.binary()):
                words = tokens(text.as_py())
                if len(known) > first + COUNTED_WORDS:
                    known, hashes = dict(frequent), {}
                for word in set(words).difference(known):
                    known[word] = first + _ending(word)
                    hashes[word] = xxhash.xxh64_intdigest(word, 42)
                classes.append(np.fromiter(map(known.__getitem__, words), "<u2", len(words)).tobytes())
                rare.append(np.array([hashes[word] for word in words if word in hashes], np.uint64).view(np.int64))
            keys = np.arange(number, number + batch.num_rows)
            number += batch.num_rows
            ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column(0), batch.column(1), pa.array(classes, pa.binary()), rare],
                ["row", "id", "held_out", "classes", "rare"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"row long, id {kind}, held_out boolean, classes binary, rare array<long>")


def _scores(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """What the model's own tables tell of each text: all but the counts of words that aren't frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = len(model.frequent)
        known = np.concatenate([np.log10(model.frequent_counts + 1), np.zeros(ENDINGS)])
        share = np.concatenate([np.zeros(first), np.log10(model.ending_tokens + model.ending_words + 1)])
        for batch in batches:
            sequences = _sequences(batch.column(3))
            score = log_likelihoods(model, sequences) / math.log(10) - [share[x].sum() for x in sequences]
            columns = [
                np.array([len(x) for x in sequences], np.int64),
                np.array([(x < first).sum() for x in sequences], np.int64),
                np.array([known[x].sum() for x in sequences], float),
                np.asarray(score, float),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in range(3)), *map(pa.array, columns)],
                ["row", "id", "held_out", "n_tokens", "n_frequent", "frequent_log", "class_score"],
            )

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("row", "id", "held_out", "classes").mapInArrow(
        run, f"row long, id {kind}, held_out boolean, n_tokens long, n_frequent long, frequent_log double, class_score double"
    )


def likelihoods(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = 8,
    passes: int = 4,
    sample_pieces: int = 3000,
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, and score every row's whole text.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those in the training
    texts), ``train_tokens``, ``base_score`` (log10 probability by word counts alone, one added to
    each) and ``score`` (log10 probability under the model). Where to start is found on about
    ``sample_pieces`` pieces from all along the texts; ``passes`` passes over all training texts
    follow. Null and empty texts are an end alone; a null ``held_out`` is false. Repeated rows count
    each; null ids are kept; other columns are ignored. If all rows are held out, no word is known.
    """
    folder = run_folder(docs.sparkSession, "hidden_markov")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text(text_col).alias("text"))
    counts = materialize(word_counts(rows.where("not held_out")), folder, "word_counts")
    model = _vocabulary(counts)
    encoded = materialize(_encode(rows, model), folder, "encoded")
    training = encoded.where("not held_out")
    model = _first_guess(model, _sampled_pieces(training, sample_pieces), states, passes=12)
    for _ in range(passes):
        model = _baum_welch(training, model)

    seen = counts.select(F.xxhash64("word").alias("hash"), "count")
    rare = (
        encoded.select("row", F.explode("rare").alias("hash"))
        .join(seen, "hash")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_log"))
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    each = math.log10(model.total_tokens + model.total_words + 1)
    return _scores(encoded, model).join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rare_log - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        (F.col("class_score") + rare_log).alias("score"),
    )
