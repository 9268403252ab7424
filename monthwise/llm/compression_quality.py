"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, from texts labelled good and bad. A text like the good ones
gets smaller with theirs than with the other. The difference of the two compressed sizes, as a
share of their sum, and how far the text shrinks at all (text that only repeats itself shrinks
far more than prose) become a probability by logistic calibration on other labelled texts.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.tables import materialize, whole_text
from monthwise.sources.tables import run_folder

#: Texts are compressed in pieces of this many bytes, so a dictionary helps all along a long text.
PIECE_BYTES = 4096
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and weights of the calibration."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False, write_dict_id=False)


def _features(text: bytes, good: bytes, bad: bytes) -> tuple[float, float, float, float]:
    """1, the normalised size difference, and the log of the compressed share with its square."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    g = b = 0
    for at in range(0, max(len(text), 1), PIECE_BYTES):
        piece = text[at : at + PIECE_BYTES]
        g += len(with_good.compress(piece))
        b += len(with_bad.compress(piece))
    shrunk = float(np.log((g + b) / 2 / (len(text) + 10)))
    return 1.0, 10 * (b - g) / (b + g), shrunk, shrunk**2


def _calibrate(features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a slight ridge."""
    weights, ridge = np.zeros(features.shape[1]), 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (importance * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, features.T @ (importance * (labels - p)) - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; of too few or too equal texts for that, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:DICTIONARY_BYTES] or b"-" * 8


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_class: int = 4000,
    bytes_per_class: int = 32 << 20,
) -> QualityModel:
    """Learn from whole labelled texts of each class, a seeded choice.

    At most ``rows_per_class`` are taken, and no more once they add up to ``bytes_per_class``. Half of
    them make the dictionaries, the others the calibration, weighted to the classes' true shares.
    Labels other than 0 and 1 are ignored. Without texts of both classes, every score is the share
    of label 1 (a half without any label).
    """
    folder = run_folder(docs.sparkSession, "fit_quality")
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    counts = dict(marked.groupBy("label").count().collect())
    order = F.xxhash64("id", F.lit(11))
    chosen = [marked.where(F.col("label") == n).orderBy(order, "id").limit(rows_per_class) for n in (0, 1)]
    chosen = materialize(chosen[0].union(chosen[1]), folder, "chosen")
    texts = docs.select(F.col(id_col).alias("id"), F.encode(whole_text(text_col), "UTF-8").alias("text")).join(chosen, "id")
    texts = materialize(texts, folder, "texts")
    before = Window.partitionBy("label").orderBy(order, "id", "text").rowsBetween(Window.unboundedPreceding, -1)
    sample = (
        texts.withColumn("before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
        .where(F.col("before") < bytes_per_class)
        .select("label", "text", F.pmod(F.xxhash64("id", F.lit(12)), F.lit(2)).alias("half"))
        .orderBy("label", "text")
        .collect()
    )
    texts = {(n, half): [bytes(r.text) for r in sample if (r.label, r.half) == (n, half)] for n in (0, 1) for half in (0, 1)}
    if not all(texts.values()):
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(b"-" * 8, b"-" * 8, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    good, bad = _dictionary(texts[1, 0]), _dictionary(texts[0, 0])
    rows = [(n, x) for n in (0, 1) for x in texts[n, 1]]
    features = np.array([_features(x, good, bad) for _, x in rows])
    truth = np.array([n for n, _ in rows], float)
    importance = np.array([counts[n] / len(texts[n, 1]) for n, _ in rows])
    weights = _calibrate(features, truth, importance / importance.mean())
    return QualityModel(good, bad, tuple(map(float, weights)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good, from its whole text.

    Null and empty texts get the score that the calibration gives a text of no bytes. All columns
    stay; one named like ``score_col`` is replaced.
    """
    good, bad, weights = model.good, model.bad, np.array(model.weights)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        values = np.array([_features(text.encode(), good, bad) for text in texts]).reshape(-1, len(weights))
        return pd.Series(1 / (1 + np.exp(-np.clip(values @ weights, -30, 30))))

    return docs.withColumn(score_col, score(whole_text(text_col)))
