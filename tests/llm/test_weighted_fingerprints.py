"""Fingerprints against the exact weighted similarity of made-up word bags."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from monthwise.llm.weighted_fingerprints import fingerprints, likeness, with_fingerprints


def _similarity(a, b):
    x, y = Counter(a.split()), Counter(b.split())
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_equal_samples_estimate_the_weighted_jaccard_similarity():
    rng = np.random.default_rng(6)
    errors = []
    for n in range(60):
        a = " ".join(f"w{x}" for x in rng.zipf(1.4, 300) % 500)
        b = " ".join(a.split()[: 5 * n]) + " " + " ".join(f"w{x}" for x in rng.zipf(1.4, 300 - 5 * n) % 500)
        x, y = (np.frombuffer(p, "<u2") for p in fingerprints([a, b], 1024))
        errors.append((x == y).mean() - _similarity(a, b))
    assert abs(np.mean(errors)) < 0.01
    assert np.abs(errors).max() < 0.07


def test_columns_of_odd_texts(spark):
    texts = [None, "", " \n", "a a b", "a b a", "word " * 50_000, "word", "x", "x"]
    df = spark.createDataFrame([(t, t, i) for i, t in enumerate(texts)], "text string, made string, row int")
    found = with_fingerprints(df, {"text": "made"})
    assert found.columns == ["text", "row", "made"]
    rows = [bytes(r.made) for r in found.orderBy("row").collect()]
    assert rows[0] == rows[1] == rows[2] == bytes(256)
    assert rows[3] == rows[4] and rows[7] == rows[8] and len(set(rows)) == 5
    assert [r[0] for r in found.select(likeness(F.col("made"), F.col("made"))).collect()] == [1.0] * len(texts)
    assert with_fingerprints(df.limit(0), {"text": "made"}).count() == 0
