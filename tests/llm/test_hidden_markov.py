"""The language model against sums over all state paths, and on texts it hasn't seen."""

import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from monthwise.llm import hidden_markov as hm


def _model(states=2, classes=4):
    rng, none = np.random.default_rng(3), np.ones(0)
    start, move, emit = rng.random(states), rng.random((states, states)), rng.random((classes, states))
    return hm.HiddenMarkovModel(
        {}, none, np.ones(classes), none, start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)
    )


def _paths(model, sequence):
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
        yield path, p * np.prod([model.emit[c, s] for c, s in zip(sequence, path)])


def test_forward_and_expected_counts_equal_sums_over_all_paths():
    model = _model()
    sequences = [np.array(s, "<u2") for s in ([0, 1, 2, 3, 1], [2], [3, 3, 0], [1, 0, 1, 1, 2, 0])]
    totals = [sum(p for _, p in _paths(model, s)) for s in sequences]
    assert np.allclose(hm.log_likelihoods(model, sequences), np.log(totals))
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for s, total in zip(sequences, totals):
        for path, p in _paths(model, s):
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for c, state in zip(s, path):
                emit[c, state] += p / total
    for found, expected in zip(hm.expected_counts(model, sequences), (start, move, emit)):
        assert np.allclose(found, expected, atol=1e-4)


def test_base_score_and_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(hm, "FREQUENT_WORDS", 40)  # so that most words have to be joined
    rng = np.random.default_rng(9)
    texts = [" ".join(f"{'ab'[n % 2]}{x}" for x in rng.zipf(1.3, 80) % 300) for n in range(300)]
    texts += [None, "", "  ", "A1 a1\tNEVER-SEEN", "a1 " * 20_000]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = hm.likelihoods(docs, F.col("doc_id") % 5 == 4, states=3, passes=2).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    words = [hm.tokens((t or "").encode()) for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 != 4 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), rel_tol=1e-9)
        assert r.score <= 0
    unseen = [r for r in rows if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert hm.likelihoods(docs.limit(0), F.lit(False)).count() == 0
