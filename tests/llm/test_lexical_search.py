"""The ranked search against scoring every document for every query; all texts are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from monthwise.llm import lexical_search
from monthwise.llm.lexical_search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def _ranked(docs, queries, top):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    many, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = set()
    for query, text in set(queries):
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * many // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * many + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in _terms(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out |= {(query, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("leaf_rows, tree_rows, group_terms", [(64, 1 << 14, 1 << 15), (3, 100, 10)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, leaf_rows, tree_rows, group_terms):
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group_terms)
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("Be", "ñandú", "x9", "Ö", "İs") for b in range(12)]
    chance = 1 / np.arange(1, len(words) + 1)
    draw = lambda n: " ".join(rng.choice(words, n, p=chance / chance.sum()))
    docs = [(i, draw(rng.integers(1, 60))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(90)] + [(700, None), (701, ""), (702, "?! --"), (7, docs[7][1]), (None, docs[7][1])]
    docs += [(703, "Be0 " * 9000), (704, "be0-be0_BE0")]
    queries = [(i, draw(12)) for i in range(15)] + [(20, docs[7][1]), (20, "Be1 be1 BE1"), (21, None), (22, "unheard"), (23, "be0"), (23, "be0")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = [tuple(r) for r in best_documents(df, asked).collect()]
    expected = _ranked(docs, queries, 20)
    assert len(found) == len(expected) and set(found) == expected


def test_small_trees_bound_the_same_scores():
    rng = np.random.default_rng(6)
    sizes = rng.integers(0, 9, 500)
    starts = np.r_[0, np.cumsum(sizes)]
    terms = np.concatenate([rng.choice(30, n, replace=False) for n in sizes]).astype(np.int64)
    tfs, norms = rng.integers(1, 50, len(terms)), rng.integers(75, 300, 500)
    tree = lexical_search.Tree(np.arange(500), norms, starts, terms, tfs)
    branches = [tree.root]
    for branch in branches:
        branches += branch.below
        some = slice(tree.starts[branch.low], tree.starts[branch.high])
        assert set(branch.terms) == set(tree.terms[some]) and branch.norm == tree.norms[branch.low : branch.high].min()
        assert all(most == tree.tfs[some][tree.terms[some] == t].max() for t, most in zip(branch.terms, branch.most))
    leaves = sorted((b.low, b.high) for b in branches if not b.below)
    assert [a for a, _ in leaves] == [0, *(b for _, b in leaves[:-1])] and leaves[-1][1] == 500
    assert sorted(tree.ids) == list(range(500))


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "b")], "item_id int, text string")
    assert best_documents(docs.limit(0), asked).count() == 0
    assert best_documents(docs, asked.limit(0)).count() == 0
    assert [tuple(r) for r in best_documents(docs, asked).collect()] == [(1, 1, 1, 287 * (10**9 // (1000 + 1200)))]
