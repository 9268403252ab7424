"""Spelling variants against comparing all words; the words are made up."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from monthwise.llm.spelling_variants import pivots, spelling_forms


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def _forms(words, min_letters, min_count, ratio):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_letters and c >= min_count}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("letters, min_letters, ratio", [("ab", 4, 2), ("abcé", 5, 3), ("abcdefgñ", 7, 10)])
def test_forms_equal_comparing_all_words(spark, letters, min_letters, ratio):
    rng = np.random.default_rng(len(letters))
    base = ["".join(rng.choice(list(letters), rng.integers(3, 12))) for _ in range(60)]
    words = []
    for word in base:
        words += [word] * int(rng.integers(1, 300))
        for _ in range(25):
            at, letter = int(rng.integers(0, len(word) + 1)), str(rng.choice(list(letters)))
            changed = word[:at] + letter * int(rng.integers(0, 2)) + word[at + int(rng.integers(0, 2)) :]
            words += [changed] * int(rng.integers(1, 30))
    words += [None, "", "a" * 5000, "a" * 5000, "a" * 4999, "a" * 4999]
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = [tuple(r) for r in spelling_forms(df, min_letters=min_letters, ratio=ratio).collect()]
    expected = _forms(words, min_letters, 2, ratio)
    assert len(found) == len(expected) and set(found) == expected
    assert sum(r[1] is not None for r in expected) > 20 or len(letters) == 2


def test_forms_lead_to_the_last_one(spark):
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000, "xbcdefg": 1, "zzzzzzz": 5}
    df = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    found = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling_forms(df).collect()}
    assert found == {
        "abcdefg": ("abcdefgh", "abcdefghij", 1, 20),
        "abcdefgh": ("abcdefghi", "abcdefghij", 2, 200),
        "abcdefghi": ("abcdefghij", "abcdefghij", 2, 2000),
        "abcdefghij": (None, "abcdefghij", 1, None),
        "zzzzzzz": (None, "zzzzzzz", 0, None),
    }
    assert spelling_forms(df.limit(0)).count() == 0


def test_pivots_are_the_cheapest_pairs_that_do_not_overlap():
    rng = np.random.default_rng(3)
    for _ in range(500):
        pairs = [(int(p), *map(int, rng.integers(1, 50, 2))) for p in sorted(rng.choice(12, rng.integers(3, 8), replace=False))]
        best = min(a[1] + b[2] for a, b in combinations(pairs, 2) if b[0] - a[0] > 1)
        first, second = pivots(pairs)
        costs = {p: c for p, *c in pairs}
        assert second - first > 1 and costs[first][0] + costs[second][1] == best
