"""SimHash groups against a comparison of all pairs; the words are made up for the test."""

import random

import pytest
import xxhash

from monthwise.llm.simhash import drop_near_duplicates, near_links, simhash_groups
from monthwise.llm.components import connected_components
from monthwise.sources.tables import run_folder


def _print(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(keys, linked):
    root = {k: k for k in keys}
    for a in keys:
        for b in keys:
            if linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(200)] for _ in range(12)]
    rows = [" ".join(words) for words in base]
    for words in base:
        for changes in (0, 1, 2, 6, 40):
            other = list(words)
            for _ in range(changes):
                other[rng.randrange(200)] = f"x{rng.randrange(500)}"
            rows.append(" ".join(other).replace(" ", "\t", 1).upper())
    return [*rows, None, "", " \n ", "one", "One", "a b", " a b", "é É", "a b c d " * 30_000]


def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    ids = list(range(100, 100 + len(texts)))
    random.Random(1).shuffle(ids)
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint string")
    found = {r.id: (r.fingerprint % 2**64, r.group_id) for r in simhash_groups(docs).collect()}
    prints = {i: _print(t) for i, t in zip(ids, texts)}
    roots = _components(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert found == {i: (prints[i], roots[i]) for i in ids}
    assert 20 < len(set(roots.values())) < len(ids) - 20

    kept = drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))


def test_links_of_random_fingerprints_and_split_blocks(spark, monkeypatch):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:100]:
        for _ in range(rng.randrange(4)):
            p ^= 1 << rng.randrange(64)
            prints.add(p)
    prints = [p - 2**64 if p >> 63 else p for p in prints]
    monkeypatch.setattr("monthwise.llm.runs.blocked.__defaults__", (3,))
    folder = run_folder(spark, "test")
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3, folder)
    roots = {r.node: r.root for r in connected_components(links, folder).collect()}
    expected = _components(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {p: roots.get(p, p) for p in prints} == expected


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "same text"), (None, "other words here"), (5, "same text"), (4, "same text")], schema)
    assert sorted((r.id or 0, r.group_id or 0) for r in simhash_groups(docs).collect()) == [(0, 0), (0, 4), (4, 4), (5, 4)]
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [0, 0, 4]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(200)] + [(500, 499), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links, run_folder(spark, "test")).collect()}
    assert found == {**{n: 0 for n in range(1, 201)}, 500: 499}
