"""Packing: every token in exactly one place, and little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from monthwise.llm.packing import CapacityTree, best_fit_plan, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tree_finds_the_tightest_capacity():
    tree, opened = CapacityTree(20), set()
    for n in np.random.default_rng(1).integers(1, 21, 200).tolist():
        opened ^= {n}
        tree.set(n, n in opened)
        for least in range(1, 21):
            assert tree.tightest(least) == min((x for x in opened if x >= least), default=None)


def test_plan_equals_placing_pieces_one_by_one():
    lengths = np.random.default_rng(2).integers(1, 65, 500)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [n for n, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(64 - length)
    plan = best_fit_plan(counts, 64)
    filled = defaultdict(int)
    for length, _, pieces, first, offset in sorted(plan, key=lambda p: p[4]):
        for n in range(first, first + pieces):
            assert filled[n] == offset
            filled[n] += length
    assert sorted(64 - room for room in rooms) == sorted(filled.values())


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = ["the", "ofthe", "Été,", "x-1", "don't", "12", "…", "a\nb", "<|endoftext|>", "日本"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 150))) for _ in range(60)]
    return [*texts, texts[0], None, "", " ", "  two  spaces ", " lead", "end ", "a \n b", "x  y", "word " * 3000]


def test_every_token_lies_in_one_place(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_documents(docs, FILE, 256).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(FILE), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for n, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[n], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
