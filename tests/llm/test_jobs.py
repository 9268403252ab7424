"""The jobs over whole tables against plain versions of what they list; all rows are made up."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from monthwise.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    words = np.array("of The and ciónes straße a İ house River x9 blue-green  no   long".split(" "))
    texts = [" ".join(rng.choice(words, rng.integers(1, 80))) for _ in range(60)]
    return [*texts, *texts[:5], *(t + " end" for t in texts[10:14]), None, "", " \n\t ", "word", "TWO words", "big " * 5000, "é\r\nb"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", [None, "a", "b", "c", "d"][i % 5], 7, 0.5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    pages = [(i, f"http://www.Example.com/en/{i}?q", t) for i, t in enumerate(texts)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_archived_pages(spark, folder, texts):
    found = {r.page_id: r for r in jobs.archived_pages(spark, folder).collect()}
    last = {t or "": i for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        first = last[text or ""] == i
        assert tuple(found[i])[:5] == (
            i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
            "response" if first else "revisit", None if first else last[text or ""],
        )


def test_simhash_duplicates(spark, folder, texts):
    prints = []
    for text in texts:
        words = WORD.findall(_lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min(groups[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = sorted(tuple(r) for r in jobs.simhash_duplicates(spark, folder).collect())
    assert found == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups))]


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.length == len(piece) and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(np.array(piece, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    for spans, whole in [*((pieces[i], len(x)) for i, x in ids.items()), *((p, None) for p in places.values())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == whole if whole else end <= 2048


def test_source_mix(spark, folder, texts):
    sizes = [len(WORD.findall(t or "")) for t in texts]
    names = [None, "a", "b", "c", "d"]
    total = {n: sum(s for i, s in enumerate(sizes) if names[i % 5] == n) for n in names}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, free, rest = {}, set(names), 1.5 * sum(sizes)
    while free:
        level = rest / sum(weights[n] for n in free)
        full = {n for n in free if 2 * total[n] < level * weights[n]}
        target |= {n: 2 * total[n] for n in full} if full else {n: level * weights[n] for n in free}
        rest -= sum(2 * total[n] for n in full)
        free = free - full if full else set()
    found = jobs.source_mix(spark, folder).collect()
    assert len(found) == len(texts) and max(r.repeats for r in found) <= 2
    for r in found:
        name = names[r.doc_id % 5]
        assert (r.size, r.source_size) == (sizes[r.doc_id], total[name]) and math.isclose(r.target, target[name])
    for name in names:
        taken = sum(r.taken for r in found if names[r.doc_id % 5] == name)
        assert abs(taken - target[name]) <= max(s for i, s in enumerate(sizes) if names[i % 5] == name)


def test_text_likelihood(spark, folder, texts):
    held_out = [crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    tokens = [[*WORD.findall(_lower(t)), None] for t in texts]
    counts = Counter(w for t, out in zip(tokens, held_out) if not out for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in jobs.text_likelihood(spark, folder).collect():
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(words), sum(w in counts for w in words), n,
        )
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-6)
        assert r.score < 0


def test_judged_urls(spark, folder, texts):
    found = jobs.judged_urls(spark, folder).collect()
    assert {tuple(r)[1:] for r in found if r.page_id == 3} == {("www.example.com", "/en/3", "www.example.com/en/", "allow")}
    assert len(found) == len(texts)


def test_text_quality_learns_and_holds_out_by_id(spark, folder, data_root):
    data = f"{data_root}/sf0.001"
    found = {r.doc_id: r for r in jobs.text_quality(spark, data).collect()}
    assert all(r.held_out == (crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
