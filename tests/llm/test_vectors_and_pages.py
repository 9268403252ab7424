"""Vector groups, archives and address rules against plain comparisons; all rows are made up."""

import base64
import gzip
import hashlib
import math

import numpy as np

from monthwise.llm.url_rules import judge_urls
from monthwise.llm.vector_dedup import near_vectors
from monthwise.llm.warc import archive_pages, read_warc
from monthwise.sources.tables import run_folder


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 32))
    near = [b + rng.normal(size=32) * 0.15 for b in base[:20] for _ in range(3)]
    vectors = [v.astype(np.float32).tolist() for v in [*base, *near, *base[:5], *base[:5], base[7] * 2]]
    sound = len(vectors)
    vectors += [None, [], [0.0] * 32, [math.nan] * 32, [None] * 32, [math.inf] + [1.0] * 31, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n_links int")
    found = {r.vec_id: r for r in near_vectors(df).collect()}
    x = np.array(vectors[:sound], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    links = linked.sum() - sound
    got = sum(r.n_links for r in found.values())
    assert 0.98 * links <= got <= links and links > 200
    assert all(found[i].n_links <= linked[i].sum() - 1 for i in range(sound))
    assert all(found[i].component_id <= np.flatnonzero(linked[i])[0] or found[i].n_links < linked[i].sum() - 1 for i in range(sound))
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in found.items() if i >= sound)
    assert near_vectors(df.limit(0)).count() == 0


def test_links_of_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1000, 32)) / math.sqrt(32)
    x[:, 0] += 2.0
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    x = np.vstack([x, 0.955 * x + math.sqrt(1 - 0.955**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    links = (x @ x.T >= 0.95).sum() - len(x)
    found = near_vectors(df).agg({"n_links": "sum"}).first()[0]
    assert 0.98 * links <= found <= links and links >= 2000


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0], [2.0, 0.1], [1.0, 0.0, 0.0], [1.0, 0.0, 0.1], [1.0, 0.0, 0.0], [5.0], [0.0, 1.0], [-1.0, 0.0, 0.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = near_vectors(df).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == [1, 1, 2, 2, 2, 0, 0, 0]
    assert [r.component_id for r in found] == [0, 0, 2, 2, 2, 5, 6, 7]


def test_few_close_vectors_are_linked(spark):
    vectors = [[1.0, 0.0], [1.0, 0.1], [1.0, 0.2]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert [r.n_links for r in near_vectors(df).orderBy("vec_id").collect()] == [2, 2, 2]


def test_archives_give_pages_back(spark):
    html = ["<p>é</p>", "same", None, "same", "", "x" * 300_000, "same", "a\r\n\r\nb"]
    pages = spark.createDataFrame(
        [(i, f"http://h/{i}\nb" if i else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string"
    ).repartition(3)
    path = run_folder(spark, "archives")
    archive_pages(pages, path)
    rows = {r.record_id: r for r in read_warc(spark, path).collect()}
    for i, text in enumerate(html):
        body, r = (text or "").encode(), rows[f"<urn:page:{i}>"]
        last = max(n for n, h in enumerate(html) if (h or "") == (text or ""))
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.payload_length == len(body)
        assert (r.record_type, r.refers_to) == (("response", None) if last == i else ("revisit", f"<urn:page:{last}>"))
        assert (bytes(r.payload) == body) if last == i else r.payload is None
    heads = read_warc(spark, path, payloads=False).where("record_type = 'revisit'")
    assert "payload" not in heads.columns and heads.count() == 3
    archive_pages(pages.limit(0), path)
    assert read_warc(spark, path).count() == len(html)


def test_archives_of_other_writers(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    records = [record % (kind, n) for n, kind in enumerate([b"warcinfo", b"resource", b"metadata"])]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = read_warc(spark, str(tmp_path))
    assert sorted(r.record_type for r in found.collect()) == sorted(["warcinfo", "resource", "metadata"] * 2)
    assert [bytes(r.payload) for r in found.where("record_type = 'resource'").collect()] == [b"hello"] * 2


RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("a.net", "/", "allow"), ("net", "/", "block"), ("b.a.net", "/", "block"), ("net", "/", "allow"), ("", "/", "block"), (None, "/", "block"),
]


def _judge(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if h and ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_rules_equal_trying_each_one(spark):
    hosts = ["example.com", "WWW.Example.com", "x.www.example.com", "myexample.com", "com", "net", "a.net", "b.a.net", "c.b.a.net", "ba.net", "z-a.net", "É.net", "org"]
    urls = [f"{s}://{h}{p}" for s in ("http", "ftp") for h in hosts for p in ("", "/", "/en/1", "/en", "/es/?q=/en/", "?a/b", "#x", "/es/a://b")]
    urls += [None, "", "no scheme", "://", urls[0]]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i: _judge(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_rules_reach_addresses_in_later_ranges(spark):
    """A host with most addresses spans several ranges; its rules are read in the first of them."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        urls = [f"http://www.example.com/en/{n}" for n in range(300)] + [f"http://{h}/es/{n}" for h in ("a.net", "net", "org") for n in range(9)]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
        found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == {i: _judge(u) for i, u in enumerate(urls)}
