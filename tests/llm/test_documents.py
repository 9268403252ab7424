"""Mixing, line removal, quality and the whole pipeline; small made-up rows and the sample tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from monthwise.llm.compression_quality import fit_quality, score_quality
from monthwise.llm.line_dedup import drop_boilerplate_lines
from monthwise.llm.mixing import mix_sources, take_mix, water_fill
from monthwise.sources.tables import read_table

SCHEMA = "doc_id long, text string, source string, size string, target int"


def _targets(sources, total, epochs):
    """Clamp and deal out again, one round after the other."""
    capped, rest = {}, dict(sources)
    while rest:
        level = (total - sum(capped.values())) / sum(w for _, w in rest.values())
        over = {s: epochs * size for s, (size, w) in rest.items() if w * level > epochs * size}
        if not over:
            return capped | {s: w * level for s, (_, w) in rest.items()}
        capped |= over
        rest = {s: v for s, v in rest.items() if s not in over}
    return capped


def test_water_filling(spark):
    sources = {"a": (10, 5.0), "b": (100, 2.0), "c": (1000, 1.0), "d": (3, 5.0), "e": (0, 2.0)}
    table = spark.createDataFrame([(s, *v) for s, v in sources.items()], "source string, source_size long, weight double")
    for total in (5, 60, 700, 5000):
        found = {r.source: r.target for r in water_fill(table, total, 2.0).collect()}
        assert found == pytest.approx(_targets(sources, total, 2.0))


def test_mix_meets_targets(spark):
    docs = [(n, "w " * (n % 50), f"s{n % 4}" if n % 9 else None, "x", 0) for n in range(3000)]
    df = spark.createDataFrame([*docs, (None, None, "s0", None, None), (1, " ", None, "x", 0)], SCHEMA)
    rows = mix_sources(df, [5.0, 2.0, 1.0], total_share=1.5).collect()
    assert len(rows) == len(docs) + 2
    taken, targets = defaultdict(int), {}
    for r in rows:
        taken[r.doc.source] += r["size"] * r.repeats
        targets[r.doc.source] = r.target
        assert 0 <= r.repeats <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - targets[s]) <= 25 for s in targets)
    again = mix_sources(df.repartition(5), [5.0, 2.0, 1.0], total_share=1.5)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))
    mix = take_mix(again)
    assert mix.columns == df.columns and mix.count() == sum(r.repeats for r in rows)
    assert mix_sources(df.limit(0), [1.0]).count() == 0


def test_empty_texts_of_a_limited_source_are_not_taken_more_often(spark):
    rows = [(n, text, source) for n, (source, text) in enumerate([("a", "w " * 10), ("a", ""), ("a", None), ("b", "w " * 1000), ("b", "")] * 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mix_sources(df, [5.0, 1.0], total_share=1.5, max_epochs=2.0).collect()
    assert {r.repeats for r in taken if r.doc.source == "a"} == {2}
    assert max(r.repeats for r in taken) == 2


def test_mixing_stage_takes_one_and_a_half_times_the_words(spark, sf001):
    docs = spark.createDataFrame([(n, "w " * 10, f"s{n % 3}", "x", 0) for n in range(600)], SCHEMA)
    mix = corpus_pipeline.mix_by_source(spark, docs, sf001)
    assert abs(mix.count() - 900) <= 3


def test_boilerplate_lines_go(spark):
    rows = [(n, f"own {n}\n Menu \n\nlast {n}", "big", "keep", n) for n in range(40)]
    rows += [(100, "Menu", "big", None, 1), (101, "Menu\nx", None, "", 1), (102, None, "big", "", 1), (103, "Menu", "small", "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    cleaned = drop_boilerplate_lines(df, max_share=0.5, min_pages=5, dropped_col="gone")
    assert cleaned.columns == [*df.columns, "gone"]
    found = {r.doc_id: (r.text, r.gone) for r in cleaned.collect()}
    expected = {n: (f"own {n}\n\nlast {n}", 1) for n in range(40)}
    assert found == {**expected, 100: ("", 1), 101: ("Menu\nx", 0), 102: (None, 0), 103: ("Menu", 0)}
    assert drop_boilerplate_lines(df.limit(0)).count() == 0


def test_small_and_missing_sources_lose_repeated_lines(spark):
    rows = [(n, f"own {n}\nMenu", "small" if n < 5 else None, "", 0) for n in range(10)]
    found = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {n: f"own {n}" for n in range(10)}


def test_copied_texts_keep_their_lines(spark):
    story = [f"part {n} of a story" for n in range(9)]
    rows = [(n, f"own {n}\nMenu\nlast {n}", "s", "", 0) for n in range(200)]
    rows += [(n, "\n".join(story), "s", "", 0) for n in range(200, 300)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.text for r in drop_boilerplate_lines(df).collect()}
    assert found == {n: f"own {n}\nlast {n}" if n < 200 else "\n".join(story) for n in range(300)}

    # near copies: each has one line of its own instead of the story's
    near = [(n, "\n".join([*story[: n % 9], f"edit {n}", *story[n % 9 + 1 :]]), "s", "", 0) for n in range(300, 400)]
    texts = [r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows[:200] + near, SCHEMA), keep_first=True).collect()]
    assert max(len(set(t.split("\n")) & set(story)) for t in texts) == 8
    assert all(sum(line in t.split("\n") for t in texts) == 1 for line in [*story, "Menu"])


def test_quality_on_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.where(held_out), model).join(labels, "doc_id").select("score", "quality").collect()
    hits = {q: [(r.score >= 0.5) == bool(q) for r in scored if r.quality == q] for q in (0, 1)}
    assert sum(hits[1]) / len(hits[1]) > 0.98 and sum(hits[0]) / len(hits[0]) > 0.85
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "é" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert all(r.score == 0.5 for r in score_quality(odd, fit_quality(odd, labels.limit(0))).collect())


def test_pipeline_stages_keep_columns(spark, sf001):
    docs = first = read_table(spark, sf001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.schema.simpleString() == first.schema.simpleString(), name
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 100
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
