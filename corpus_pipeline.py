"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept and the data folder, and
returns the documents it keeps, with the same columns. The last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import compression_quality, line_dedup, mixing, packing, simhash
from monthwise.llm.jobs import MIX_SHARE, SOURCE_WEIGHTS, tokenizer_file
from monthwise.llm.tables import materialize
from monthwise.sources.tables import read_table, run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, finds likely bad."""
    model = compression_quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = compression_quality.score_quality(docs, model, score_col="_quality_score")
    return scored.where("_quality_score >= 0.5").select(*docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents of a source repeat, but on one; ``n_chars`` follows the new text."""
    cleaned = line_dedup.drop_boilerplate_lines(docs, keep_first=True)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources by weight, none more than twice; a document taken twice is there twice."""
    return mixing.take_mix(mixing.mix_sources(docs, SOURCE_WEIGHTS, total_share=MIX_SHARE, max_epochs=2.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), 2048)


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_site_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), folder, name)
    return docs
