"""The corpus operators applied to whole tables: each job takes a session and a data folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import (
    chat_format,
    compression_quality,
    hidden_markov,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    simhash,
    url_rules,
    vector_dedup,
    warc,
)
from monthwise.sources.tables import literal_rows, read_table, run_folder

#: Weights of the sources in the order of their names, in turn.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: Words of a mix, as a share of the words of the documents it is taken from.
MIX_SHARE = 1.5

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold of each: size, digest, and what it repeats."""
    path = f"{run_folder(spark, 'archived_pages')}/archives"
    warc.archive_pages(read_table(spark, data_dir, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"page:(-?\d+)>", 1).try_cast("long")
    return warc.read_warc(spark, path).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
        "target_uri",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), 2048)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken for a mix of one and a half times the corpus' words."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, total_share=MIX_SHARE, max_epochs=2.0)
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "doc.source", "repeats"
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from labels outside the held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = compression_quality.fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    scored = compression_quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a hidden Markov model of the documents not held out."""
    return hidden_markov.likelihoods(read_table(spark, data_dir, "documents"), fold("doc_id", 7) == 2)


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many documents of their source repeat; one keeps each line."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = line_dedup.drop_boilerplate_lines(docs, dropped_col="dropped_lines", keep_first=True)
    return cleaned.select("doc_id", "source", "dropped_lines", "text")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by host and path rules."""
    rules = literal_rows(spark, "host string, path string, verdict string", URL_RULES)
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and its group."""
    return vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Conversations in the marked format, as their texts read back from it: sizes and digests.

    ``turns_sha256`` is of each turn's role and text with a line end after both, ``loss_sha256`` of all
    text that a model learns from. Each conversation is read turn by turn, whatever its length.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        found: list[dict] = []
        for conv, parts in groupby(rows, itemgetter("conv_id")):
            turns, loss, counts = sha256(), sha256(), [0, 0, 0]
            for part in parts:
                text = part["formatted"]
                read = chat_format.read_turns(text)
                turns.update("".join(f"{role}\n{said}\n" for role, said in read).encode())
                learned = "" if part["loss_start"] is None else chat_format.unmarked(text[part["loss_start"] : part["loss_end"]])
                loss.update(learned.encode())
                counts = [a + b for a, b in zip(counts, (len(read), len(learned), len(text)))]
            values = [conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]
            found.append(dict(zip(names, values)))
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(names, types)))
    formatted = chat_format.format_conversations(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return lexical_search.best_documents(docs, items, top=20)
