"""Corpus jobs: each applies one operator to a whole table of a corpus folder.

``folder`` holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as
Parquet tables, at any path that Spark can read.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.llm import (
    boilerplate,
    decontaminate,
    infilling,
    language,
    mixture,
    pseudonyms,
    sharding,
    simhash,
    sketch,
    token_files,
    toxicity,
    warc,
)
from subflow.llm.storage import new_folder
from subflow.sources.tables import read_catalog

SHARD_BYTES = 32 << 20
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
CAPTURE_DATE = "2025-01-01T00:00:00Z"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pseudonym_key() -> str:
    """The secret in ``PSEUDONYM_KEY``; without one pseudonyms only suit trials."""
    if "PSEUDONYM_KEY" not in os.environ:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can undo these pseudonyms, so don't pass them on", stacklevel=2)
    return os.environ.get("PSEUDONYM_KEY", "trial")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_catalog(spark, folder, "documents"), shingle_words=3, max_bits=3)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = decontaminate.find_passages(read_catalog(spark, folder, "documents"), read_catalog(spark, folder, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    items = F.array_sort(F.transform("matches", lambda m: m["item_id"]))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("matches").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans", "matches",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards of limited size; the shard of each."""
    path = new_folder(spark, "shards")
    sharding.write_shards(read_catalog(spark, folder, "documents"), path, SHARD_BYTES)
    rows = sharding.read_shards(spark, path)
    return rows.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("text_bytes"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files; where each one's ids are."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_catalog(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.pseudonymize(read_catalog(spark, folder, "documents"), pseudonym_key())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes of each document."""
    mixed = mixture.mix(read_catalog(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, compared."""
    return sketch.compare_edits(read_catalog(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives; the record of each, read back."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_catalog(spark, folder, "pages"), path, CAPTURE_DATE)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending sentences of every document."""
    docs = read_catalog(spark, folder, "documents")
    model = toxicity.train(docs, read_catalog(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "sentences",
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every page without the lines that its site repeats."""
    return boilerplate.drop_boilerplate(read_catalog(spark, folder, "pages"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text restored from it."""
    examples = infilling.restore(infilling.fill_in_middle(read_catalog(spark, folder, "documents"), seed=1, percent=90, spm_percent=20))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def unseen_language(doc_id: Column) -> Column:
    """A fixed third of documents whose language no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_catalog(spark, folder, "documents")
    model = language.train(docs, ~unseen_language(F.col("doc_id")))
    return language.identify_languages(docs, model).select(
        "doc_id", unseen_language(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected"
    )
