"""From raw documents to training tokens, in five stages.

Each stage takes all that the one before kept and returns documents with the
columns that they came with; the last returns where each document's token ids
are.  ``run`` writes every stage's result before the next one starts, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.llm import decontaminate, jobs, mixture, simhash, token_files, toxicity
from subflow.llm.storage import new_folder, stored
from subflow.sources.tables import read_catalog


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = read_catalog(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels, ~jobs.held_out(F.col("doc_id")))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.without_passages(docs, read_catalog(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixture.repeated(docs, mixture.mix(docs, weights=(3, 1, 2), share=1.5, most=2.0))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-id files of all documents, and the place of each in them."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(docs, path, jobs.tokenizer_file(), jobs.END_ID)
    return token_files.read_token_files(spark, path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_catalog(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
