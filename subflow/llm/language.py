"""Language of a text by its nearest centroid.

A text is the counts of its letter sequences, weighted by how few documents
have them and brought to length one.  The training texts of each language are
clustered, so a language with several kinds of text has several centroids.  The
centroid with the greatest cosine names the language; a text further from it
than nearly all that it was made from is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.llm.storage import stored
from subflow.operators.joins import small_side

WORD = re.compile(r"[^\W\d_]+")
# Letter sequences up to this long, with a blank at both ends of each word.
LONGEST = 3
BUCKETS = 1 << 15
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Documents of each language that a model is trained on.
TRAINING_DOCS = 300
# Slots that a language deals its documents to, for each one that is taken.
SLOTS = 4
CENTROIDS = 4
ROUNDS = 20
# Share of a centroid's own training texts that lie within its reach.
WITHIN = 0.99
UNKNOWN = "und"


def letter_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Buckets of the letter sequences of a text and how often each occurs;
    None without any letter.  Case, digits and punctuation don't count."""
    words = WORD.findall((text or "").lower())
    if not any(c.isalpha() for word in words for c in word):
        return None
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    mixed, found = np.zeros(len(codes), np.uint32), []
    for k in range(LONGEST):
        mixed = mixed[: len(codes) - k] * FACTORS[0] + codes[k:] * FACTORS[1]
        found.append((mixed ^ (mixed >> np.uint32(15))) * FACTORS[2] >> np.uint32(17))
    counts = np.bincount(np.concatenate(found), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    """``weights`` of the buckets, ``centroids`` (a column each), the language
    of each and the least cosine within its reach."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reach: np.ndarray

    def vector(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The length-one vector of a text at its buckets."""
        values = (1 + np.log(counts)) * self.weights[buckets]
        return (values / np.linalg.norm(values)).astype(np.float32)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text lies out of reach."""
        found = letter_counts(text)
        if found is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.vector(*found) @ self.centroids[found[0]]
        best = int(cosines.argmax())
        return self.languages[best], min(float(cosines[best]), 1.0), bool(cosines[best] < self.reach[best])


def labelled_texts(docs: DataFrame, trainable: Column, per_language: int) -> DataFrame:
    """``lang`` and ``text`` of at most ``per_language`` documents of every
    language, picked by a hash of ``doc_id`` and ``text``.

    Each language deals its documents to slots and keeps the least hash of
    each, which is combined before the shuffle; the first slots are taken.  So
    a large language neither gathers in one task nor shuffles its texts.  Two
    documents of a small language can meet in a slot, then one is left out.
    """
    place = F.xxhash64("doc_id", "text").alias("place")
    rows = docs.where(trainable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", place)
    least = rows.groupBy("lang", F.pmod("place", F.lit(SLOTS * per_language)).alias("slot")).agg(F.min("place").alias("place"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("slot"))
    picked = stored(least.withColumn("rank", rank).where(F.col("rank") <= per_language), "training-texts")
    # Rows that repeat share a hash; one of them is enough.
    return rows.join(small_side(picked), ["lang", "place"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))


def cluster(vectors: np.ndarray, centroids: int) -> tuple[np.ndarray, np.ndarray]:
    """Length-one centroids of ``vectors`` (rows) by cosine, and that of each row.

    Each starts from the row that is furthest from those before it."""
    chosen = [0]
    while len(chosen) < min(centroids, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centres = vectors[chosen]
    for _ in range(ROUNDS):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) for k in np.unique(own)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres, (vectors @ centres.T).argmax(axis=1)


def fit(sample: list[tuple[str, str]], centroids: int = CENTROIDS) -> LanguageModel:
    """A model of languages and their texts; texts without a letter are left out."""
    found = [(lang, counts) for lang, text in sample if (counts := letter_counts(text))]
    seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *(buckets for _, (buckets, _) in found)]).astype(np.int64), minlength=BUCKETS)
    model = LanguageModel(np.log((len(found) + 1) / (seen + 1)) + 1, np.zeros((BUCKETS, 0), np.float32), [], np.zeros(0))
    centres, reach = [], []
    for lang in sorted({lang for lang, _ in found}):
        own = [counts for name, counts in found if name == lang]
        vectors = np.zeros((len(own), BUCKETS), np.float32)
        for row, (buckets, counts) in zip(vectors, own, strict=True):
            row[buckets] = model.vector(buckets, counts)
        middle, member = cluster(vectors, centroids)
        cosines = (vectors @ middle.T).max(axis=1)
        for k, centre in enumerate(middle):
            centres.append(centre)
            model.languages.append(lang)
            reach.append(np.quantile(cosines[member == k], 1 - WITHIN) if (member == k).any() else 0.0)
    if centres:
        model.centroids, model.reach = np.ascontiguousarray(np.stack(centres, axis=1)), np.array(reach)
    return model


def train(docs: DataFrame, trainable: Column | None = None, per_language: int = TRAINING_DOCS) -> LanguageModel:
    """A model from ``text`` and ``lang`` of the documents for which
    ``trainable`` holds, at most ``per_language`` of each language."""
    rows = labelled_texts(docs, F.lit(True) if trainable is None else trainable, per_language)
    return fit([(row.lang, row.text) for row in rows.orderBy("lang", "rank").toLocalIterator()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``rejected`` of every row.

    ``lang`` is the nearest language and ``score`` the cosine, 0 to 1.
    ``rejected`` marks texts too far from all that the language was learned
    from, such as those of a language without training texts.  Texts that are
    NULL or hold no letter are ``und``, 0 and rejected, and so are all under a
    model without any language.  Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.nearest(text.as_py()) for text in batch["text"]]
            lang, score, rejected = zip(*found, strict=True) if found else ((), (), ())
            columns = [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.record_batch(columns, ["doc_id", "lang", "score", "rejected"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang string, score double, rejected boolean")
