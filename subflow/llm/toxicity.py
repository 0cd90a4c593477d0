"""Toxic documents and the sentences that make them so.

Labels say which documents are toxic, not where.  Each sentence gets a score,
and a document is toxic if any of its sentences is: their scores are combined
by noisy-or, through which the sentence model is trained from document labels.
A leak, the same for every document, stands for labels that no sentence
explains.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(3, 9)
# Labelled documents that a model is trained on, picked by a hash of their id.
TRAINING_DOCS = 8_000
# Features that stand out enough to be trained: twice the log likelihood ratio
# between their share of toxic documents and the sample's.
LEAST_EVIDENCE = 24.0
# Log odds of a sentence before its features count.
BIAS = -4.0
ROUNDS = 300
STEP = 0.1
PENALTY = 1e-3
# Words whose weight a task remembers.
KNOWN_WORDS = 300_000
THRESHOLD = 0.3


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which stay when its ending changes."""
    return [word + "$"] + [word[:n] for n in PREFIXES if n <= len(word)]


@dataclass
class SentenceModel:
    """Log odds of a sentence: ``BIAS`` plus the weights of its words' features.

    A sentence without any such feature is clean; ``leak`` is the log odds of
    a document of clean sentences only.
    """

    leak: float
    weights: dict[str, float] = field(default_factory=dict)

    def word_weights(self) -> WordWeights:
        return WordWeights(self.weights)


class WordWeights(dict):
    """Weight of each word, remembered for the first words seen."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) < KNOWN_WORDS:
            self[word] = weight
        return weight


def labelled_sentences(docs: DataFrame, labels: DataFrame, trainable: Column, limit: int) -> list[tuple[int, list[list[str]]]]:
    """Label and sentences (as lists of distinct words) of the training sample."""
    sample = (
        labels.where(trainable & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    )
    # At most `limit` rows, so this side is small whatever the corpus holds.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text").where("text is not null")
    out = []
    for row in rows.toLocalIterator():
        sentences = [sorted(set(WORD.findall(s))) for s in SENTENCE.findall(row.text.lower())]
        out.append((row.toxic, [s for s in sentences if s]))
    return out


def standing_out(sample: list[tuple[int, list[list[str]]]]) -> list[str]:
    """Features found in clearly more toxic documents than chance explains."""
    toxic, clean = Counter(), Counter()
    for label, sentences in sample:
        found = {f for w in {w for s in sentences for w in s} for f in word_features(w)}
        (toxic if label else clean).update(found)
    share = sum(label > 0 for label, _ in sample) / max(len(sample), 1)
    out = []
    for name, a in toxic.items():
        c = clean[name]
        own = a / (a + c)
        evidence = 2 * (a * math.log(own / share) + (c * math.log((1 - own) / (1 - share)) if c else 0))
        if own > share and evidence >= LEAST_EVIDENCE:
            out.append(name)
    return sorted(out)


def fit(sample: list[tuple[int, list[list[str]]]]) -> SentenceModel:
    """Maximize the likelihood of the document labels under the noisy-or.

    Weights stay at 0 or above and are drawn towards 0.  Without features that
    stand out, as when all labels are alike, only the leak is left.
    """
    names = standing_out(sample)
    number = {name: k for k, name in enumerate(names)}
    label = np.array([toxic > 0 for toxic, _ in sample], float)
    share = (label.sum() + 0.5) / (len(label) + 50)
    doc, sentence, feature = [], [], []
    for d, (_, sentences) in enumerate(sample):
        for words in sentences:
            if found := {number[f] for w in words for f in word_features(w) if f in number}:
                sentence += [len(doc)] * len(found)
                feature += found
                doc.append(d)
    if not names:
        return SentenceModel(math.log(share / (1 - share)))
    doc, sentence, feature = np.array(doc), np.array(sentence), np.array(feature)
    # Weights and then the leak, fitted by Adam's steps.
    theta = np.append(np.full(len(names), 1.0), -4.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, ROUNDS + 1):
        score = BIAS + np.bincount(sentence, theta[feature], len(doc))
        # log(1 - p) of a sentence is -log(1 + exp(score)); they add up over a document.
        clean = -np.bincount(doc, np.logaddexp(0, score), len(label)) - np.logaddexp(0, theta[-1])
        pull = np.where(label > 0, np.exp(clean) / -np.expm1(clean), -1.0)
        slope = pull[doc] / (1 + np.exp(-score))
        ahead = np.append(np.bincount(feature, slope[sentence], len(names)), pull.sum() / (1 + np.exp(-theta[-1])))
        ahead = ahead / len(label) - PENALTY * np.append(np.ones(len(names)), 0)
        mean, square = 0.9 * mean + 0.1 * ahead, 0.99 * square + 0.01 * ahead**2
        theta += STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)
    return SentenceModel(float(theta[-1]), {name: float(w) for name, w in zip(names, theta, strict=False) if w > 0})


def train(docs: DataFrame, labels: DataFrame, trainable: Column | None = None, limit: int = TRAINING_DOCS) -> SentenceModel:
    """A sentence model from the document labels (``doc_id``, ``toxic``) for
    which ``trainable`` holds, at most ``limit`` of them."""
    return fit(labelled_sentences(docs, labels, F.lit(True) if trainable is None else trainable, limit))


def score_text(text: str | None, model: SentenceModel, weights: WordWeights) -> tuple[float, list[tuple[int, int, float]]]:
    """Score of a text, and start, end and score of its offending sentences."""
    clean, offending = 1 / (1 + math.exp(model.leak)), []
    for found in SENTENCE.finditer(text or ""):
        weight = sum(map(weights.__getitem__, set(WORD.findall(found[0].lower()))))
        if weight:
            score = 1 / (1 + math.exp(-BIAS - weight))
            clean *= 1 - score
            if score >= THRESHOLD:
                offending.append((found.start(), found.end(), score))
    return 1 - clean, offending


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``sentences`` of every row: the start,
    end and score of each sentence that alone reaches the threshold.  NULL,
    empty and wordless texts score the leak."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights = shared.value, shared.value.word_weights()
        for batch in batches:
            found = [score_text(text.as_py(), model, weights) for text in batch["text"]]
            spans = [[{"start": a, "end": b, "score": s} for a, b, s in spans] for _, spans in found]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.record_batch([batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), pa.array(spans, kind)], ["doc_id", "score", "sentences"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, sentences array<struct<start: bigint, end: bigint, score: double>>")


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights = shared.value, shared.value.word_weights()
        for batch in batches:
            yield batch.filter(pa.array([score_text(text.as_py(), model, weights)[0] < threshold for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
