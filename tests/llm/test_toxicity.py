"""The sentence model on made-up texts with a few made-up insults."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from subflow.llm import toxicity

# Invented insults; the third takes endings, so only its beginning is known.
INSULTS = ["grumblehead", "snotface", "zorp"]


def corpus(n, seed):
    rng = np.random.default_rng(seed)
    plain = ["".join(rng.choice(list("abcdeilmnorst"), 5)) for _ in range(400)]
    rows = []
    for i in range(n):
        sentences = [list(rng.choice(plain, rng.integers(3, 12))) for _ in range(rng.integers(1, 25))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            insult = str(rng.choice(INSULTS))
            sentences[rng.integers(len(sentences))][0] = insult + (str(rng.choice(plain)) if insult == "zorp" else "")
        rows.append((i, ". ".join(" ".join(s) for s in sentences), toxic))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    rows = corpus(900, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 600)
    return rows, docs, model, {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}


def test_held_out_accuracy(scored):
    rows, _, _, found = scored
    right = [(found[i].score >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in rows if i >= 600]
    assert np.mean(right) > 0.97


def test_offending_sentences_hold_the_insult(scored):
    rows, _, _, found = scored
    for i, text, toxic in rows[600:]:
        spans = [text[s.start : s.end] for s in found[i].sentences]
        assert all(any(w in span for w in INSULTS) for span in spans)
        assert bool(spans) <= bool(toxic)


def test_filter_keeps_columns_and_clean_documents(scored):
    rows, docs, model, found = scored
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.score < toxicity.THRESHOLD}


def test_odd_texts_and_labels(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "... \n"), (3, "long " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, none)
    scores = [r.score for r in toxicity.score_documents(docs, model).collect()]
    assert len(scores) == 5 and all(0 <= s < toxicity.THRESHOLD for s in scores)
    assert toxicity.score_documents(docs.limit(0), model).count() == 0
