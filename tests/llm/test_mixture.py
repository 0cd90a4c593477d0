"""Targets against a plain loop, and words taken against the targets."""

import numpy as np
import pytest

from subflow.llm import mixture


def targets(sizes, weights, share, most):
    """Share the total by weight again and again until no source is over its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    got, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 * max(1, sum(sizes.values())) and open_:
        part = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            got[s] += part * weight[s]
            if got[s] >= most * sizes[s]:
                left += got[s] - most * sizes[s]
                got[s] = most * sizes[s]
                open_.discard(s)
    return got


def corpus(seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for source, n in (("b", 700), ("a", 150), ("É", 60), (None, 40), ("", 90), ("tiny", 1), ("blank", 5)):
        for _ in range(n):
            words = 0 if source == "blank" else int(min(rng.lognormal(4, 1), 3000)) + 1
            rows.append((len(rows), " x\t" * words, source))
    return [*rows, (5000, None, "a")]


@pytest.mark.parametrize("group", [100, 4_000])
def test_words_taken_meet_the_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixture, "GROUP_DOCS", group)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, size int").repartition(3)
    mixed = mixture.mix(docs)
    found = {r.doc_id: r for r in mixed.collect()}
    sizes, taken = {}, {}
    for doc_id, text, source in rows:
        n, row = len((text or "").split()), found[doc_id]
        sizes[source] = sizes.get(source, 0) + n
        taken[source] = taken.get(source, 0) + n * row.copies
        assert row.size == n and 0 <= row.copies <= 2
    wanted = targets(sizes, (3, 1, 2), 1.5, 2.0)
    for doc_id, _, source in rows:
        assert found[doc_id].source_size == sizes[source]
        assert found[doc_id].target == pytest.approx(wanted[source], abs=1e-6)
    for source in set(sizes) - {"tiny"}:
        assert abs(taken[source] - wanted[source]) <= 0.01 * sizes[source] + 3
    copies = mixture.repeated(docs, mixed)
    assert copies.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in copies.groupBy("doc_id").count().collect()}
    assert counts == {i: r.copies for i, r in found.items() if r.copies}


def test_rates_are_exponential_in_size(spark):
    docs = spark.createDataFrame(corpus(), "doc_id bigint, text string, source string")
    rows = [r for r in mixture.mix(docs).collect() if r.source == "b" and r.size and r.rate < 2]
    slopes = [np.log(r.rate) / r.size for r in rows]
    assert np.ptp(slopes) < 1e-6


def test_no_documents_and_no_words(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, None, None)], "doc_id bigint, text string, source string")
    assert [(r.target, r.copies) for r in mixture.mix(docs).collect()] == [(0.0, 1)] * 2
    assert mixture.mix(docs.limit(0)).count() == 0
