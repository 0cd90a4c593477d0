"""Fingerprints of texts and their edits against exact shingle sets."""

import hashlib

import numpy as np

from subflow.llm import sketch


def text(rng, n):
    return " ".join("".join(rng.choice(list("abcdefg"), 4)) for _ in range(n))


def test_containment_of_unequal_texts():
    rng = np.random.default_rng(2)
    for n, m in ((400, 40_000), (3_000, 3_000), (200, 5_000)):
        small, more = text(rng, n), text(rng, m)
        a, b = sketch.sketch(small), sketch.sketch(more + " " + small)
        assert sketch.containment(a, b) == 1
        half = " ".join(small.split()[: n // 2])
        assert abs(sketch.containment(a, sketch.sketch(more + " " + half)) - 0.5) < 0.25
        assert sketch.containment(a, sketch.sketch(more)) < 0.05


def test_edited_documents_against_exact_shingles():
    rng = np.random.default_rng(5)
    for n in (3, 20, 60, 120, 200, 250, 400, 800, 1_500, 3_000) * 8:
        own, after = text(rng, n), text(rng, n)
        cut = len(own) // 4
        edited = own[: len(own) - cut] + after[:cut]
        a, b = ({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in (own.split(), edited.split()))
        error = abs(sketch.containment(sketch.sketch(own), sketch.sketch(edited)) - len(a & b) / len(a))
        assert error < (0.1 if n > 250 else 1e-9), (n, error)


def test_merged_fingerprints_equal_those_of_all_shingles():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 2**32, 900, dtype=np.uint32)
    for cut in (0, 3, 20, 450):
        parts = sketch.merge(sketch.trimmed(hashes[:cut]), sketch.trimmed(hashes[cut:]))
        assert (parts == sketch.trimmed(hashes)).all()
    assert (sketch.from_text(sketch.as_text(parts)) == parts).all()


def test_edits_take_the_start_of_the_next_document(spark):
    rng = np.random.default_rng(4)
    rows = [(i * 11 % 97 - 30, text(rng, int(n))) for i, n in enumerate(rng.integers(0, 90, 97))]
    rows += [(200, None), (201, ""), (202, "é" * 9), (203, "ab"), (None, "first of all"), (5000, text(rng, 3000))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, fingerprint string").repartition(4)
    found = {r.doc_id: r for r in sketch.compare_edits(docs).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert len(found) == len(order)
    for (doc_id, own), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        own, after, row = own or "", after or "", found[doc_id]
        cut = len(own) // 4
        edited = own[: len(own) - cut] + after[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == sketch.as_text(sketch.sketch(own)) and row.edited_fingerprint == sketch.as_text(sketch.sketch(edited))
        assert row.near_edited == sketch.containment(sketch.sketch(own), sketch.sketch(edited))
        assert row.near_next == sketch.containment(sketch.sketch(own), sketch.sketch(after))


def test_one_document_none_and_shared_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h")], "doc_id bigint, text string")
    assert sketch.compare_edits(docs).first().edited_sha256 == hashlib.sha256(b"a b c d e f a b").hexdigest()
    assert sketch.compare_edits(docs.limit(0)).count() == 0
    same = docs.union(docs).union(docs)
    assert [r.near_next for r in sketch.compare_edits(same).collect()] == [1.0] * 3
    assert [r.fingerprint for r in sketch.fingerprints(same.limit(1)).collect()] == [sketch.as_text(sketch.sketch("a b c d e f g h"))]
