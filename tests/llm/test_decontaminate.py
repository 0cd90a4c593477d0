"""Benchmark passages against a brute-force search for every window."""

import re

import numpy as np
import pytest

from subflow.llm import decontaminate

WORDS = ["the", "of", "no", "é", "a1", "zz"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    doc, hit, found = words(text), set(), {}
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == item[i : i + size]:
                    hit.update(range(at, at + size))
                    length = size
                    while doc[at + length : at + length + 1] == item[i + length : i + length + 1] != []:
                        length += 1
                    found[str(item_id)] = max(found.get(str(item_id), 0), length)
    return len(doc), hit, found


def corpus():
    rng = np.random.default_rng(3)

    def draw(n):
        return " ".join(rng.choice(WORDS, n))

    items = [(1, draw(30)), (2, "The OF, no! É"), (3, None), (4, " ,. "), (10, "zz"), (5, draw(12)), (5, draw(11))]
    texts = [draw(n) for n in (0, 3, 40, 300, 300, 2000)] + [None, "zz", "-Zz-", "the of no é", "x " * 50]
    texts += [f"start {items[0][1].upper()} end", "b " + " ".join(words(items[5][1])[:11]) + " b", items[0][1] + " " + items[5][1]]
    return items, list(enumerate(texts))


@pytest.mark.parametrize(("window", "block_bytes"), [(10, 1 << 20), (4, 1 << 20), (4, 40), (10, 1)])
def test_passages_equal_brute_force(spark, window, block_bytes):
    items, rows = corpus()
    items = [i for i in items if window == 4 or i[0] != 10]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id bigint, text string, spans string").repartition(2)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(docs, benchmark, window, block_bytes).collect()}
    clean = set()
    for doc_id, text in rows:
        n, hit, matches = brute(text, items, window)
        row = found[doc_id]
        assert row.n_words == n
        assert {w for s in row.spans for w in range(s.start, s.end)} == hit
        assert [(m.item_id, m.words) for m in row.matches] == sorted(matches.items())
        clean |= set() if hit else {doc_id}
    kept = decontaminate.without_passages(docs, benchmark, window, block_bytes)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == clean


def test_longest_passage_and_its_place(spark):
    item = " ".join(f"w{i}" for i in range(40))
    text = "x y " + " ".join(f"w{i}" for i in range(5, 17)) + " z " + " ".join(f"w{i}" for i in range(10, 33)) + " end"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    row = decontaminate.find_passages(docs, spark.createDataFrame([(9, item)], "item_id bigint, text string")).first()
    assert [tuple(m) for m in row.matches] == [("9", 15, 23)]
    assert [tuple(s) for s in row.spans] == [(2, 14), (15, 38)]


def test_item_that_repeats_a_window(spark):
    again = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(1, f"x {again} and more")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, f"{again} or {again} and more")], "item_id bigint, text string")
    assert [tuple(m) for m in decontaminate.find_passages(docs, benchmark).first().matches] == [("9", 1, 12)]


def test_no_documents_or_items(spark):
    items, rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0
    found = decontaminate.find_passages(docs, benchmark.limit(0)).collect()
    assert len(found) == len(rows) and not any(r.spans or r.matches for r in found)
