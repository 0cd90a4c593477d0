import random

import numpy as np

from subflow.llm.periodicity import find_runs, periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period everywhere."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def random_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.choice([0, 1, 5, 6, 7, 30, 150]))]
    if len(words) > 8 and rng.random() < 0.5:
        period = rng.randint(1, len(words) // 3)
        words = (words[:period] * len(words))[: len(words)]
        words[rng.randrange(len(words))] = 9
    return words


def test_runs_equal_those_of_trying_everything():
    rng = random.Random(5)
    for _ in range(600):
        texts = [random_words(rng) for _ in range(rng.randint(1, 5))]
        found = [[] for _ in texts]
        for text, *run in zip(*(a.tolist() for a in find_runs([np.array(t, np.int64) for t in texts])), strict=True):
            found[text].append(tuple(run))
        assert found == [plain_runs(t) for t in texts]


def test_odd_texts(spark):
    texts = {
        1: None, 2: "", 3: " \t\n", 4: "no no no no no", 5: "no no no no no no", 6: "a b c a b c",
        7: "say it again\n" * 4 + "now", 8: "été " * 20_000, 9: "x " + "a a a a a a b " * 4 + "y",
    }
    rows = [(i, text, 0) for i, text in texts.items()] + [(7, texts[7], 0)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(found) == 10 and found.count(next(r for r in found if r.doc_id == 7)) == 2
    runs = {r.doc_id: [tuple(run) for run in r.runs] for r in found}
    assert runs == {
        1: [], 2: [], 3: [], 4: [], 5: [(0, 6, 1)], 6: [], 7: [(0, 12, 3)], 8: [(0, 20_000, 1)],
        9: [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)],
    }
    assert {r.doc_id: r.collapsed for r in found} == {
        1: "", 2: "", 3: "", 4: texts[4], 5: "no", 6: texts[6], 7: "say it again now", 8: "été", 9: "x a b y",
    }


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
