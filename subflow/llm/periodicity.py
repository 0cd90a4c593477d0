"""Stretches of text that repeat themselves: the same words over and over.

Words become the symbols of a run-length grammar by recompression: blocks of
one repeated symbol and pairs of neighbours are replaced by new symbols in turn
until one is left.  Equal passages get equal symbols but for a few at their
ends, whatever surrounds them, so how far two places agree is found by climbing
and descending the grammar once.  A stretch of period p holds every place of a
grid fitted to p, so only the places of these grids are looked at, which are
n log n together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least so many words, and repeats its period so often.
LEAST_WORDS = 6
LEAST_REPEATS = 4
# Texts are worked on together until they have so many words.  A grammar takes
# about 150 bytes a word.
CHUNK_WORDS = 1 << 18
# Odd multiplier that deals symbols to the two sides of pairs.
SIDES = np.int64(0x1E3779B97F4A7C15)


@dataclass
class Grammar:
    """All levels of a recompressed sequence as arrays over their nodes, the
    words first and the root last.

    A node has its ``symbol``, the words below it (``size``), its parent
    (``up``) and its ``first`` and ``last`` child, -1 for words.  ``block``
    marks children of a level that replaced blocks: siblings are equal there.
    """

    symbol: np.ndarray
    size: np.ndarray
    up: np.ndarray
    first: np.ndarray
    last: np.ndarray
    block: np.ndarray

    def agreement(self, i: np.ndarray, j: np.ndarray, forward: bool) -> np.ndarray:
        """Number of words that agree from words ``i`` and ``j`` on, or
        backwards; these two count.  ``i`` and ``j`` must differ, and some
        unequal words must follow in that direction."""
        near, far, way = (self.first, self.last, 1) if forward else (self.last, self.first, -1)
        found, query = np.zeros(len(i), np.int64), np.arange(len(i))
        while len(query):
            same = self.symbol[i] == self.symbol[j]
            a, b = self.up[i], self.up[j]
            climb = same & (near[a] == i) & (near[b] == j) & (self.symbol[a] == self.symbol[b])
            steps = np.where(self.block[i], np.minimum(abs(far[a] - i), abs(far[b] - j)) + 1, 1)
            found[query] += np.where(same & ~climb, steps * self.size[i], 0)
            i = np.where(climb, a, np.where(same, i + way * steps, near[i]))
            j = np.where(climb, b, np.where(same, j + way * steps, near[j]))
            going = i >= 0
            i, j, query = i[going], j[going], query[going]
        return found


def recompress(words: np.ndarray) -> Grammar:
    """The grammar of a sequence of word numbers."""
    level, size, fresh = words.astype(np.int64), np.ones(len(words), np.int64), int(words.max()) + 1
    below, base, turn = np.full(len(words), -1), 0, 0
    levels, ups, blocks = [(level, size, below, below)], [], []
    while len(level) > 1:
        turn += 1
        whole = turn % 2 == 1
        if whole:
            joined = level[1:] == level[:-1]
        else:
            side = (level * SIDES >> (20 + turn % 40)) & 1
            joined = max(side[:-1] < side[1:], side[:-1] > side[1:], key=np.count_nonzero)
        if not joined.any():
            continue
        start = np.flatnonzero(np.append(True, ~joined))
        end = np.append(start[1:], len(level))
        longer = np.flatnonzero(end - start > 1)
        # A block is named by its symbol and length, a pair by its two symbols.
        other = (end - start)[longer] if whole else level[start[longer] + 1]
        names, number = np.unique(level[start[longer]] * (fresh + len(level) + 1) + other, return_inverse=True)
        ups.append(base + len(level) + np.cumsum(np.append(True, ~joined)) - 1)
        blocks.append(np.full(len(level), whole))
        upper, size = level[start], np.add.reduceat(size, start)
        upper[longer] = fresh + number
        levels.append((upper, size, base + start, base + end - 1))
        base, level, fresh = base + len(level), upper, fresh + len(names)
    ups.append(np.array([base]))
    blocks.append(np.array([False]))
    symbol, size, first, last = map(np.concatenate, zip(*levels, strict=True))
    return Grammar(symbol, size, np.concatenate(ups), first, last, np.concatenate(blocks))


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts``, its index so many times, and 0, 1, 2... beside it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run in texts of word numbers,
    in this order.

    The smallest period of a run divides the others that its words show, and
    all of them give the same stretch, so the smallest found for a stretch is
    the run's.
    """
    n = np.array([len(t) for t in texts])
    # A symbol of its own before and after every text ends all agreement.
    fence = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    parts = [np.array([fence])]
    for k, text in enumerate(texts, 1):
        parts += [text, np.array([fence + k])]
    words = np.concatenate(parts)
    offset = np.cumsum(n + 1) - n
    text, period = spread(np.where(n >= LEAST_WORDS, n // LEAST_REPEATS, 0))
    period += 1
    least = np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    step = least - period
    grid, nth = spread(-((period - n[text]) // step))
    i = offset[text[grid]] + nth * step[grid]
    hit = words[i] == words[i + period[grid]]
    i, grid = i[hit], grid[hit]
    if not len(i):
        return (np.zeros(0, np.int64),) * 4
    grammar, text, period, least = recompress(words), text[grid], period[grid], least[grid]
    before = grammar.agreement(i, i + period, forward=False) - 1
    length = before + grammar.agreement(i, i + period, forward=True) + period
    start = i - before - offset[text]
    found = np.stack([text, start, length, period])[:, length >= least]
    found = found[:, np.lexsort((found[3], found[2], found[1], found[0]))]
    new = np.append(True, (found[:3, 1:] != found[:3, :-1]).any(axis=0))[: found.shape[1]]
    found = found[:, new]
    return tuple(found[:, np.lexsort((found[3], found[1], found[0]))])


def runs_of_texts(texts: list[bytes | None]) -> tuple[list[list[dict[str, int]]], list[bytes]]:
    """Runs of each text, and its words without the repetitions."""
    number = defaultdict(count().__next__)
    words = [(text or b"").split() for text in texts]
    text, start, length, period = find_runs([np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in words])
    runs = [[] for _ in texts]
    kept = {}
    for t, s, n, p in zip(text.tolist(), start.tolist(), length.tolist(), period.tolist(), strict=True):
        runs[t].append({"start": s, "length": n, "period": p})
        kept.setdefault(t, np.ones(len(words[t]), bool))[s + p : s + n] = False
    return runs, [b" ".join(np.array(w, object)[kept[t]] if t in kept else w) for t, w in enumerate(words)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    A run is a stretch of at least ``LEAST_WORDS`` words in which words a
    smallest period apart are equal, which holds the period at least
    ``LEAST_REPEATS`` times and which no neighbouring word extends.  ``runs``
    gives start (a word number from 0), length and period in words, ordered by
    start, then period.  ``collapsed`` is the text without the words that any
    run has after its first period, joined by single blanks.  Only ASCII white
    space parts words.  A NULL, empty or blank text has no run and an empty
    ``collapsed``; repeated rows are treated alike; other columns don't matter.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    names = ["doc_id", "runs", "collapsed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size = 0, 0
            for end, words in enumerate(batch["words"].to_pylist(), 1):
                size += words
                if size >= CHUNK_WORDS or end == len(batch):
                    runs, collapsed = runs_of_texts(batch["text"][begin:end].to_pylist())
                    yield pa.record_batch([batch["doc_id"][begin:end], pa.array(runs, kind), pa.array(collapsed, pa.binary())], names)
                    begin, size = end, 0

    # A text has at most one word for every two bytes.
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.expr("coalesce(octet_length(text), 0) div 2 + 1").alias("words"))
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
    return rows.mapInArrow(run, kinds).withColumn("collapsed", F.col("collapsed").cast("string"))
