"""Benchmark passages in training texts, by suffix arrays.

Every batch of documents is a shard: its suffixes that could begin a benchmark
passage are sorted, and every benchmark window is looked up among them by
binary search.  Documents stay where they are; only the benchmark travels, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Benchmark text sent to the tasks at a time.
BLOCK_BYTES = 8 << 20
# Digits, lower-case ASCII letters and all bytes of other characters make
# words; upper-case ASCII letters count as lower-case.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
MATCH = "array<struct<item_id: string, start: bigint, words: bigint>>"
SPANS = "array<struct<start: bigint, end: bigint>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Benchmark:
    """Windows of a block of items, ready for the search.

    Words have numbers from 1 up.  ``windows[n]`` holds the distinct windows of
    ``n`` words as rows of numbers; ``places[n]`` lists for each of them the
    items that contain it, by their place in ``item_ids``, and where it occurs.
    """

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.item_ids = [item_id for item_id, _ in items]
        places: dict[int, dict[tuple[int, ...], list[tuple[int, int]]]] = {}
        for item, (_, text) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                places.setdefault(size, {}).setdefault(tuple(ids[at : at + size]), []).append((item, at))
        self.windows = {n: np.array(list(found), np.uint32) for n, found in places.items()}
        self.places = {n: list(found.values()) for n, found in places.items()}

    def keys(self, rows: np.ndarray, fill: int) -> np.ndarray:
        """Rows of word numbers as byte strings that sort like them."""
        padded = np.full((len(rows), self.window), fill, ">u4")
        padded[:, : rows.shape[1]] = rows
        return padded.view(f"S{4 * self.window}").ravel()

    def search(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length: where windows occur in ``ids``, and which.

        0 in ``ids`` is a word that no item has, or the end of a document.
        The suffix array holds the suffixes that begin with enough known words
        for the shortest window, sorted as far as the longest reaches.
        """
        least = min(self.windows, default=0)
        gaps = np.concatenate([[0], np.cumsum(ids == 0)])
        starts = np.flatnonzero(gaps[least:] == gaps[: len(gaps) - least]) if least and len(ids) >= least else np.zeros(0, int)
        if not len(starts):
            return
        padded = np.concatenate([ids, np.zeros(self.window, ids.dtype)])
        suffixes = self.keys(padded[starts[:, None] + np.arange(self.window)], 0)
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        for size, rows in self.windows.items():
            low = np.searchsorted(suffixes, self.keys(rows, 0), "left")
            high = np.searchsorted(suffixes, self.keys(rows, 2**32 - 1), "right")
            count = high - low
            which = np.repeat(np.arange(len(rows)), count)
            yield size, starts[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)], which

    def longest(self, hits: list[tuple[int, int, int]]) -> list[dict]:
        """The longest passage that a document shares with each item.

        ``hits``: where a window starts in the document, its length, its number.
        """
        runs: dict[tuple[int, int], tuple[int, int]] = {}  # by item and offset: start and end so far
        best: dict[str, tuple[int, int]] = {}
        for start, size, which in sorted(hits):
            for item, at in self.places[size][which]:
                begun, end = runs.get((item, start - at), (start, start))
                begun = begun if start < end else start
                runs[item, start - at] = begun, start + size
                item_id = self.item_ids[item]
                best[item_id] = max(best.get(item_id, (0, 0)), (start + size - begun, -begun))
        return [{"item_id": k, "start": -start, "words": words} for k, (words, start) in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Benchmark]:
    """The items in as many parts as keep each near ``block_bytes``."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = -(-size // block_bytes)
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield Benchmark([(r.item_id, bytes(r.text)) for r in own.where("text is not null").collect()], window)


def shard(texts: pa.Array, benchmark: Benchmark) -> tuple[np.ndarray, dict[int, list[tuple[int, int, int]]]]:
    """Words of each text, and the hits of each text that has any."""
    ids, lengths = [], []
    for text in texts:
        words = words_of(text.as_py())
        ids.append(np.fromiter(map(benchmark.numbers.get, words, repeat(0)), np.uint32, len(words)))
        lengths.append(len(words))
        ids.append(np.zeros(1, np.uint32))
    begins = np.cumsum([0] + [n + 1 for n in lengths])
    hits: dict[int, list[tuple[int, int, int]]] = {}
    for size, starts, which in benchmark.search(np.concatenate(ids)) if ids else ():
        docs = np.searchsorted(begins, starts, "right") - 1
        for doc, start, number in zip(docs.tolist(), (starts - begins[docs]).tolist(), which.tolist(), strict=True):
            hits.setdefault(doc, []).append((start, size, number))
    return np.array(lengths, np.int64), hits


def longest_by_item(matches: list[dict]) -> list[dict]:
    """One match for each item id, also if its rows were in different blocks."""
    best = {m["item_id"]: m for m in sorted(matches, key=lambda m: (m["words"], -m["start"]))}
    return [best[item_id] for item_id in sorted(best)]


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Passages that documents share with benchmark items.

    A passage is a run of ``window`` words or more that a text and an item
    have in common; an item of fewer words counts where it occurs whole, one
    without words never.  Returns for each row of ``docs`` its ``doc_id``,
    ``n_words``, ``spans`` (word ranges inside any passage, merged) and
    ``matches`` (by item: the longest passage, where it starts, its length).
    NULL texts have no words.  Items without an id go by the empty string.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.size(F.array()).cast("bigint").alias("n_words"),
        F.array().cast(SPANS).alias("spans"), F.array().cast(MATCH).alias("matches"),
    )
    blocks = [spark.sparkContext.broadcast(b) for b in benchmark_blocks(benchmark, window, block_bytes)]
    for block in blocks or [spark.sparkContext.broadcast(Benchmark([], window))]:

        def run(batches: Iterator[pa.RecordBatch], block=block, last=block is blocks[-1] if blocks else True) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths, hits = shard(batch["text"], block.value)
                spans, matches = batch["spans"].to_pylist(), batch["matches"].to_pylist()
                for doc, found in hits.items():
                    spans[doc] = merged([(s["start"], s["end"]) for s in spans[doc]] + [(start, start + size) for start, size, _ in found])
                    matches[doc] = longest_by_item(matches[doc] + block.value.longest(found))
                text = pa.nulls(len(batch), pa.binary()) if last else batch["text"]
                columns = [batch["doc_id"], text, pa.array(lengths), pa.array(spans, batch["spans"].type), pa.array(matches, batch["matches"].type)]
                yield pa.record_batch(columns, batch.schema.names)

        rows = rows.mapInArrow(run, rows.schema)
    return rows.drop("text")


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all
    their columns.  Nothing is shuffled."""
    for block in benchmark_blocks(benchmark, window, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[list(shard(batch["text"].cast(pa.binary()), shared.value)[1])] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
