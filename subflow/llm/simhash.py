"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their word shingles
differ in few of them.  All pairs within a few bits are found by walking a
binary trie of the fingerprints against itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.llm.components import connected_components
from subflow.llm.storage import stored

HASH_SEED = 42
# Words whose shingles are hashed and counted at a time, for long texts.
CHUNK = 1 << 16
# Node pairs that a task expands together, and below which product of sizes it
# compares the fingerprints of two nodes directly.
FRONTIER = 1 << 20
DIRECT = 16
# Fingerprints that share a block and fill one task; larger tries are dealt
# out by pairs of their subtrees, up to 2 ** DEEPEST of them.
GROUP_SIZE = 1 << 20
DEEPEST = 12
# Rows of whole tries that a task holds at a time.
TASK_ROWS = 1 << 20


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    Words are runs of non-blank ASCII-lower-cased bytes.  A bit is set when it
    is set in over half of the shingle hashes.  A text with fewer words than a
    shingle counts as one shingle, one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    total = max(len(words) - shingle_words + 1, min(len(words), 1))
    votes = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + shingle_words - 1]
        if total == 1:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text_hash`` and ``fingerprint`` (bigint) of every row; a NULL text counts as empty."""
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.record_batch([batch["id"], batch["text_hash"], pa.array(prints, pa.int64())], ["id", "text_hash", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text_hash bigint, fingerprint bigint")


class TrieJoin:
    """Walks binary tries over sorted numbers and joins those within
    ``max_bits`` bits of each other into sets.

    A trie node is a range of the sorted numbers.  Pairs of nodes go down one
    bit at a time and carry how many bits differ so far; a pair over the limit
    is dropped with everything below it.  A pair whose remaining bits cannot
    exceed the limit is joined without looking further.  ``root`` points from
    each number to the smallest position known to be in its set.
    """

    def __init__(self, values: np.ndarray, max_bits: int):
        self.values, self.max_bits = values, max_bits
        self.root = np.arange(len(values))

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root[i], self.root[j]
            open_ = a != b
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def settled(self, pairs: np.ndarray) -> np.ndarray:
        """Pairs whose fingerprints are all in one set already."""
        changes = np.concatenate([[0], np.cumsum(self.root[1:] != self.root[:-1])])
        a, a_end, b, b_end = pairs[:, :4].T
        return (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (self.root[a] == self.root[b])

    def compare(self, pairs: np.ndarray) -> None:
        """Compare all fingerprints of the two nodes of each (small) pair."""
        a, a_end, b, b_end = pairs[:, :4].T
        width = b_end - b
        count = (a_end - a) * width
        which = np.repeat(np.arange(len(pairs)), count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        i, j = a[which] + at // width[which], b[which] + at % width[which]
        near = np.bitwise_count(self.values[i] ^ self.values[j]) <= self.max_bits
        self.join(i[near], j[near])

    def walk(self, pairs: np.ndarray) -> None:
        """``pairs``: rows of start and end of either node, and differing bits."""
        stack = [(0, pairs)]
        while stack:
            depth, pairs = stack.pop()
            if len(pairs) > FRONTIER:
                stack += [(depth, half) for half in np.array_split(pairs, 2)]
                continue
            pairs = pairs[~self.settled(pairs)] if len(pairs) else pairs
            if not len(pairs):
                continue
            sizes = pairs[:, [1, 3]] - pairs[:, [0, 2]]
            near = pairs[:, 4] + 64 - depth <= self.max_bits
            for a, a_end, b, b_end, _ in pairs[near]:
                members = np.concatenate([np.arange(a, a_end), np.arange(b, b_end)])
                self.join(members, np.full(len(members), a))
            small = ~near & (sizes.prod(axis=1) <= DIRECT)
            self.compare(pairs[small])
            pairs = pairs[~near & ~small]
            if len(pairs):
                stack.append((depth + 1, self.children(pairs, depth)))

    def children(self, pairs: np.ndarray, depth: int) -> np.ndarray:
        ones = np.concatenate([[0], np.cumsum((self.values >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        a, a_end, b, b_end, bits = pairs.T
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        below = [
            np.stack([a, a_mid, b, b_mid, bits], 1),
            np.stack([a_mid, a_end, b_mid, b_end, bits], 1),
            np.stack([a, a_mid, b_mid, b_end, bits + 1], 1),
            np.stack([a_mid, a_end, b, b_mid, bits + 1], 1)[a != b],  # a node with itself: the same as the line before
        ]
        found = np.concatenate(below)
        return found[(found[:, 0] < found[:, 1]) & (found[:, 2] < found[:, 3]) & (found[:, 4] <= self.max_bits)]


def trie_links(trie: np.ndarray, side: np.ndarray, turned: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``max_bits`` bits in each trie.

    ``turned`` is what the trie branches on.  Rows of one trie are all of side
    0 (it is walked against itself) or of sides 1 and 2 (two subtrees, one
    walked against the other).
    """
    order = np.lexsort((turned, side, trie))
    trie, side, turned, prints = trie[order], side[order], turned[order], prints[order]
    starts = np.flatnonzero(np.concatenate([[True], (trie[1:] != trie[:-1]) | (side[1:] != side[:-1])]))
    ends = np.append(starts[1:], len(trie))
    alone = side[starts] == 0
    crossed = np.flatnonzero((side[starts[:-1]] == 1) & (trie[starts[:-1]] == trie[starts[1:]])) if len(starts) > 1 else np.array([], int)
    a = np.concatenate([starts[alone], starts[crossed]])
    a_end = np.concatenate([ends[alone], ends[crossed]])
    b = np.concatenate([starts[alone], starts[crossed + 1]])
    b_end = np.concatenate([ends[alone], ends[crossed + 1]])
    join = TrieJoin(turned, max_bits)
    join.walk(np.stack([a, a_end, b, b_end, np.zeros_like(a)], 1))
    linked = np.flatnonzero(join.root != np.arange(len(turned)))
    return prints[linked], prints[join.root[linked]]


def whole_tries(batches: Iterator[pa.RecordBatch], rows: int = TASK_ROWS) -> Iterator[pa.Table]:
    """Batches in the order of ``trie`` as tables of at least ``rows`` rows, as
    far as there are so many, none with only a part of a trie."""
    held, size, last = [], 0, None
    for batch in filter(len, batches):
        trie = batch["trie"].to_numpy()
        cut = 0
        if size >= rows and trie[-1] != last:
            cut = int(np.searchsorted(trie, trie[-1]))
            yield pa.Table.from_batches([*held, batch[:cut]])
            held, size = [], 0
        held.append(batch[cut:])
        size, last = size + len(batch) - cut, trie[-1]
    if held:
        yield pa.Table.from_batches(held)


def near_links(prints: DataFrame, max_bits: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one distinct bigint ``fingerprint`` a row.  Cut into
    ``max_bits + 1`` blocks, two such fingerprints agree in one block at least,
    so each block gets its own tries: one for each value of the block, with
    the block's bits first.  A trie of over ``group_size`` fingerprints is
    dealt out further, by pairs of subtrees that differ in no more than
    ``max_bits`` bits.  A task returns one link for each fingerprint that has a
    partner, not every pair.
    """
    if not 0 < max_bits < 16:
        raise ValueError("max_bits must be between 1 and 15")
    width = 64 // (max_bits + 1)
    value = F.col("fingerprint")
    turned = [value] + [
        F.shiftleft(value, n * width).bitwiseOR(F.shiftrightunsigned(value, 64 - n * width)) for n in range(1, max_bits + 1)
    ]
    blocks = F.array(*(F.struct(F.lit(n).cast("long").alias("block"), t.alias("turned")) for n, t in enumerate(turned)))
    rows = prints.select("fingerprint", F.explode(blocks).alias("b")).select("fingerprint", "b.*")
    trie = F.shiftleft("block", width).bitwiseOR(F.shiftrightunsigned("turned", 64 - width))
    rows = rows.select("fingerprint", "turned", trie.alias("trie"))
    large = (
        rows.groupBy("trie").count().where(F.col("count") > group_size)
        .select("trie", F.least(F.lit(DEEPEST), F.ceil(F.log2(F.col("count") / group_size))).cast("int").alias("depth"))
    )
    below = F.when(F.col("depth") > 0, F.expr(f"shiftrightunsigned(shiftleft(turned, {width}), 64 - depth)")).otherwise(F.lit(0).cast("long"))
    rows = rows.join(large, "trie", "left").select("fingerprint", "turned", "trie", F.coalesce("depth", F.lit(0)).alias("depth"), below.alias("branch"))
    # The branches of a trie cut at a depth of d bits that lie within max_bits
    # bits of each other; only few tries are large enough to have any.
    other = F.expr(
        f"filter(transform(sequence(0L, shiftleft(1L, depth) - 1), x -> branch ^ x), x -> bit_count(branch ^ x) <= {max_bits})"
    )
    rows = rows.withColumn("other", F.explode(F.when(F.col("depth") == 0, F.array(F.lit(0).cast("long"))).otherwise(other)))
    pair = F.shiftleft(F.shiftleft("trie", DEEPEST).bitwiseOR(F.least("branch", "other")), DEEPEST).bitwiseOR(F.greatest("branch", "other"))
    side = F.when(F.col("branch") == F.col("other"), 0).when(F.col("branch") < F.col("other"), 1).otherwise(2)
    rows = rows.select(pair.alias("trie"), side.cast("byte").alias("side"), "turned", "fingerprint").repartition("trie").sortWithinPartitions("trie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tries in whole_tries(batches):
            trie, side, turned, prints = (column.to_numpy() for column in tries.columns)
            a, b = trie_links(trie, side, turned.view(np.uint64), prints, max_bits)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.mapInArrow(run, "a bigint, b bigint")


def grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and for each distinct one its group's ``root``
    and smallest id."""
    rows = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    distinct = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = distinct.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows, distinct.join(named, "root").select("fingerprint", "root", "component_id")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in few bits.

    Returns one row for each row of ``docs``: its id, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id that chains of
    near duplicates reach.  Texts that are NULL, empty or blank have
    fingerprint 0 and form groups like any other.  A row without an id is
    grouped as well; its NULL never becomes a component id unless its whole
    group lacks ids.  Rows that repeat an id are fingerprinted one by one.
    """
    rows, groups = grouped(docs, shingle_words, max_bits, id_column, text_column)
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row of ``docs``, with all its columns, for each near-duplicate group.

    It is the one with the smallest id; between rows that share it, or that
    have none, a hash of the text decides, and equal rows count once.
    """
    rows, groups = grouped(docs, shingle_words, max_bits, id_column, text_column)
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    rank = F.struct(F.col("id").isNull(), "id", "text_hash", name.alias("name"))
    kept = rows.join(groups, "fingerprint").groupBy("root").agg(F.min(rank).alias("k")).select("k.name", "k.text_hash")
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("name"), F.xxhash64(text).alias("text_hash")
    )
    # Both steps need the rows of a key together, so the texts move once.
    return keyed.join(kept, ["name", "text_hash"], "left_semi").dropDuplicates(["name", "text_hash"]).select("row.*")
