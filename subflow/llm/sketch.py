"""Document fingerprints that estimate how much of one text is in another.

A fingerprint keeps every shingle hash below a fixed share of all hashes, so
its size follows the text and fingerprints of very unequal texts compare well.
Texts of which too little would be left keep their smallest hashes, short ones
all of them, so short texts compare exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SHARE = 1 / 2
# Hashes, of 32 bits, below this are kept, and never fewer than LEAST of them.
LIMIT = int(SHARE * 2**32)
LEAST = 256
HASH_SEED = 7
# Odd multipliers, one for each word of a shingle.
FACTORS = [np.uint64((0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**64 | 1) for i in range(SHINGLE_WORDS)]
ROWS = 2_000
FIRST_PLACE = -(2**63)


def trimmed(hashes: np.ndarray) -> np.ndarray:
    kept = np.unique(hashes[hashes < LIMIT])
    return kept if len(kept) >= LEAST else np.unique(hashes)[:LEAST]


def sketch(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's word shingles that its fingerprint keeps.

    Case of ASCII letters and kind of white space don't count.  A text of fewer
    words than a shingle is one shingle; without words nothing is kept.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(HASH_SEED)), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        mixed += hashes[i : i + len(mixed)] * FACTORS[i]
    mixed ^= mixed >> np.uint64(33)
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    return trimmed((mixed >> np.uint64(32)).astype(np.uint32))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of the shingles of two texts together."""
    return trimmed(np.union1d(a, b))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too.

    Only hashes up to where both fingerprints are complete are compared.
    Nothing is wholly contained in nothing, and not at all in something.
    """
    reach = min(2**32 if len(s) < LEAST else max(LIMIT, int(s[-1]) + 1) for s in (a, b))
    a, b = a[a < reach], b[b < reach]
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else float(not len(b))


def as_text(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits for each hash, in ascending order."""
    return hashes.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array([as_text(sketch(t.as_py())) for t in batch["text"]], pa.string())], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Bring every document together with the one that follows it by ``doc_id``.

    Documents are dealt into ranges of ``doc_id``, and the first document of
    each range goes to the end of the range before as well (of the first range:
    to the end of the last).  There are as many ranges as the session has
    shuffle partitions.  Only their starts, one id for each, pass through the
    driver.  Texts travel compressed.  Rows have
    ``part``, ``guest`` (is from the next range), ``place``, ``doc_id`` and
    ``body`` and are sorted in this order inside a partition.
    """
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_PLACE)).alias("place")
    wanted = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.select(place).repartitionByRange(wanted, "place").groupBy(F.spark_partition_id()).agg(F.min("place").alias("start"))
    starts = np.array(sorted(r.start for r in ranges.collect()), np.int64)
    parts = max(len(starts), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            places = batch["place"].to_numpy()
            part = np.searchsorted(starts, places, "right") - 1
            body = pa.array([packer.compress(text.as_py() or b"") for text in batch["text"]], pa.binary())
            own = pa.record_batch([pa.array(part, pa.int32()), pa.array(np.zeros(len(part), bool)), batch["place"], batch["doc_id"], body], names)
            yield own
            first = np.flatnonzero(starts[part] == places)
            if len(first):
                guests = own.take(pa.array(first))
                before = (part[first] - 1) % parts
                yield pa.record_batch([pa.array(before, pa.int32()), pa.array(np.ones(len(first), bool)), *guests.columns[2:]], names)

    names = ["part", "guest", "place", "doc_id", "body"]
    rows = docs.select(place, F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    dealt = rows.mapInArrow(deal, "part int, guest boolean, place bigint, doc_id bigint, body binary")
    return dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "guest", "place", "body")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it and their likeness.

    In the edited version the last quarter of the characters gives way to as
    many from the start of the next document by ``doc_id`` (after the last: the
    first), or to all if it has fewer.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and in
    ``near_edited`` and ``near_next`` the share of the document that the edited
    version and the next document contain.  NULL texts are empty; documents
    without an id come before all others; those that share one follow each
    other in a fixed order.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(doc_id: int | None, text: str, own: np.ndarray, after: str, its: np.ndarray) -> tuple:
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        new = sketch(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, as_text(own), as_text(new), containment(own, new), containment(own, its)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, last, out = zstandard.ZstdDecompressor(), None, []
        for batch in batches:
            for guest, doc_id, body in zip(batch["guest"].to_pylist(), batch["doc_id"], batch["body"], strict=True):
                if guest and not last:  # the next range starts with several documents of one id
                    continue
                text = reader.decompress(body.as_py()).decode()
                own = sketch(text)
                if last:
                    out.append(compared(*last, text, own))
                last = None if guest else (doc_id.as_py(), text, own)
                if len(out) >= ROWS:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in out])
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in out])

    return with_next(docs).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
