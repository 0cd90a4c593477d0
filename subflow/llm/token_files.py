"""Token-id files: tokenized documents as patched frame-of-reference blocks.

A file holds consecutive documents and starts with a header::

    magic       8 bytes   b"PFORIDS1"
    partition   uint32    files sort by partition, then by number
    number      uint32
    documents   uint64
    ids         uint64

then for each document its id (int64), whether it has one (uint8) and its
number of token ids (uint64), then for each block of 256 ids the offset of its
first byte behind these tables (uint64), then the blocks.  All numbers are
little-endian.  A block is::

    minimum     uint32    subtracted from every id of the block
    width       uint8     bits of each packed difference
    exceptions  uint8     how many differences need more bits
    packed      256 differences of that width, lowest bit first
    positions   uint8     of each exception in the block
    values      uint32    its whole difference

The last block is filled up with its minimum.  A reader finds any id by
position: the block start gives its place, the width the rest.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subflow.llm.storage import read_binary_files, stored, write_binary_files

MAGIC = b"PFORIDS1"
HEADER = struct.Struct("<8sIIQQ")
BLOCK = 256
# Share of a block's differences that fit the packed width.
PERCENTILE = 0.98
# Ids gathered before a file is written.
FILE_IDS = 1 << 22
# Blocks packed or unpacked at a time; their bits take 8 KB a block meanwhile.
PART_BLOCKS = 512
# Words whose token ids a task remembers.
KNOWN_WORDS = 500_000
# Bytes of text that are split into words at a time.
PART_BYTES = 4 << 20
# The letters that byte-level vocabularies write for the bytes 0 to 255: the
# printable Latin-1 characters for themselves, letters from 256 up for others.
PLAIN_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CODES = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - PLAIN_BYTES))}
BYTE_LETTERS = "".join(chr(BYTE_CODES.get(b, b)) for b in range(256))
PROBES = ("strengthening", "übergrößen", "наука", "中文字")


class Words(dict):
    """Token ids of words, as little-endian uint32 bytes.

    The first words seen, among them the frequent ones, are remembered; when
    the table is full, others are encoded each time.  Forms with capitals or
    with punctuation behind them come from the plain word and take no room.
    ``by_word`` tells whether the tokenizer splits at blanks and at punctuation
    and ignores case, so that texts can be encoded word by word.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        parts = ("to", "be", ",", "or", "not", ".", "über")
        self.by_word = (
            self.ids("To be,\n or  Not. ÜBER") == b"".join(map(self.ids, parts)) and not self.ids(" \n ")
            and all(self.ids("to" + mark) == self.ids("to") + self.ids(mark) for mark in punctuation)
        )
        self.byte_level = all(self.ids(word) == self.model_ids(word) for word in PROBES)

    def ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def model_ids(self, word: str) -> bytes:
        """Ids of lower-case letters, straight from a byte-level vocabulary."""
        letters = codecs.charmap_decode(word.encode(), "strict", BYTE_LETTERS)[0]
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters)])

    def __missing__(self, word: str) -> bytes:
        plain, lower = word.rstrip(punctuation), word.lower()
        # Normalized or lower-case letters can end in a combining mark, which joins what follows.
        if plain != word and unicodedata.normalize("NFC", plain).lower().isalpha():
            return self[plain] + self[word[len(plain) :]]
        letters = word.isalpha() and lower.isalpha() and unicodedata.is_normalized("NFC", word)
        if letters and lower != word:
            # Letter by letter, since a tokenizer knows no final sigma.
            return self["".join(map(str.lower, word))]
        ids = self.model_ids(word) if letters and self.byte_level else self.ids(word)
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """The same ids as the tokenizer gives for each whole text.

        Each different word of the texts is looked up once.
        """
        if not self.by_word:
            return [self.ids(text) for text in texts.to_pylist()]
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        known = pa.array(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        found = known.take(words.indices)
        _, starts, ids = found.buffers()
        ends = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()].tolist()
        return [ids[a:b].to_pybytes() for a, b in itertools.pairwise(ends)]

    def encode(self, text: str) -> bytes:
        return self.encode_texts(pa.array([text]))[0]


def in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``PART_BYTES`` together, or a longer one."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // PART_BYTES, prepend=-1)).tolist()
    for a, b in itertools.pairwise([*starts, len(texts)]):
        yield texts[a:b]


@functools.lru_cache(maxsize=1)
def word_table(tokenizer: str) -> Words:
    return Words(tokenizer)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width``-bit numbers, one row of bytes a block."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(len(values), BLOCK, 4), axis=2, bitorder="little")
    return np.packbits(bits[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def unpack(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed), BLOCK, 32), np.uint8)
    bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), BLOCK, width)
    return np.packbits(bits, axis=2, bitorder="little").view("<u4").reshape(len(packed), BLOCK)


def encode_part(ids: np.ndarray) -> list[bytes]:
    """The blocks of a part of a file's ids."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge" if len(ids) else "constant").reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    rest = blocks - low[:, None]
    at = min(BLOCK - 1, int(PERCENTILE * BLOCK))
    widths = np.frexp(np.partition(rest, at, axis=1)[:, at].astype(float))[1] if len(rest) else np.zeros(0, int)
    out: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        for row, body in zip(rows, pack(rest[rows], width), strict=True):
            over = np.flatnonzero(rest[row] >> np.uint32(width)) if width < 32 else np.zeros(0, int)
            out[row] = b"".join((
                struct.pack("<IBB", low[row], width, len(over)), body.tobytes(),
                over.astype(np.uint8).tobytes(), rest[row][over].astype("<u4").tobytes(),
            ))
    return out


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Start of each block, and the blocks one after the other."""
    size = PART_BLOCKS * BLOCK
    out = [block for at in range(0, len(ids), size) for block in encode_part(ids[at : at + size])]
    return np.cumsum([0] + [len(b) for b in out])[:-1], b"".join(out)


def decode_part(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks at ``starts``, one row each."""
    raw = np.frombuffer(data, np.uint8)
    low = raw[starts[:, None] + np.arange(4)].copy().view("<u4").ravel()
    widths, counts = raw[starts + 4], raw[starts + 5]
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        size = BLOCK * int(width) // 8
        out[rows] = unpack(raw[starts[rows, None] + 6 + np.arange(size)], int(width))
    for row in np.flatnonzero(counts):
        at = starts[row] + 6 + BLOCK * int(widths[row]) // 8
        values = at + int(counts[row])
        out[row, raw[at:values]] = np.frombuffer(data, "<u4", int(counts[row]), values)
    return out + low[:, None]


def decode_blocks(data: bytes, starts: np.ndarray, total: int) -> np.ndarray:
    starts, out = starts.astype(np.int64), np.zeros((len(starts), BLOCK), np.uint32)
    for at in range(0, len(starts), PART_BLOCKS):
        out[at : at + PART_BLOCKS] = decode_part(data, starts[at : at + PART_BLOCKS])
    return out.ravel()[:total]


def encode_file(partition: int, number: int, doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """``texts``: the token ids of each document as uint32 bytes."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    starts, blocks = encode_blocks(ids)
    return b"".join((
        HEADER.pack(MAGIC, partition, number, len(doc_ids), len(ids)),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
        np.array([i is not None for i in doc_ids], np.uint8).tobytes(),
        np.array([len(t) // 4 for t in texts], "<u8").tobytes(),
        starts.astype("<u8").tobytes(), blocks,
    ))


def decode_file(content: bytes) -> tuple[int, int, list[int | None], np.ndarray, np.ndarray]:
    """Partition, number, document ids, ids per document, all token ids."""
    magic, partition, number, docs, total = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    at = HEADER.size
    doc_ids = np.frombuffer(content, "<i8", docs, at).tolist()
    known = np.frombuffer(content, np.uint8, docs, at + 8 * docs)
    lengths = np.frombuffer(content, "<u8", docs, at + 9 * docs).astype(np.int64)
    at += 17 * docs
    blocks = -(-total // BLOCK)
    starts = np.frombuffer(content, "<u8", blocks, at)
    ids = decode_blocks(content[at + 8 * blocks :], starts, total)
    return partition, number, [i if k else None for i, k in zip(doc_ids, known, strict=True)], lengths, ids


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text with a tokenizer and write the ids in order of ``doc_id``.

    Each document ends with ``end_id``; a NULL text is empty.  Documents
    without an id come first; those that share one are ordered by text.  The
    order comes from a range partitioning, so no task sees more than its own
    range, and a task writes its documents in files of about ``FILE_IDS`` ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, partition, number = word_table(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            encoded = itertools.chain.from_iterable(map(words.encode_texts, in_parts(batch["text"].fill_null(""))))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= FILE_IDS:
                    yield pa.record_batch([pa.array([encode_file(partition, number, doc_ids, texts)])], ["content"])
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield pa.record_batch([pa.array([encode_file(partition, number, doc_ids, texts)])], ["content"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_binary_files(ranged.mapInArrow(run, "content binary"), path, "\n")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a folder of token-id files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (checksum of the ids as little-endian uint32), and on
    request the ids themselves as ``ids``.
    """
    schema = "partition bigint, number bigint, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                partition, number, doc_ids, lengths, ids = decode_file(content.as_py())
                ends = np.cumsum(lengths)
                offsets = ends - lengths
                sums = [zlib.crc32(ids[a:b].astype("<u4", copy=False)) for a, b in zip(offsets, ends, strict=True)]
                columns = {
                    "partition": np.full(len(ends), partition), "number": np.full(len(ends), number),
                    "doc_id": pa.array(doc_ids, pa.int64()), "offset": offsets, "n_tokens": lengths, "ids_crc32": np.array(sums, np.int64),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(np.append(offsets, ends[-1:]).astype(np.int32), ids.astype(np.int64))
                yield pa.RecordBatch.from_pydict(columns)

    rows = stored(read_binary_files(spark, path).mapInArrow(run, schema + ", ids array<bigint>" * with_ids), "token-documents")
    # One row for each file, so this window over all of them stays small.
    files = rows.groupBy("partition", "number").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("partition", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(files, ["partition", "number"]).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
