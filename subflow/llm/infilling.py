"""Fill-in-the-middle examples: a model sees what is before and after a gap and
then the text of the gap.

A text is cut in three, a mark is put before each part and the parts change
places inside one buffer: three reversals exchange two neighbouring blocks.
The same exchange undoes it, so the text comes back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


class Marks(NamedTuple):
    """What stands before each part.  The first character of a mark is found in
    none after its start, so text beside a mark never completes another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def checked(self) -> tuple[bytes, bytes, bytes]:
        if not all(self) or len(set(self)) < 3 or any(mark[0] in other[1:] for mark in self for other in self):
            raise ValueError(f"marks that text could complete: {tuple(self)}")
        return tuple(mark.encode() for mark in self)


def unit_places(text: bytes) -> np.ndarray:
    """Where the units of a text start, and its end: a unit is a stretch of
    ASCII letters or any other single character."""
    codes = np.frombuffer(text, np.uint8)
    letter = LETTERS[codes]
    start = (codes & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.append(np.flatnonzero(start), len(text))


def exchange(data: bytearray, start: int, cut: int) -> None:
    """Exchange ``data[start:cut]`` and ``data[cut:]`` in place."""
    for a, b in ((start, cut), (cut, len(data)), (start, len(data))):
        data[a:b] = data[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """``text``, cut at two places, as prefix, suffix, middle (``psm``) or
    suffix, prefix, middle (``spm``)."""
    data = bytearray(text)
    prefix, suffix, middle = marks
    data[second:second] = suffix
    data[first:first] = middle
    data[:0] = prefix
    gap, rest = len(prefix) + first, len(prefix) + len(middle) + second
    exchange(data, *((gap, rest) if form == "psm" else (0, rest)))
    return data


def put_back(output: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text that ``rearrange`` was given."""
    data = bytearray(output)
    if form == "plain":
        return data
    prefix, suffix, middle = marks
    if form == "psm":
        exchange(data, data.index(suffix), data.index(middle))
    else:
        exchange(data, 0, data.index(prefix))
    for mark in (suffix, middle, prefix):
        at = data.index(mark)
        del data[at : at + len(mark)]
    return data


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20, marks: Marks = Marks()) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output`` of every row.

    ``percent`` of the texts are rearranged, of these ``spm_percent`` with the
    suffix first (``form`` is ``spm``, else ``psm``).  The others stay
    ``plain``, as do empty texts and those that contain a mark; their two sizes
    are NULL.  Cuts lie between units, of which a text has ``n``, and may leave
    parts empty.  All choices follow from ``seed`` and ``doc_id``, so a rerun
    repeats them, rows that repeat an id share them, and a missing id counts as
    an empty one.  A NULL text is empty; other columns don't matter.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    stored = marks.checked()

    def example(doc_id: object, text: bytes) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        a, b, chosen, suffix_first = np.frombuffer(digest, ">u4", 4).tolist()
        places = unit_places(text)
        n = len(places) - 1
        if not text or chosen % 100 >= percent or any(mark in text for mark in stored):
            return doc_id, n, "plain", None, None, text
        first, second = sorted((int(places[a % (n + 1)]), int(places[b % (n + 1)])))
        form = "spm" if suffix_first % 100 < spm_percent else "psm"
        sizes = len(text[:first].decode()), len(text[first:second].decode())
        return doc_id, n, form, *sizes, bytes(rearrange(text, first, second, form, stored))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [example(i.as_py(), t.as_py() or b"") for i, t in zip(batch["doc_id"], batch["text"], strict=True)]
            kinds = [batch["doc_id"].type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return out.withColumn("output", F.col("output").cast("string"))


def restore(examples: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """``examples`` with the column ``restored``: the text rebuilt from
    ``output`` and ``form`` alone.  NULL outputs stay NULL."""
    stored = marks.checked()

    def rebuilt(output: bytes | None, form: str) -> bytes | None:
        return None if output is None else bytes(put_back(output, form, stored))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [rebuilt(o.as_py(), f.as_py()) for o, f in zip(batch["output"].cast(pa.binary()), batch["form"], strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "restored"])

    schema = examples.drop("restored").withColumn("restored", F.lit(b"")).schema
    out = examples.drop("restored").mapInArrow(run, schema)
    return out.withColumn("restored", F.col("restored").cast("string"))
