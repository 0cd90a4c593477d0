"""Web archives: one WARC record a page, in Zstandard files with a dictionary.

An archive starts with a skippable frame that holds the compression
dictionary; each record behind it is a frame of its own, so a reader can start
at any record.  Other skippable frames carry nothing and are passed over.
Archives of other tools are read as well, with all types of records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.llm.storage import read_binary_files, write_binary_files

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
# An empty skippable frame, which ends each file.
END = "P*M\x18\0\0\0\0"
# Uncompressed bytes of the records in one archive.
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 1 << 16
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 400
SAMPLE_CHARS = 1 << 14
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on the starts of at most ``SAMPLE_PAGES`` pages,
    picked by a hash of their id and url; empty if they are too few to learn
    from.  It changes the size of the archives, never what they hold.

    Only the share of pages that gives about twice the sample is sorted, so
    what reaches the driver does not grow with the number of tasks."""
    start = F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_CHARS).alias("start")
    order = F.xxhash64("page_id", "url")
    reach = min(2**63 - 1, -(2**63) + 2**64 * 2 * SAMPLE_PAGES // max(pages.count(), 1))
    few = pages.where(order <= reach).select(start, order.alias("order"))
    sample = few.orderBy("order", "start").limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.start.encode() for r in sample if r.start]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def header(value: object) -> str:
    """A header value: line ends and other control characters are percent-encoded,
    as urls need anyway, and nothing else is."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: tuple | None, date: str) -> bytes:
    """A response, or a revisit of ``original`` (its page id and url) without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{RECORD_ID}{original[0]}>" if original else None,
        "WARC-Refers-To-Target-URI": original[1] if original else None,
        "WARC-Profile": REVISIT_PROFILE if original else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{k}: {header(v)}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Named fields and block of a record; ValueError if it isn't whole."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not found or not re.fullmatch(r"WARC/1\.[01]", version) or missing:
        raise ValueError(f"not a WARC record: {version!r}, without {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes where its header says {size}")
    return fields, rest[:size]


def read_frames(content: bytes) -> Iterator[bytes]:
    """Each record of an archive, with the dictionary of its leading frame."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        if at + 8 > len(content):
            raise ValueError("a frame is cut short")
        magic, size = struct.unpack_from("<II", content, at)
        if magic in SKIPPABLE_FRAMES:
            if at + 8 + size > len(content):
                raise ValueError("a skippable frame is cut short")
            if at == 0 and magic == DICTIONARY_FRAME:
                stored = content[8 : 8 + size]
                if stored.startswith(zstandard.FRAME_HEADER):
                    stored = zstandard.decompress(stored)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("a record's frame is cut short")
            piece = content[at : at + READ_BYTES]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def page_of(record_id: str | None) -> int | None:
    """The page_id in a record id that ``write_archives`` made."""
    found = re.fullmatch(rf"{re.escape(RECORD_ID)}(-?\d+)", record_id or "")
    return int(found[1]) if found else None


def bare_id(value: str | None) -> str | None:
    return value and value.removeprefix("<").removesuffix(">")


def http_message(fields: dict[str, str], block: bytes) -> tuple[bytes, bytes]:
    """HTTP header and payload of a record; the payload is the whole block
    where there is no such header."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return b"", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head, payload


def http_field(head: bytes, name: bytes) -> bytes | None:
    found = re.search(rb"(?i)\r\n" + name + rb":[ \t]*([^\r\n]*)", head)
    return found and found[1].strip()


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html).

    The payload is ``html`` in UTF-8, empty if NULL.  Of records with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is a response; the others are revisits that refer to it.  Rows
    that repeat that page_id with the same payload are responses too.  Rows
    without a page_id are revisits where an equal payload has one, else
    responses.  ``date`` is the capture time (``YYYY-MM-DDThh:mm:ssZ``).

    Copies meet through a join on the payload's digest with one row for each
    digest that repeats, so a page that a third of all urls return is spread
    over tasks.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = (
        rows.where(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.count("*").alias("n"), F.max("page_id").alias("first"), F.max_by("url", "page_id").alias("first_url"))
        .where("n > 1 and first is not null").drop("n")
    )
    rows = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", "first", "first_url")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = shared.value
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=data, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        frames, size = [lead], 0
        for batch in batches:
            for row in zip(*(batch[name] for name in ("page_id", "url", "payload", "digest", "first", "first_url")), strict=True):
                page_id, url, body, digest, first, first_url = (value.as_py() for value in row)
                original = None if first is None or first == page_id else (first, first_url)
                record = make_record(page_id, url, body, base32(digest), original, date)
                frames.append(writer.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch([pa.array([b"".join(frames)], pa.binary())], ["content"])
                    frames, size = [lead], 0
        if len(frames) > 1:
            yield pa.record_batch([pa.array([b"".join(frames)], pa.binary())], ["content"])

    write_binary_files(rows.mapInArrow(run, "content binary"), path, END)


RECORD_COLUMNS = {
    "record_id": pa.string(), "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
    "payload_digest": pa.string(), "refers_to_id": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
}


def read_record(record: bytes) -> tuple:
    """Values of ``RECORD_COLUMNS`` for a record; ValueError if it is damaged."""
    fields, block = parse_record(record)
    head, payload = http_message(fields, block)
    kind, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    if fields["warc-type"] == "revisit":
        # The payload is in another record; this one may say how large it is.
        stated = http_field(head, b"Content-Length") or b""
        size, digest = int(stated) if stated.isdigit() else None, digest or None
    else:
        made = hashlib.sha1(payload).digest()
        # Tools differ in whether the digest covers a transfer encoding.
        checked = kind.lower() == "sha1" and not http_field(head, b"Transfer-Encoding")
        if checked and digest.upper() not in (base32(made), made.hex().upper()):
            raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
        size, digest = len(payload), base32(made)
    own, other = bare_id(fields["warc-record-id"]), bare_id(fields.get("warc-refers-to"))
    return own, page_of(own), bare_id(fields.get("warc-target-uri")), fields["warc-type"], size, digest, other, page_of(other), payload


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Records of all archives in a folder, whichever tool wrote them.

    Returns ``record_id``, ``url``, ``record_type`` (also ``warcinfo``,
    ``request``, ``metadata`` and so on), ``payload_bytes`` and
    ``payload_digest`` (of the whole payload, for revisits too if they state
    them), ``refers_to_id`` (the record that a revisit refers to) and on request
    ``payload``.  ``page_id`` and ``refers_to`` are the pages of these records
    where ``write_archives`` wrote them, else NULL.  Urls come as they were
    written.  Fails on a record whose headers, length or SHA-1 don't hold.
    """
    names = list(RECORD_COLUMNS)[: None if with_payload else -1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = [read_record(record)[: len(names)] for record in read_frames(content.as_py())]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.record_batch([pa.array(c, RECORD_COLUMNS[n]) for n, c in zip(names, columns, strict=True)], names)

    schema = "record_id string, page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to_id string, refers_to bigint"
    return read_binary_files(spark, path).mapInArrow(run, schema + ", payload binary" * with_payload)
