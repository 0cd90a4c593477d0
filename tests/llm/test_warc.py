"""Web archives: exact round trips and rejected damage."""

import base64
import hashlib

import pytest
import zstandard

from subflow.llm import warc

DATE = "2025-01-01T00:00:00Z"
# Made-up pages: copies, NULLs, an empty payload, odd urls, and enough text to train a dictionary.
PAGES = [(i, f"http://site/{i}", f"<html><p>page {i} {'word ' * (i % 7)}</p></html>" * 5) for i in range(60)]
PAGES += [(100, "u", "copy"), (300, "v\r\nWARC-Type: fake", "copy"), (200, None, "copy"), (None, "w", "copy")]
PAGES += [(400, "%41é\x00", None), (403, "http://x/a%20b", "z"), (401, "x", ""), (402, "y", "é" * 70_000)]


def expected(pages):
    out = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        first = max((p for p, _, h in pages if p is not None and (h or "") == (html or "")), default=None)
        revisit = first is not None and first != page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        url = url and "".join(f"%{ord(c):02X}" if c < " " else c for c in url)
        out.append((page_id, url, "revisit" if revisit else "response", len(payload), digest, first if revisit else None, b"" if revisit else payload))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [1, 2_000, 1 << 25])
def test_round_trip(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", size)
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "w"), DATE)
    records = warc.read_archives(spark, str(tmp_path / "w"), True).drop("record_id", "refers_to_id").collect()
    found = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in records]
    assert sorted(found, key=str) == expected(PAGES)


def test_small_payloads_stay_responses_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), DATE, least_bytes=5)
    assert warc.read_archives(spark, str(tmp_path / "a")).where("record_type = 'revisit'").count() == 0
    warc.write_archives(pages.limit(0), str(tmp_path / "b"), DATE)
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_dictionary_frame_may_be_compressed_and_damage_is_found():
    samples = [f"record {i} of the test with common text {i * i}".encode() * 3 for i in range(500)]
    dictionary = zstandard.train_dictionary(2000, samples)
    record = warc.make_record(1, "u", b"body", warc.base32(hashlib.sha1(b"body").digest()), None, DATE)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(record)
    for stored in (dictionary.as_bytes(), zstandard.compress(dictionary.as_bytes())):
        lead = warc.DICTIONARY_FRAME.to_bytes(4, "little") + len(stored).to_bytes(4, "little") + stored
        assert list(warc.read_frames(lead + frame + warc.END.encode() + frame)) == [record] * 2
        with pytest.raises(ValueError):
            list(warc.read_frames(lead + frame[:-9]))
    assert warc.parse_record(record)[0]["warc-type"] == "response"
    for broken in (record[:-1], record.replace(b"WARC/1.1", b"HTTP/1.1"), record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            warc.parse_record(broken)


def made_record(fields: list[str], block: bytes) -> bytes:
    return "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    page, other = "urn:uuid:0b2f6e1c-0000-4000-8000-000000000001", "urn:uuid:0b2f6e1c-0000-4000-8000-000000000002"
    sha1 = hashlib.sha1(b"hello").hexdigest()
    when = "WARC-Date: 2024-05-01T00:00:00Z"
    http = ["Content-Type: application/http; msgtype=response", "WARC-Target-URI: http://x/a%20b"]
    records = [
        made_record(["WARC-Type: warcinfo", f"WARC-Record-ID: <{other}>", when, "Content-Type: application/warc-fields"], b"software: made up\r\n"),
        made_record(["WARC-Type: response", f"WARC-Record-ID: <{page}>", when, f"WARC-Payload-Digest: sha1:{sha1}", *http], b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\nhello"),
        made_record(["WARC-Type: revisit", f"WARC-Record-ID: <{other}>", when, f"WARC-Refers-To: <{page}>", *http], b"HTTP/1.1 200 OK\r\n\r\n"),
        made_record(["WARC-Type: resource", f"WARC-Record-ID: <{page}>", when, "WARC-Payload-Digest: sha256:00", "WARC-Target-URI: <dns:x>"], b"a\r\n\r\nb"),
    ]
    (tmp_path / "made.warc.zst").write_bytes(b"".join(map(zstandard.compress, records)))
    found = [(r.record_id, r.page_id, r.url, r.record_type, r.payload_bytes, r.refers_to_id, r.refers_to, bytes(r.payload))
             for r in warc.read_archives(spark, str(tmp_path), True).collect()]
    assert found == [
        (other, None, None, "warcinfo", 19, None, None, b"software: made up\r\n"),
        (page, None, "http://x/a%20b", "response", 5, None, None, b"hello"),
        (other, None, "http://x/a%20b", "revisit", None, page, None, b""),
        (page, None, "dns:x", "resource", 6, None, None, b"a\r\n\r\nb"),
    ]
    damaged = records[1].replace(b"hello", b"hallo")
    with pytest.raises(ValueError):
        warc.read_record(damaged)
    # What a digest covers is unclear for encoded transfers.
    chunked = made_record(["WARC-Type: response", f"WARC-Record-ID: <{page}>", when, f"WARC-Payload-Digest: sha1:{sha1}", *http],
                          b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n0\r\n\r\n")
    assert warc.read_record(chunked)[4] == 15
