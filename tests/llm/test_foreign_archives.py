"""Web archives written by other programs."""

import base64
import hashlib

import zstandard

from hourglass.llm import warc


def record(digest: str, kind: str = "response", body: bytes = b"<p>made up for the test</p>") -> bytes:
    """One compressed record with a made-up page."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + (body if kind == "response" else b"")
    head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
            f"WARC-Payload-Digest: {digest}\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return zstandard.ZstdCompressor().compress(head.encode() + block + b"\r\n\r\n")


def test_digests_in_other_forms(spark, tmp_path):
    sha1 = hashlib.sha1(b"<p>made up for the test</p>")
    in_base32 = "sha1:" + base64.b32encode(sha1.digest()).decode()
    other = base64.b32encode(hashlib.sha1(b"other").digest()).decode()
    records = [record(in_base32), record(in_base32, "revisit"), record("sha1:" + sha1.hexdigest().upper()), record("sha256:00"),
               record("sha1:" + other), record("sha1:" + "1" * 32)]
    (tmp_path / "pages.warc.zst").write_bytes(b"".join(records))
    found = warc.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [r.payload_digest for r in found] == [sha1.hexdigest()] * 4 + [None] * 2
    assert [r.error is None for r in found] == [True] * 4 + [False] * 2


def test_records_state_their_date(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "text")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "out"), dictionary=b"")
    data = b"".join(f.read_bytes() for f in (tmp_path / "out").glob("part-*"))
    frame = data[data.index(b"\x28\xb5\x2f\xfd"):]
    assert b"\r\nWARC-Date: 20" in zstandard.ZstdDecompressor().decompressobj().decompress(frame)
