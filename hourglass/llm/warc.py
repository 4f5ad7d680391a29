"""Zstandard web archives, written and read record by record.

An archive begins with a skippable frame that holds a compression dictionary;
then each record is one frame of its own, so a reader can seek to any of them
and a damaged record costs no other.

Archives are written through Spark's text writer, which reaches any storage
Spark can and commits whole tasks only.  Its line separator is an empty
skippable frame, made of ASCII characters, which every reader passes over.
Payloads seen more than once are stored once; the others refer to it.
"""

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
FRAME_MAGIC = 0xFD2FB528
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("archive string, offset long, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary, error string")


def with_originals(pages: DataFrame, id_column: str = "page_id", text_column: str = "html",
                   least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 of the UTF-8 payload) and ``original``.

    ``original`` is the greatest id whose payload equals the row's, or null for
    that row itself and for payloads under ``least_bytes``.
    """
    payload = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    pages = pages.withColumns({"digest": F.sha1(payload), "__bytes": F.octet_length(payload)})
    repeated = (pages.where(F.col("__bytes") >= least_bytes).groupBy("digest")
                     .agg(F.max(id_column).alias("__last"), F.count("*").alias("__copies")).where("__copies > 1"))
    original = F.when((F.col("__bytes") >= least_bytes) & (F.col("__last") != F.col(id_column)), F.col("__last"))
    return pages.join(repeated, "digest", "left").withColumn("original", original).drop("__last", "__copies", "__bytes")


def train_dictionary(pages: DataFrame, text_column: str = "html", samples: int = 200, size: int = 32 << 10) -> bytes:
    """A compression dictionary from at most ``samples`` texts of up to 64 KiB; empty if they are too few."""
    rows = pages.where(F.col(text_column).isNotNull()).select(F.substring(text_column, 1, 1 << 16).alias("t")).limit(samples).collect()
    try:
        return zstandard.train_dictionary(size, [r.t.encode() for r in rows if r.t]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(date: str, page_id, uri, digest, original, payload: bytes) -> bytes:
    """One archive record; a page with an original keeps its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if uri is not None:
        fields.append(("WARC-Target-URI", " ".join(uri.split())))
    if original is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{original}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", uri_column: str = "url",
                   text_column: str = "html", dictionary: bytes | None = None, date: dt.datetime | None = None) -> None:
    """Write one record per page into archives under ``path``, one per partition.

    A null payload is empty and a null address is left out.  All records carry
    one ``date``, by default the present time.  ``path`` must not exist yet.  Readers load whole archives, so partitions should hold no more
    than a few hundred megabytes.
    """
    trained = train_dictionary(pages, text_column) if dictionary is None else dictionary
    written = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_originals(pages, id_column, text_column).select(
        F.col(id_column).cast("string").alias("id"), F.col(uri_column).alias("uri"), "digest",
        F.col("original").cast("string").alias("original"), F.encode(F.coalesce(text_column, F.lit("")), "UTF-8").alias("payload"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(trained) if trained else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        yield pa.RecordBatch.from_arrays([pa.array([struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained])], ["frame"])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256).to_pydict()
                frames = [compressor.compress(_record(written, *row)) for row in zip(*part.values())]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    (rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
         .write.option("lineSep", SEPARATOR).text(path))


def _frames(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, magic number and content (skippable frames only) of every frame.

    After bytes that begin no frame, the search goes on at the next frame.
    """
    at, size = 0, len(data)
    while at + 8 <= size:
        magic, length = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == SKIPPABLE_MAGIC:
            yield at, magic, bytes(data[at + 8:at + 8 + length])
            at += 8 + length
        elif magic == FRAME_MAGIC:
            end = _frame_end(data, at)
            yield at, magic, bytes(data[at:end])
            at = end
        else:
            yield at, 0, b""
            found = bytes(data[at + 1:]).find(struct.pack("<I", FRAME_MAGIC))
            at = at + 1 + found if found >= 0 else size


def _frame_end(data: memoryview, at: int) -> int:
    """Where the compressed frame ends, from its header and block sizes."""
    try:
        header = zstandard.frame_header_size(data[at:at + 18])
        checksum = zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
    except zstandard.ZstdError:
        return len(data)
    at += header
    while at + 3 <= len(data):
        block = int.from_bytes(data[at:at + 3], "little")
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        if block & 1:
            break
    return min(at + 4 * checksum, len(data))


def _sha1(field: str) -> str | None:
    """A digest field's SHA-1 in hexadecimal, which archives write so or in base32; null for other algorithms."""
    algorithm, _, value = field.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _parse(record: bytes) -> dict:
    """The fields of a record, checked against its stated lengths and digest."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not blank or not version.startswith("WARC/"):
        raise ValueError("no record header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("record length differs from its header")
    inner, _, payload = rest[:-4].partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", rest[:-4])
    sizes = [line.partition(b":")[2].strip() for line in inner.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    size, kind = int(sizes[0]) if sizes and sizes[0].isdigit() else len(payload), fields.get("warc-type")
    digest = _sha1(fields.get("warc-payload-digest", ""))
    if kind != "revisit":
        if len(payload) != size:
            raise ValueError("payload length differs from its header")
        actual = hashlib.sha1(payload).hexdigest()
        if digest not in (None, actual):
            raise ValueError("payload digest differs from its header")
        digest = actual
    return {"record_id": fields.get("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": None if kind == "revisit" else payload, "error": None}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``; see ``RECORD_SCHEMA``.

    Digests come out as hexadecimal SHA-1.  A record that cannot be decoded or whose
    header, lengths or digest do not fit has ``error`` set and no fields; the
    records after it are still read.
    """
    names = [field.strip().split()[0] for field in RECORD_SCHEMA.split(",")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    types = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in RECORD_SCHEMA.split(",")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, held, reader = [], 0, zstandard.ZstdDecompressor()
                for offset, magic, frame in _frames(memoryview(content.as_buffer())):
                    if magic == DICTIONARY_MAGIC and offset == 0 and frame:
                        if frame[:4] == struct.pack("<I", FRAME_MAGIC):
                            frame = zstandard.ZstdDecompressor().decompressobj().decompress(frame)
                        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(frame))
                    if magic & 0xFFFFFFF0 == SKIPPABLE_MAGIC:
                        continue
                    try:
                        if not magic:
                            raise ValueError("bytes outside frames")
                        row = _parse(reader.decompressobj().decompress(frame))
                    except (zstandard.ZstdError, ValueError) as error:
                        row = {"error": str(error)}
                    rows.append({"archive": archive, "offset": offset} | row)
                    held += len(row.get("payload") or b"")
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD_SCHEMA).select(*names))
