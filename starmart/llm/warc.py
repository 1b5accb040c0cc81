"""Web archives (WARC 1.1): a writer and a reader that splits compressed files.

Each record is a gzip member of its own.  A reading task gets a byte range,
scans it for gzip's magic bytes, and takes a place for a record only if it
unpacks to a complete WARC header.  From there it reads record after record, and
scans again where none follows; it owns those that start inside its range and
reads the last one to its end.

Of pages with equal payloads one is stored as a response; the others become
"revisit" records, which keep the digest and size but not the payload.  Payloads
are text in UTF-8, in which gzip's magic bytes cannot occur, so no payload can
pass for a record.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import open_folder, shared_folder

log = logging.getLogger(__name__)

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32_000_000
READ_BYTES = 1_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_urn(page_id: int) -> str:
    return f"<{uuid.UUID(int=page_id % (1 << 128)).urn}>"


def page_of(urn: str) -> int:
    number = uuid.UUID(urn.strip("<>")).int
    return number - (1 << 128) if number >> 127 else number


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_urn(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_urn(refers_to)), ("WARC-Profile", PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + pack.flush()


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of equal payloads of at least ``least_bytes``, the smallest page_id, on all others."""
    prints = pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("n")) \
        .where(F.col("n") >= least_bytes)
    firsts = prints.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = prints.select("page_id", "digest").join(firsts.drop("n"), "digest").where("page_id <> refers_to")
    return pages.join(repeats.select("page_id", "refers_to"), "page_id", "left")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page; returns ``name`` and ``bytes`` of each archive.

    ``pages`` has ``page_id`` (no nulls, no value twice), ``url`` and ``html``
    (null: empty payload).  A repeated task writes a new file, and only files of
    tasks that succeeded are listed.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, size = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None and len(batch):
                files, path = open_folder(folder)
                out = files.open_output_stream(f"{path}/{name}", compression=None)  # members are compressed
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                record = make_record(*(v.as_py() for v in row), date)
                out.write(record)
                size += len(record)
        if out is not None:
            out.close()
            yield pa.record_batch({"name": [name], "bytes": [size]})

    made = with_references(rows, least_bytes).select("page_id", "url", "payload", "refers_to").mapInArrow(
        write, "name string, bytes long").collect()  # one row per archive
    return pages.sparkSession.createDataFrame(made, "name string, bytes long")


def _member(data, at: int) -> tuple[bytes, int] | None:
    """The unpacked gzip member that starts at ``at`` and where the next one starts, if it holds a WARC record."""
    unpack, parts, place, checked = zlib.decompressobj(31), [], at, False
    while not unpack.eof:
        block = data.read_at(READ_BYTES, place)
        if not block:
            return None  # the file ends within the member
        place += len(block)
        try:
            parts.append(unpack.decompress(block))
        except zlib.error:
            return None
        if not checked and sum(map(len, parts)) >= 7:
            if not b"".join(parts).startswith(b"WARC/1."):
                return None
            checked = True
    content = b"".join(parts)
    return (content, place - len(unpack.unused_data)) if b"\r\n\r\n" in content and checked else None


def _next_magic(data, at: int, stop: int) -> int:
    """The first place from ``at`` on that holds gzip's magic bytes; ``stop`` if none does before it."""
    while at < stop:
        block = data.read_at(min(READ_BYTES, stop - at) + len(MAGIC) - 1, at)
        if (hit := block.find(MAGIC)) >= 0:
            return at + hit
        if len(block) < len(MAGIC):
            break  # the file ends here
        at += len(block) - len(MAGIC) + 1
    return stop


def records_in_range(data, start: int, stop: int) -> Iterator[bytes]:
    """Unpacked records that start in bytes ``start`` to ``stop`` of an open archive.

    Damaged members and those that hold no WARC record are skipped, with a warning
    unless they come before the range's first record.
    """
    stop = min(stop, data.size())
    at, end = start, None if start else 0  # end: where the next record should start, once that is known
    while at < stop:
        found = _member(data, at)
        if not found:
            at = _next_magic(data, at + 1, stop)
        if end is not None and end < at and (found or at == stop):
            log.warning("no WARC record in bytes %d to %d", end, at)
        if found:
            content, at = found
            end = at
            yield content


def parse_record(content: bytes) -> dict:
    """The fields of a record; payload size and digest are those of the full payload, also for revisits."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.decode().rpartition("Content-Length: ")[2]) if revisit else len(payload)
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload, "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
            "record_type": fields["WARC-Type"], "refers_to": page_of(fields["WARC-Refers-To"]) if revisit else None}


RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the listed archives, read in ranges of ``split_bytes``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                rows, held = [], 0
                for content in records_in_range(files.open_input_file(f"{path}/{name}"), start, start + split_bytes):
                    rows.append(parse_record(content))
                    held += len(content)
                    if held > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    ranges = archives.select("name", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    return ranges.repartition(max(1, ranges.count()), "name", "start").mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    folder = shared_folder(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
