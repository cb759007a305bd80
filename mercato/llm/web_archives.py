"""Legacy ARC archives turned into WARC archives.

An ARC file begins with a version block that names the fields of its record
lines; each record is such a line and as many bytes as the line declares. The
converter reads them by version, and makes up what WARC asks for beyond that:
record ids, ISO timestamps, record types and SHA-1 digests. Of records with
equal payloads only the first keeps it; the others become revisits.

Spark writes and reads the archives, so they may lie in any store it knows and
a failed task leaves nothing behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import SLICE_BYTES, stage

# Fields of a record line when a file names none (version 1).
ARC_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]

# Archives are cut at about this size, uncompressed; one is read in one piece.
ARCHIVE_BYTES = 64_000_000

_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_ARC_SCHEMA = "url string, ip string, captured string, mime string, http_headers binary, payload binary, payload_digest string"


def digest(payload: bytes) -> str:
    """The SHA-1 digest in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP header lines and payload; no headers if the block isn't a response."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, mark, payload = block.partition(b"\r\n\r\n")
    return (head, payload) if mark else (block.rstrip(b"\r\n"), b"")


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record after the version block.

    Fails on a record line without a valid length, or a block cut short.
    """
    fields, at = ARC_FIELDS, 0
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)]
        if not line.strip():  # blank line between records
            at += len(line) + 1
            continue
        values = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc:"):  # its own line always ends with the length
            values = line.decode("utf-8", "replace").rsplit(" ", 1)
        length = int(values[-1]) if values[-1].isdigit() else -1
        block = data[end + 1 : end + 1 + length]
        if end < 0 or length < 0 or len(block) < length:
            raise ValueError(f"not an ARC record at byte {at}: {line[:200]!r}")
        at = end + 1 + length
        if line.startswith(b"filedesc:"):
            named = block.decode("utf-8", "replace").splitlines()[1:2]
            fields = named[0].split() if named else ARC_FIELDS
        else:
            yield dict(zip(fields, values)), block


def _parsed(files: DataFrame, parse, schema: str) -> DataFrame:
    """Records of whole files (content), in batches of about ``SLICE_BYTES``."""
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    types = [{"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[c.split()[-1]] for c in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        make = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_py()
                for row in parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    held.append(row)
                    size += sum(len(x) for x in row if isinstance(x, bytes))
                    if size > SLICE_BYTES:
                        yield make()
                        held, size = [], 0
        if held:
            yield make()

    return files.select("content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder, gzipped or not."""

    def parse(data: bytes) -> Iterator[tuple]:
        for f, block in arc_records(data):
            head, payload = split_http(block)
            yield f.get("URL"), f.get("IP-address"), f.get("Archive-date"), f.get("Content-type"), head, payload, digest(payload)

    return _parsed(spark.read.format("binaryFile").load(path), parse, _ARC_SCHEMA)


def _record(r: dict) -> bytes:
    """One WARC record without its closing blank lines."""
    name = lambda key: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'record:{key}')}>"
    date = (r["captured"] or "").ljust(14, "0")
    revisit = r["refers_to"] is not None
    head, payload = r["http_headers"], r["payload"] or b""
    kind = "revisit" if revisit else "resource" if head is None else "response"
    block = b"" if head is None else head + b"\r\n\r\n"
    block += b"" if revisit else payload
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name(r['key'])}",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        f"WARC-Target-URI: {r['url'] or ''}",
        f"WARC-IP-Address: {r['ip'] or '0.0.0.0'}",
        f"WARC-Payload-Digest: sha1:{r['payload_digest']}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        f"X-Payload-Length: {len(payload)}",
        f"X-Record-Key: {r['key']}",
        *([f"WARC-Refers-To: {name(r['refers_to'])}", f"X-Refers-To-Key: {r['refers_to']}", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        f"Content-Type: {(r['mime'] or 'application/octet-stream') if head is None else 'application/http; msgtype=response'}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def write_warc(records: DataFrame, path: str, smallest: int = 0) -> None:
    """Store records (the columns of ``read_arc`` and a ``key`` of type long)
    as gzipped WARC archives under ``path``, replacing what is there.

    Among records with equal payloads of at least ``smallest`` bytes, the one
    with the smallest key keeps the payload. Records with a null key all keep
    theirs, and so do records that share a key where their payloads differ.
    """
    size = F.octet_length("payload")
    brief = stage(records.select("key", "payload_digest", size.alias("size")), "payload-digests")
    large = brief.where(F.col("key").isNotNull() & (F.col("size") >= smallest))
    firsts = stage(large.groupBy("payload_digest").agg(F.min("key").alias("refers_to")), "first-payloads")
    again = large.join(firsts, "payload_digest").where("key != refers_to").select("key", "payload_digest", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = batch.slice(start, 100).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([_record(r) for r in rows], pa.binary())], ["value"])

    mean = brief.agg(F.avg("size")).first()[0] or 0
    texts = records.join(again, ["key", "payload_digest"], "left").mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    writer = texts.write.mode("overwrite").option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", int(ARCHIVE_BYTES // (mean + 1000)) + 1).text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(named fields, block) of every record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        at = end + 4 + int(fields["Content-Length"])
        yield fields, data[end + 4 : at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC archives that ``write_warc`` stored in a folder."""
    schema = "key long, record_type string, record_id string, captured string, url string, payload_digest string"
    schema += ", payload_bytes long, refers_to long, payload binary"
    number = lambda text: int(text) if text and text != "None" else None

    def parse(data: bytes) -> Iterator[tuple]:
        for f, block in warc_records(data):
            payload = None if f["WARC-Type"] == "revisit" else split_http(block)[1]
            yield (
                number(f.get("X-Record-Key")), f["WARC-Type"], f["WARC-Record-ID"], f["WARC-Date"], f["WARC-Target-URI"],
                f["WARC-Payload-Digest"].removeprefix("sha1:"), number(f.get("X-Payload-Length")), number(f.get("X-Refers-To-Key")), payload,
            )

    return _parsed(spark.read.format("binaryFile").load(path), parse, schema)
