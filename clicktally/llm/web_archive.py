"""Legacy ARC web archives converted to WARC, and WARC archives read back.

An ARC file begins with a ``filedesc://`` record that names its version.
Every further record is one header line, which ends in the declared length
of its content, and the content:

- version 1: URL, IP address, date, content type, length
- version 2: URL, IP address, date, content type, status, checksum,
  location, offset, file name, length

The WARC records get equivalent identifiers, times, types and digests.  Of
captures with equal payloads the first is a ``response`` and the others are
``revisit`` records, which refer to it and repeat only their HTTP header.

Defined cases: a line that is no header is skipped; a record that is cut
short keeps what is there and is marked ``WARC-Truncated``; content without
an HTTP header is a ``resource``; an empty payload is a payload like others.
Of a capture's date the digits that are there count, and without a year the
date of its archive.  A WARC record of unknown length ends before the next one.
Damaged parts of a compressed file are passed over.

Archives may be compressed by gzip, whole or record by record.  A file is read
whole by one task, so files should stay well below an executor's memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.sizes import small_side
from clicktally.workspace import shared_dir

HEADER_FIELDS = {1: 5, 2: 10}
BATCH_BYTES = 8 << 20
GZIP = b"\x1f\x8b\x08"
GZIP_STEP = 64 << 10
RECORDS_PER_FILE = 2_000
CAPTURE = "record_id string, uri string, ip string, date string, mime string, http binary, payload binary, payload_bytes long, payload_digest string, truncated boolean"
RECORD = "record_id string, type string, uri string, date string, refers_to string, http binary, payload binary, payload_bytes long, payload_digest string"
#: Field of revisit records with the size of the payload that they leave out.
FULL_LENGTH = "WARC-Full-Payload-Length"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, the form of WARC payload digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def unpacked(data: bytes) -> bytes:
    """The content of a file that may be compressed; of one cut short or damaged, what is there."""
    if not data.startswith(GZIP):
        return data
    view, at, parts = memoryview(data), 0, []
    while (at := data.find(GZIP, at)) >= 0:
        member, end = zlib.decompressobj(16 + zlib.MAX_WBITS), at
        try:
            while not member.eof and end < len(data):
                parts.append(member.decompress(view[end : end + GZIP_STEP]))
                end = min(end + GZIP_STEP, len(data))
            at = end - len(member.unused_data)
        except zlib.error:
            at += 1
    return b"".join(parts)


def warc_date(digits: bytes, archive: bytes) -> str:
    """The time that an ARC date of up to 14 digits states, or that of its archive."""
    known = next((d for d in (re.match(rb"(\d\d)*", text)[0][:14] for text in (digits, archive)) if len(d) >= 4), b"1970")
    date = (known + b"00000101000000"[len(known) :]).decode()
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its empty line, and the payload after it."""
    end = content.find(b"\r\n\r\n") if content.startswith(b"HTTP/") else -4
    return content[: end + 4], content[end + 4 :]


def arc_captures(data: bytes, name: str) -> Iterator[dict]:
    """The captures of one ARC file, in order."""
    at, fields, made = 0, HEADER_FIELDS[1], b""
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].rstrip(b"\r")
        start, at = at, (end + 1 if end >= 0 else len(data))
        if line.startswith(b"filedesc://"):
            version, size = data[at : at + 1], line.rpartition(b" ")[2]
            fields = HEADER_FIELDS.get(int(version), fields) if version.isdigit() else fields
            made = b"".join(line.split(b" ")[2:3])
            at += int(size) if size.isdigit() else 0  # else its lines are skipped one by one
            continue
        head = line.rsplit(b" ", fields - 1)
        if len(head) < fields or not head[-1].isdigit() or not (head[2].isdigit() or re.match(rb"[A-Za-z][A-Za-z0-9+.-]*:", head[0])):
            continue
        size = int(head[-1])
        http, payload = split_http(data[at : at + size])
        uri, ip, date, mime = (h.decode("utf-8", "replace") for h in head[:4])
        identity = hashlib.sha256(f"{name} {start} {uri} {date}".encode()).hexdigest()
        yield {
            "record_id": f"urn:uuid:{identity[:8]}-{identity[8:12]}-4{identity[13:16]}-8{identity[17:20]}-{identity[20:32]}",
            "uri": uri,
            "ip": ip,
            "date": warc_date(head[2], made),
            "mime": mime,
            "http": http,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "truncated": at + size > len(data),
        }
        at += size


def warc_records(data: bytes, name: str) -> Iterator[dict]:
    """The records of one WARC file, in order; ``payload`` is null for revisits, and so is its size where nothing states it."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = head.get("content-length", "")
        if re.fullmatch("[0-9]+", length):
            size = int(length)
        else:
            size = (data.find(b"\r\n\r\nWARC/", end + 4) % (len(data) + 1)) - end - 4  # -1, not found, is the end of the file
        http, payload = split_http(data[end + 4 : end + 4 + size])
        at = end + 4 + size
        revisit = head.get("warc-type") == "revisit"
        full = re.fullmatch("[0-9]+", head.get(FULL_LENGTH.lower(), "")) or re.search(rb"(?i)(?<=\r\ncontent-length:) *\d+", http)
        yield {
            "record_id": head.get("warc-record-id", "").strip("<>"),
            "type": head.get("warc-type"),
            "uri": head.get("warc-target-uri"),
            "date": head.get("warc-date"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "http": http,
            "payload": None if revisit else payload,
            "payload_bytes": (int(full[0]) if full else None) if revisit else len(payload),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
        }


def _read(spark: SparkSession, path: str, parse: Callable[[bytes, str], Iterator[dict]], schema: str, payloads: bool) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in parse(unpacked(content.as_py()), name.as_py()):
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    size += len(row["payload"] or b"") + 1000
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The captures of all ARC files under ``path``; without ``payloads``, that column is null."""
    return _read(spark, path, arc_captures, CAPTURE, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files under ``path``; digests are computed from what was read."""
    return _read(spark, path, warc_records, RECORD, payloads)


def revisits(captures: DataFrame, first_by: Column) -> DataFrame:
    """record_id, and id, uri and date of the first capture with the same payload, for all but the first."""
    shared_dir(captures.sparkSession)
    thin = captures.select("payload_digest", F.struct(first_by.alias("first_by"), "record_id", "uri", "date").alias("capture")).checkpoint()
    firsts = thin.groupBy("payload_digest").agg(F.min("capture").alias("first"), F.count("*").alias("n")).where("n > 1")
    return thin.join(firsts, "payload_digest").where("capture.record_id <> first.record_id").select("capture.record_id", "first").checkpoint()


def convert(spark: SparkSession, arc_path: str, warc_path: str, first_by: Column | None = None) -> None:
    """Write the WARC equivalent of all ARC files under ``arc_path`` to the new folder ``warc_path``.

    ``first_by`` orders the captures of one payload; by default the earliest comes first.
    """
    known = revisits(read_arc(spark, arc_path, payloads=False), F.col("date") if first_by is None else first_by)
    captures = read_arc(spark, arc_path).join(small_side(known, row_bytes=400), "record_id", "left")
    again, http = F.col("first").isNotNull(), F.octet_length("http") > 0
    kind = F.when(again, "revisit").when(http, "response").otherwise("resource")
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    quoted = lambda value: F.concat(F.lit("<"), value, F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", quoted(F.col("record_id"))),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-Date", F.col("date")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified\r\n")).otherwise(""),
        F.when(
            again,
            F.concat(
                F.lit(f"WARC-Profile: {PROFILE}\r\n"),
                line(FULL_LENGTH, F.col("payload_bytes").cast("string")),
                line("WARC-Refers-To", quoted(F.col("first.record_id"))),
                line("WARC-Refers-To-Target-URI", F.col("first.uri")),
                line("WARC-Refers-To-Date", F.col("first.date")),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(head.cast("binary"), block).cast("string")
    writer = captures.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(warc_path, compression="gzip", lineSep="\r\n\r\n")
