"""Conversion of legacy ARC archives to WARC, and reading of both.

An ARC file starts with a version block that names the fields of its record
lines.  Records are cut by the length each line declares, never by searching
for the next one.  The converter gives each record what ARC lacks: a stable
identifier, an ISO timestamp, a record type and digests.  Records with a
payload that an earlier one already has become revisits.

Archives are written by Spark's text writer: a record is one row, and the
blank lines that end a WARC record are its line separator.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.llm.text import prepare_workers
from skyroutes.session import materialize

#: Equal payloads shorter than this stay responses of their own.
MIN_REVISIT_BYTES = 100
#: Fields of a record line, if the version block names none.
FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
_BATCH_BYTES = 8 << 20
_ARC = "archive string, skipped_bytes long, record_id string, url string, ip string, date string, content_type string, http_headers string, payload_bytes long, payload_digest string, truncated boolean"
_WARC = "record_id string, record_type string, url string, date string, http_headers string, payload_bytes long, payload_digest string, refers_to string"


def _opened(content: bytes) -> io.BufferedIOBase:
    """The archive as a stream; gzip members, one or many, are unpacked while reading."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their blank line, and the payload; a block that is no HTTP message is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (block, b"")


def _text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def arc_records(name: str, content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Fields and payload of each document in an ARC file; the version block itself is not one.

    Where a record line is damaged, reading goes on at the next valid one.  What
    was passed over is given as a row with ``skipped_bytes`` and no record.
    """
    stream = _opened(content)
    fields = FIELDS[b"1"].split()
    number = skipped = 0
    while line := stream.readline():
        if not line.strip():
            continue
        values = dict(zip(fields, line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)))
        if not (values.get(b"Archive-length", b"").isdigit() and values[b"Archive-date"].isdigit()):
            skipped += len(line)
            continue
        if skipped:
            yield {"archive": name, "skipped_bytes": skipped}, b""
            skipped = 0
        length = int(values[b"Archive-length"])
        block = stream.read(length)
        if values[b"URL"].startswith(b"filedesc:"):
            lines = block.split(b"\n")
            fields = (lines[1] if len(lines) > 1 and b"Archive-length" in lines[1] else FIELDS.get(block[:1], FIELDS[b"1"])).split()
            continue
        headers, payload = _http_parts(block)
        stamp = _text(values[b"Archive-date"])
        yield {
            "archive": name,
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}",
            "url": _text(values[b"URL"]),
            "ip": _text(values[b"IP-address"]),
            "date": f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
            "content_type": _text(values[b"Content-type"]),
            "http_headers": _text(headers),
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
            "truncated": len(block) < length,
        }, payload
        number += 1
    if skipped:
        yield {"archive": name, "skipped_bytes": skipped}, b""


def warc_records(name: str, content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Fields and payload of each record in a WARC file; a revisit has no payload but keeps its length and digest."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        named: dict[str, str] = {}
        while (line := stream.readline()).strip():
            key, _, value = _text(line).partition(":")
            named[key.strip().lower()] = value.strip()
        headers, payload = _http_parts(stream.read(int(named["content-length"])))
        revisit = named["warc-type"] == "revisit"
        yield {
            "record_id": named["warc-record-id"].strip("<>"),
            "record_type": named["warc-type"],
            "url": named.get("warc-target-uri"),
            "date": named["warc-date"],
            "http_headers": _text(headers),
            "payload_bytes": int(named["x-payload-length"]) if revisit else len(payload),
            "payload_digest": named["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
            "refers_to": named["warc-refers-to"].strip("<>") if revisit else None,
        }, payload


def _read(spark: SparkSession, folder: str, parse, schema: str, with_payload: bool) -> DataFrame:
    """One row per record of the archives in ``folder``, each file read by one task in small batches."""
    prepare_workers(spark)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        held = 0
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                for fields, payload in parse(path.rpartition("/")[2], content.as_py()):
                    rows.append(fields | {"payload": payload} if with_payload else fields)
                    held += len(payload) if with_payload else 200
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)

    arrow = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    kinds = pa.schema([(n, arrow[c.split()[1]]) for n, c in zip(names, schema.split(", "))] + [("payload", pa.binary())] * with_payload)
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, schema + ", payload binary" * with_payload)


def read_arc(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """The documents of all ARC files in ``folder``, plain or gzip, without damaged parts; see :func:`damaged_parts`."""
    return _read(spark, folder, arc_records, _ARC, with_payload).where("skipped_bytes is null").drop("archive", "skipped_bytes")


def damaged_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Parts of the ARC files in ``folder`` that hold no readable record: ``archive`` and ``skipped_bytes``, in no order."""
    return _read(spark, folder, arc_records, _ARC, False).where("skipped_bytes is not null").select("archive", "skipped_bytes")


def read_warc(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of all WARC files in ``folder``, plain or gzip."""
    return _read(spark, folder, warc_records, _WARC, with_payload)


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write the documents of the ARC files in ``arc_folder`` as gzip WARC files to the new folder ``warc_folder``.

    Of documents with an equal payload of ``min_revisit_bytes`` or more, the
    one with the smallest ``order`` (an expression over the columns of
    ``read_arc``; ties go to the smaller identifier) is a response and the
    others are revisits of it.  Shorter and unique payloads are responses.
    Payloads are read where they lie and only move if the list of revisits is
    too large to be sent to every task.
    """
    index = materialize(
        read_arc(spark, arc_folder).where(F.col("payload_bytes") >= min_revisit_bytes)
        .select("record_id", "payload_digest", F.struct(order.alias("order"), "record_id", "url", "date").alias("rank")),
        "archive-index",
    )
    first = index.groupBy("payload_digest").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = materialize(
        index.join(first, "payload_digest").where("record_id <> first.record_id").select("record_id", "first"), "revisits"
    )
    records = read_arc(spark, arc_folder, with_payload=True).join(revisits, "record_id", "left")
    again = F.col("first").isNotNull()
    block = F.concat("http_headers", F.when(again, F.lit("")).otherwise(F.col("payload").cast("string")))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.col(value), F.lit("\r\n"))

    digest = F.concat(F.lit("sha256:"), "payload_digest")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", "date"),
        field("WARC-Target-URI", "url"),
        field("WARC-IP-Address", "ip"),
        field("WARC-Payload-Digest", digest),
        field("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: length\r\n")).otherwise(""),
        F.when(
            again,
            F.concat(
                F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
                field("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">"))),
                field("WARC-Refers-To-Target-URI", "first.url"),
                field("WARC-Refers-To-Date", "first.date"),
                field("X-Payload-Length", F.col("payload_bytes").cast("string")),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        "block",
    )
    records.withColumn("block", block).select(record.alias("value")).write.option("compression", "gzip").text(warc_folder, lineSep="\r\n\r\n")
