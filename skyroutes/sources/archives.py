"""Survey archive deliveries: classify them, list their members, parse their CSVs.

A delivery row holds the fetch metadata and the raw ZIP bytes.  Spark
distributes deliveries across tasks; inside a task Python only does what Spark
cannot (open the ZIP, verify CRCs, tokenise CSV members), streaming each member
in chunks.  Typing, validation and merging stay in Spark: fields come out of
Python as strings already bound to the market columns by header name, and Spark
casts them with ``try_cast`` so a failed cast is detected per field.

Rules:

* Status, first that applies: ``no_response`` (no HTTP status), ``http_error``
  (status other than 200), ``empty`` (no or zero-length payload), ``not_zip``
  (unreadable, truncated, or any member failing to decompress or its CRC),
  else ``ok``.
* A member is loadable when its name ends in ``.csv`` (case-sensitive) and no
  path segment is ``..`` and the name does not start with ``/``.
* CSV members bind fields by header name; unknown and empty-named columns are
  ignored, absent ones are NULL; only an empty field is NULL ('NA' stays text);
  a member whose header lacks ItinID yields no rows.  ``line_no`` counts data
  lines from 1 after the header.
"""

from __future__ import annotations

import csv
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroutes.schemas import MARKET_COLUMNS, MARKET_NAMES, SURVEY_QUARTERS, SURVEY_YEARS
from skyroutes.session import ship_package

# The csv module refuses fields over 128 KiB unless told otherwise.
csv.field_size_limit((1 << 31) - 1)

STATUS_OK = "ok"
# Rows handed to pandas per chunk while tokenising a CSV block.
CHUNK_ROWS = 10_000
# Bytes of decompressed CSV per block; blocks are tokenised in parallel tasks.
BLOCK_BYTES = 8 << 20
# Archives or blocks handed to a Python task at once; a larger one comes alone.
BATCH_BYTES = 8 << 20
# A quoted field that is still open after so many bytes is taken as unclosed.
MAX_RECORD_BYTES = 4 << 20
# Numbers of rows that are no blocks: a member's header, a record whose quote never closes, the last line
# of a member whose header lacks ItinID, a member, a delivery.
HEADER_ROW, UNCLOSED_ROW, UNBOUND_ROW, MEMBER_ROW, DELIVERY_ROW = -1, -2, -3, -4, -5


def requested_periods(spark, years=SURVEY_YEARS, quarters=SURVEY_QUARTERS) -> DataFrame:
    """The (Year, Quarter) grid to load, as a small DataFrame."""
    grid = [(int(y), int(q)) for y in years for q in quarters]
    return spark.createDataFrame(grid, "Year bigint, Quarter bigint")


def _prepare_workers(spark) -> None:
    """Make this package importable in Python tasks, and hand them few archives or blocks at once.

    Otherwise a task would be given up to 10,000 of them together.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")


# Reading the archives ---------------------------------------------------------------

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("block_no", T.IntegerType()),
        T.StructField("first_line", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("picks", T.ArrayType(T.IntegerType())),
        T.StructField("data", T.BinaryType()),
    ]
)
PIECE_SCHEMA = T.StructType(
    BLOCK_SCHEMA.fields
    + [
        T.StructField("n_members", T.IntegerType()),
        T.StructField("n_bytes", T.LongType()),
    ]
)
_UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError)


def _is_loadable(name: str) -> bool:
    return name.endswith(".csv") and not name.startswith("/") and ".." not in name.split("/")


def _archive_pieces(drop_id: int, payload: bytes | None, with_lines: bool) -> Iterator[dict]:
    """An archive's members, the blocks of those to load, and last whether all of it could be read."""
    blank = {"drop_id": drop_id, **dict.fromkeys(PIECE_SCHEMA.fieldNames()[1:])}
    count = None
    try:
        with zipfile.ZipFile(io.BytesIO(payload or b"")) as archive:
            for info in archive.infolist():
                name = info.filename
                yield {**blank, "member_name": name, "block_no": MEMBER_ROW, "n_bytes": info.file_size}
                # A member's checksum is compared once its last byte is read.
                with archive.open(info) as stream:
                    if with_lines and _is_loadable(name):
                        for row in _member_blocks(drop_id, name, stream):
                            yield {**blank, **row}
                    else:
                        while stream.read(1 << 20):
                            pass
            count = len(archive.infolist())
    except _UNREADABLE:
        pass
    yield {**blank, "block_no": DELIVERY_ROW, "n_members": count}


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for drop_id, payload, size, with_lines in zip(pdf["drop_id"], pdf["payload"], pdf["size"], pdf["with_lines"]):
            for piece in _archive_pieces(int(drop_id), payload, bool(with_lines)):
                if piece["block_no"] == DELIVERY_ROW:
                    piece["n_bytes"] = None if pd.isna(size) else int(size)
                yield pd.DataFrame([piece])


def unpack(archives: DataFrame, with_lines: Column | bool = True) -> DataFrame:
    """Everything a load needs from the archives, from one reading of each.

    Rows follow :data:`PIECE_SCHEMA`, told apart by ``block_no``: one per
    delivery (``n_members`` is NULL unless it came with HTTP 200 and every member
    is whole), one per member, and for loadable members their header and their
    data in blocks.  ``with_lines`` says for which deliveries blocks are wanted.
    Archives are read where they are stored: no payload is shuffled.  Blocks of
    a damaged archive may precede the row that says so, so readers must keep to
    deliveries whose status is ``ok``.
    """
    _prepare_workers(archives.sparkSession)
    wanted = F.lit(with_lines) if isinstance(with_lines, bool) else F.coalesce(with_lines, F.lit(False))
    jobs = archives.select(
        "drop_id",
        F.when(F.col("http_status") == 200, F.col("payload")).alias("payload"),
        F.octet_length("payload").alias("size"),
        wanted.alias("with_lines"),
    )
    return jobs.mapInPandas(_unpack, PIECE_SCHEMA)


def delivery_status(archives: DataFrame, pieces: DataFrame) -> DataFrame:
    """One status row per delivery (see module notes for the rules)."""
    checked = pieces.where(F.col("block_no") == DELIVERY_ROW).select("drop_id", "n_members", "n_bytes")
    status = (
        F.when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.coalesce(F.col("n_bytes"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("n_members").isNull(), F.lit("not_zip"))
        .otherwise(F.lit(STATUS_OK))
    )
    about = archives.select("drop_id", "archive_name", "Year", "Quarter", "fetched_at", "http_status")
    return about.join(checked, "drop_id", "left").select(
        "drop_id", "archive_name", "Year", "Quarter", "fetched_at", "http_status", status.alias("status"), "n_members", "n_bytes"
    )


def archive_members(pieces: DataFrame) -> DataFrame:
    """Members with size and loadability flags."""
    name = F.col("member_name")
    is_csv = name.endswith(".csv")
    is_safe = ~name.startswith("/") & ~F.array_contains(F.split(name, "/"), "..")
    return pieces.where(F.col("block_no") == MEMBER_ROW).select(
        "drop_id",
        "member_name",
        "n_bytes",
        is_csv.alias("is_csv"),
        is_safe.alias("is_safe"),
        (is_csv & is_safe).alias("loadable"),
    )


# CSV members ----------------------------------------------------------------------

_FIELD_COLS = [f"f{i}" for i in range(len(MARKET_NAMES))]
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(c, T.StringType()) for c in _FIELD_COLS]
    + [T.StructField("unclosed", T.BooleanType())]
)
_LINE_SCHEMA = T.StructType(PARSED_SCHEMA.fields[:-1])


def _header_names(row: list[str]) -> list[str]:
    return [name for name in row if name != ""]


# Lines without their end that leave no quoted field open: from a record's start, and inside a quoted field.
# A quote opens a field only as its first character; elsewhere in an unquoted field it is plain text.
_FIELDS = rb'(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)(?:,|\Z))*+'
_CLOSED_LINE = re.compile(_FIELDS)
_CLOSING_LINE = re.compile(rb'(?:[^"]++|"")*+"[^,]*+(?:,|\Z)' + _FIELDS)


# A line of fields that are either quoted from end to end or hold no quote at all.
_CLEAN_LINE = re.compile(rb'(?:(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,|\Z))*+')


class UnclosedRecord(bytes):
    """Lines from one whose quoted field never closes up to the next whole record."""


def _width(record: bytes) -> int:
    return len(next(csv.reader(io.StringIO(record.decode("utf-8", errors="replace"), newline="")), []))


def csv_records(stream) -> Iterator[bytes]:
    """The CSV records of a byte stream with their line ends.

    A quoted field may hold line ends.  It counts as never closed, and is given
    as an :class:`UnclosedRecord`, if a line follows that is a clean record by
    itself, with as many fields as the first record; reading goes on there.
    The same happens at the end of the stream and after
    :data:`MAX_RECORD_BYTES`, so memory stays bounded.
    """
    held: list[bytes] = []
    size, width = 0, None
    for line in io.BufferedReader(stream):
        bare = line.rstrip(b"\r\n")
        if held and width and _CLEAN_LINE.fullmatch(bare) and _width(bare) == width:
            yield UnclosedRecord(b"".join(held))
            held, size = [], 0
        if held or b'"' in line:
            rule = _CLOSING_LINE if held else _CLOSED_LINE
            held.append(line)
            size += len(line)
            if not rule.fullmatch(bare):
                if size > MAX_RECORD_BYTES:
                    yield UnclosedRecord(b"".join(held))
                    held, size = [], 0
                continue
            line = b"".join(held)
            held, size = [], 0
        width = width or _width(line)
        yield line
    if held:
        yield UnclosedRecord(b"".join(held))


def _member_blocks(drop_id: int, name: str, stream, block_bytes: int = BLOCK_BYTES) -> Iterator[dict]:
    """The member's header row, then its data as blocks of whole records.

    Only decompression and cutting happen here; tokenising the blocks is left
    to other tasks.  Each block carries the line number of its first record.
    A record whose quote never closes is a row of its own with its line number
    and no data.  Empty lines at the end are no data.  Without ItinID in the
    header the lines cannot be bound: one row then has the number of the last.
    """
    records = csv_records(stream)
    head = next(records, b"").decode("utf-8-sig", errors="replace")
    first = next(csv.reader(io.StringIO(head, newline="")), [])
    header = _header_names(first)
    yield {"drop_id": drop_id, "member_name": name, "block_no": HEADER_ROW, "first_line": None, "header": header, "picks": None, "data": None}
    if "ItinID" not in header:
        last = max((n for n, record in enumerate(records, 1) if record.strip(b"\r\n")), default=0)
        yield {"drop_id": drop_id, "member_name": name, "block_no": UNBOUND_ROW, "first_line": last, "header": None, "picks": None, "data": None}
        return
    position = {}
    for i, col in enumerate(first):
        if col != "" and col not in position:
            position[col] = i
    picks = [position.get(col, -1) for col in MARKET_NAMES]
    block_no, line, size = 0, 1, 0
    data: list[bytes] = []
    empty: list[bytes] = []

    def block() -> dict:
        return {"drop_id": drop_id, "member_name": name, "block_no": block_no, "first_line": line, "header": None, "picks": picks, "data": b"".join(data)}

    for record in records:
        if not record.strip(b"\r\n"):
            empty.append(record)
            continue
        if isinstance(record, UnclosedRecord):
            data += empty
            if data:
                yield block()
            line, size, data, empty = line + len(data), 0, [], []
            yield block() | {"block_no": UNCLOSED_ROW, "picks": None, "data": None}
            block_no, line = block_no + 1, line + 1
            continue
        data += [*empty, record]
        size += len(record)
        empty = []
        if size >= block_bytes:
            yield block()
            block_no, line, size, data = block_no + 1, line + len(data), 0, []
    if data:
        yield block()


def _tokenize_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Data rows of each block with fields in market order, numbered from the block's first line."""
    for pdf in batches:
        for drop_id, name, first_line, picks, data in zip(
            pdf["drop_id"], pdf["member_name"], pdf["first_line"], pdf["picks"], pdf["data"]
        ):
            picks = [int(p) for p in picks]
            text = bytes(data).decode("utf-8", errors="replace")
            rows: list[list[str | None]] = []
            for row in csv.reader(io.StringIO(text, newline="")):
                width = len(row)
                rows.append([(row[p] or None) if 0 <= p < width else None for p in picks])
                if len(rows) >= CHUNK_ROWS:
                    yield _line_frame(int(drop_id), name, int(first_line), rows)
                    first_line += len(rows)
                    rows = []
            if rows:
                yield _line_frame(int(drop_id), name, int(first_line), rows)


def _line_frame(drop_id: int, name: str, first_line: int, rows: list) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_FIELD_COLS)
    frame.insert(0, "header", None)
    frame.insert(0, "line_no", pd.array(range(first_line, first_line + len(rows)), dtype="Int64"))
    frame.insert(0, "member_name", name)
    frame.insert(0, "drop_id", drop_id)
    return frame


def unbound_lines(pieces: DataFrame) -> DataFrame:
    """Data lines (``n_lines``) of each member whose header lacks ItinID, which are therefore not parsed."""
    return pieces.where(F.col("block_no") == UNBOUND_ROW).select("drop_id", "member_name", F.col("first_line").alias("n_lines"))


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Header rows and raw data rows of CSV files that were cut into blocks of whole records.

    Output follows :data:`PARSED_SCHEMA`: one header row per file (``line_no``
    NULL, ``header`` set) and one row per data line with fields f0..f24 in
    market column order.  A record whose quote never closes has a line number,
    no fields, and ``unclosed`` set.  Blocks are spread over all tasks, so one
    large archive does not leave its parse to one of them.
    """
    _prepare_workers(blocks.sparkSession)
    headers = blocks.where(F.col("block_no").isin(HEADER_ROW, UNCLOSED_ROW)).select(
        "drop_id",
        "member_name",
        F.col("first_line").alias("line_no"),
        "header",
        *[F.lit(None).cast("string").alias(c) for c in _FIELD_COLS],
        (F.col("block_no") == UNCLOSED_ROW).alias("unclosed"),
    )
    # Spread blocks by key only, so adaptive execution can merge small partitions.
    data = blocks.where(F.col("block_no") >= 0).repartition("drop_id", "member_name", "block_no")
    lines = data.select("drop_id", "member_name", "first_line", "picks", "data").mapInPandas(
        _tokenize_blocks, _LINE_SCHEMA
    )
    return headers.unionByName(lines.withColumn("unclosed", F.lit(False)))


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Data rows cast to market types, with flags for lines with a bad value, of which some are ``unclosed``."""
    lines = parsed.where(F.col("line_no").isNotNull())
    typed, bad = [], []
    for (name, kind), raw in zip(MARKET_COLUMNS, _FIELD_COLS):
        value = F.col(raw) if kind == "string" else F.col(raw).try_cast(kind)
        typed.append(value.alias(name))
        if kind != "string":
            bad.append(F.col(raw).isNotNull() & value.isNull())
    failed = F.col("unclosed")
    for flag in bad:
        failed = failed | flag
    return lines.select("drop_id", "member_name", "line_no", *typed, failed.alias("bad_value"), "unclosed")


def member_headers(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("line_no").isNull()).select("drop_id", "member_name", "header")


def header_drift(headers: DataFrame) -> DataFrame:
    """Header compared with the market schema: missing, extra, order, ItinID presence."""
    expected = F.array(*[F.lit(n) for n in MARKET_NAMES])
    present = F.filter(expected, lambda c: F.array_contains(F.col("header"), c))
    in_file_order = F.filter(F.col("header"), lambda c: F.array_contains(expected, c))
    return headers.select(
        "drop_id",
        "member_name",
        "header",
        F.filter(expected, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
        F.filter(F.col("header"), lambda c: ~F.array_contains(expected, c)).alias("extra"),
        (F.array_distinct(in_file_order) == present).alias("same_order"),
        F.array_contains(F.col("header"), "ItinID").alias("has_itinid"),
    )
