"""Extracted survey CSVs on shared storage: find them, then read them by header name.

Spark's CSV reader binds fields by position, so a file whose header is
reordered, lacks a column or adds one would silently shift values.  The
reader here therefore works in two passes:

1. Tasks open each file and read only its header line, giving one
   ``(file, header)`` row per file, from which the position of every market
   column in that file is computed.
2. One scan of the whole tree with Spark's CSV source reads every line as
   positional strings (Spark skips each file's header line, also when it
   splits a file).  Each row joins its file's positions (a broadcast of one
   row per file, behind a size check) and picks its market columns by them,
   then casts them with ``try_cast`` so a bad value is flagged, never
   silently NULL.

Rules (as for archive members):

* Only names ending in ``.csv`` are read (case-sensitive); ``.CSV``, ZIPs and
  HTML pages beside them are skipped.
* Unknown and empty-named columns are ignored, absent ones are NULL, and only
  an empty field is NULL ('NA' stays text).
* A file whose header lacks ItinID yields no rows.

Neither rows nor file lists pass through the driver; it learns only the
widest header, to size the positional schema.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroutes.schemas import MARKET_COLUMNS
from skyroutes.operators.joins import SizeBound
from skyroutes.session import materialize, ship_package
from skyroutes.sources.archives import BLOCK_SCHEMA, _member_blocks, csv_records, parse_blocks
from skyroutes.sources.objects import _filesystem


def discover_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` file under ``root`` (any depth): (path, file_path, n_bytes).

    ``path`` is the plain location; ``file_path`` is the URI form Spark's file
    sources report in ``_metadata.file_path``.  Contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
    )
    return files.select("path", F.col("_metadata.file_path").alias("file_path"), F.col("length").alias("n_bytes"))


def _read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            fs, name = _filesystem(path)
            with fs.open_input_stream(name) as stream:
                head = next(csv_records(stream), b"")
            text = head.decode("utf-8-sig", errors="replace")
            first = next(csv.reader(io.StringIO(text, newline="")), [])
            headers.append(list(first))
        yield pd.DataFrame({"file_path": pdf["file_path"], "header": headers})


def csv_headers(files: DataFrame) -> DataFrame:
    """(file_path, header) per file: the header fields as written, empty names included."""
    ship_package(files.sparkSession)
    return files.select("path", "file_path").mapInPandas(_read_headers, "file_path string, header array<string>")


def _split_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path in pdf["path"]:
            fs, name = _filesystem(path)
            with fs.open_input_stream(name) as stream:
                for row in _member_blocks(0, path, stream):
                    yield pd.DataFrame([row])


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Header rows and raw data rows of the CSV files in ``path``, each bound by its own header.

    One task per file cuts it into blocks of whole records, and the blocks are
    parsed by all tasks.  The output is that of archive members, with the path
    as ``member_name``.
    """
    ship_package(files.sparkSession)
    return parse_blocks(files.select("path").repartition("path").mapInPandas(_split_files, BLOCK_SCHEMA))


def type_market_columns(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Raw string market columns cast to their types, with ``bad_value`` when a cast fails."""
    typed, bad = [], []
    for name, kind in MARKET_COLUMNS:
        value = F.col(name) if kind == "string" else F.col(name).try_cast(kind)
        typed.append(value.alias(name))
        if kind != "string":
            bad.append(F.col(name).isNotNull() & value.isNull())
    failed = F.lit(False)
    for flag in bad:
        failed = failed | flag
    return raw.select(*keep, *typed, failed.alias("bad_value"))


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed market rows of every CSV under ``root``, bound by header name.

    Output: path (as ``_metadata.file_path``), the market columns and
    ``bad_value``.  Files whose header lacks ItinID are left out.
    """
    headers = materialize(csv_headers(discover_csv(spark, root)), "csv-headers")
    widest = headers.select(F.max(F.size("header"))).first()[0]
    if widest is None:
        empty = T.StructType([T.StructField("path", T.StringType())] + [T.StructField(n, T.StringType()) for n, _ in MARKET_COLUMNS])
        return type_market_columns(spark.createDataFrame([], empty), ["path"])
    # 1-based position of each market column's first occurrence in the file's header; 0 when absent.
    positions = headers.where(F.array_contains("header", "ItinID")).select(
        F.col("file_path").alias("path"),
        *[F.array_position("header", name).alias(f"_p_{name}") for name, _ in MARKET_COLUMNS],
    )
    # One extra field catches the trailing comma every line carries.
    width = widest + 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    lines = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(root)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("fields"),
        )
    )
    joined = lines.join(SizeBound(positions).broadcast(positions), "path")
    cols = []
    for name, _ in MARKET_COLUMNS:
        value = F.try_element_at("fields", F.col(f"_p_{name}").cast("int"))
        cols.append(F.when(F.col(f"_p_{name}") > 0, F.when(value != "", value)).alias(name))
    return type_market_columns(joined.select("path", *cols), ["path"])
