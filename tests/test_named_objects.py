"""The sink for named objects: all of a job's objects appear, or none."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from skyroutes.session import resolved_path
from skyroutes.sources.objects import _filesystem, read_objects, write_objects


def _objects(spark, rows):
    return spark.createDataFrame(rows, "file_name string, body string").repartition(2, "file_name")


def test_objects_replace_earlier_ones_and_a_failed_job_leaves_them(spark, tmp_path):
    root = str(tmp_path / "a folder")
    write_objects(_objects(spark, [("a b.text", "1"), ("c.text", "2")]), root)
    write_objects(_objects(spark, [("a b.text", "é\n")]), root)
    held = {"a b.text": "é\n", "c.text": "2"}
    assert {r.file_name: r.body for r in read_objects(spark, root).collect()} == held
    body = F.when(F.col("file_name") == "c.text", F.raise_error(F.lit("made-up failure"))).otherwise(F.lit("new"))
    failing = _objects(spark, [(name, "") for name in ("a b.text", "c.text", "d.text")]).withColumn("body", body.cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        write_objects(failing, root)
    assert {r.file_name: r.body for r in read_objects(spark, root).collect()} == held
    assert sorted(p.name for p in (tmp_path / "a folder").iterdir() if p.suffix != ".crc") == sorted(held)


def test_two_objects_of_one_name_fail_before_anything_is_written(spark, tmp_path):
    with pytest.raises(ValueError, match="share the name"):
        write_objects(_objects(spark, [("a", "1"), ("a", "2")]), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_paths_resolve_like_those_of_tables(spark):
    assert resolved_path(spark, "/data/x") == "file:/data/x"
    assert resolved_path(spark, "s3a://bucket/x") == "s3a://bucket/x"
    for path in ("/data/x", "file:/data/x", "file:///data/x"):
        assert _filesystem(path)[1] == "/data/x"


STREAM = """
import sys
from skyroutes.session import local_session
from skyroutes.sources.objects import read_objects
from skyroutes.streaming.routes import start_route_graph_exports
tables, root = sys.argv[1:]
spark = local_session(cores=4)
market, airports, airlines = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("market_data", "airport_codes", "airlines"))
market.write.parquet(f"{root}/market")
start_route_graph_exports(spark, f"{root}/market", airports, airlines, f"{root}/graphs", f"{root}/checkpoint").awaitTermination()
names = {r.file_name for r in spark.read.parquet(f"{root}/checkpoint/manifest").collect()}
assert names and {r.file_name for r in read_objects(spark, f"{root}/graphs").collect()} == names
"""


def test_a_stream_exports_graphs_when_nothing_was_exported_before(data_root, tmp_path):
    subprocess.run([sys.executable, "-c", STREAM, f"{data_root}/sf0.001", str(tmp_path)], check=True, timeout=300)
