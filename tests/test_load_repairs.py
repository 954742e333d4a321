"""Loads that meet broken downloads, odd quoting and markets that change their period."""

from __future__ import annotations

import datetime
import http.client
import io
import zipfile

import pandas as pd
import pytest
from pyspark.sql import types as T

from skyroutes.plans import ingest
from skyroutes.plans.refresh import STORE_SCHEMA
from skyroutes.sources import archives, fetch
from skyroutes.sources.csv_tree import scan_csv

SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("MktID", "Year", "Quarter", "drop_id")] + [T.StructField("fetched_at", T.StringType())]
)


def test_long_fields_open_quotes_and_empty_last_lines():
    long = "x" * 300_000
    text = f'ItinID,Origin\n1,"{long}"\n2,a"b\n\n3,c\n\n\n'
    blocks = list(archives._member_blocks(1, "m.csv", io.BytesIO(text.encode()), 1 << 20))
    rows = next(archives._tokenize_blocks([pd.DataFrame(blocks[1:])]))
    assert rows["line_no"].tolist() == [1, 2, 3, 4]


def _lines(text: str, block_bytes: int = 1 << 10) -> tuple[dict[int, list], list[int]]:
    """Fields of each data line by number, and the numbers of lines whose quote never closes."""
    blocks = list(archives._member_blocks(1, "m.csv", io.BytesIO(text.encode()), block_bytes))[1:]
    whole = [b for b in blocks if b["block_no"] != archives.UNCLOSED_ROW]
    rows = pd.concat([pd.DataFrame(), *(archives._tokenize_blocks([pd.DataFrame(whole)]) if whole else [])])
    fields = {int(n): [o, d] for n, o, d in zip(rows["line_no"], rows["f6"], rows["f9"])} if len(rows) else {}
    return fields, [b["first_line"] for b in blocks if b["block_no"] == archives.UNCLOSED_ROW]


def test_only_the_line_with_an_unclosed_quote_is_lost():
    # Made-up lines; the quote opens in the same column as the next line's first quoted field.
    good = '2,"b","c",\n'
    fields, unclosed = _lines('ItinID,Origin,Dest,\n1,"a","x",\n7,"never closed,x,\n' + good * 3_000 + '8,"two\nlines","y",\n9,p,"open at the end,\n')
    assert unclosed == [2, 3_004]
    assert fields == {1: ["a", "x"], **{i: ["b", "c"] for i in range(3, 3_003)}, 3_003: ["two\nlines", "y"]}
    assert _lines('ItinID,Origin,Dest\n1,"a,b\n\n2,c,d\n') == ({2: ["c", "d"]}, [1])


def test_an_open_field_is_held_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(archives, "MAX_RECORD_BYTES", 1_000)
    fields, unclosed = _lines('ItinID,Origin,Dest\n1,"a\n' + "no record\n" * 150 + "2,c,d\n")
    assert fields[max(fields)] == ["c", "d"]
    assert unclosed == [1]


def test_unclosed_quotes_are_reported(spark):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("a.csv", 'ItinID,MktID,Origin,\n1,11,"AAA,\n2,21,"BBB",\n3,x,"CCC",\n')
    when = datetime.datetime(2020, 1, 1)
    rows = [(1, "a.zip", "", 2015, 1, when, 200, out.getvalue())]
    load = ingest.ArchiveLoad(spark.createDataFrame(rows, STORE_SCHEMA), None)
    assert [r.MktID for r in load.winners(load.parsed).collect()] == [21]
    assert sorted((r.line_no, r.reason) for r in load.rejections(load.parsed).collect()) == [(1, "unclosed_quote"), (3, "bad_value")]


def test_extracted_csv_keeps_quoted_quotes_commas_and_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ItinID,Origin,Dest,MktID,\n1,"q""u,x","a\nb",7,\n')
    row = scan_csv(spark, str(tmp_path)).first()
    assert (row.Origin, row.Dest, row.MktID, row.bad_value) == ('q"u,x', "a\nb", 7, False)


class Reply(io.BytesIO):
    """A made-up HTTP response; ``declared`` is its Content-Length."""

    status = 200

    def __init__(self, body: bytes, declared: int | None = None, breaks: bool = False):
        super().__init__(body)
        self.headers = {} if declared is None else {"Content-Length": str(declared)}
        self.breaks = breaks

    def read(self, size: int = -1) -> bytes:
        if self.breaks:
            raise http.client.IncompleteRead(b"")
        return super().read(size)


def archive() -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("a.csv", "ItinID\n1\n")
    return out.getvalue()


@pytest.mark.parametrize(
    ("reply", "status"),
    [
        (Reply(archive(), len(archive())), "fetched"),
        (Reply(archive()[:20], len(archive())), "incomplete"),
        (Reply(b"", breaks=True), "incomplete"),
        (Reply(b"<html>moved</html>"), "not_zip"),
    ],
)
def test_only_whole_archives_are_kept(tmp_path, monkeypatch, reply, status):
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: reply)
    wanted = pd.DataFrame([{"year": 2015, "quarter": 1, "archive_name": "a.zip", "url": "http://example.org/a.zip"}])
    result = next(fetch._fetcher(str(tmp_path), 1.0)([wanted]))
    assert result["status"].tolist() == [status]
    assert [p.name for p in (tmp_path / "2015").iterdir()] == (["a.zip"] if status == "fetched" else [])


def test_a_damaged_member_spoils_its_archive_and_no_payload_is_shuffled(spark, tmp_path):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        file.writestr("a.csv", "ItinID,MktID,\n1,11,\n")
        file.writestr("b.csv", "ItinID,MktID,\n2,22,\n")
    whole = out.getvalue()
    damaged = whole.replace(b"2,22", b"2,23")  # made up: the checksum of the last member no longer fits
    when = datetime.datetime(2020, 1, 1)
    rows = [(1, "a.zip", "", 2015, 1, when, 200, whole), (2, "b.zip", "", 2015, 2, when, 200, damaged)]
    spark.createDataFrame(rows, STORE_SCHEMA).write.parquet(str(tmp_path / "store"))
    deliveries = spark.read.parquet(str(tmp_path / "store"))
    load = ingest.ArchiveLoad(deliveries, ingest.default_periods(spark))
    assert {r.drop_id: (r.status, r.n_members) for r in load.status.collect()} == {1: ("ok", 2), 2: ("not_zip", None)}
    assert sorted(r.MktID for r in load.winners(load.parsed).collect()) == [11, 22]
    plan = archives.unpack(deliveries)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_blocks_reach_a_task_a_few_at_a_time(spark):
    from skyroutes.sources.archives import BATCH_BYTES, BLOCK_SCHEMA, parse_blocks

    parse_blocks(spark.createDataFrame([], BLOCK_SCHEMA))
    sizes = spark.range(40, numPartitions=1).selectExpr("id", "cast(repeat('x', 1000000) as binary) as data")
    count = sizes.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
    assert max(r.n for r in count.collect()) <= BATCH_BYTES // 1_000_000 + 1
