"""Plain-file sources: the seeded generator, the by-name CSV scan and the consume-once CSV stream.

Every CSV here is made up for the test: a few market rows with odd headers
(reordered, an extra column, no ItinID), odd values ('NA' carrier, empty
fields, a non-numeric fare) and odd files (upper-case '.CSV', CRLF endings).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyroutes.schemas import MARKET_NAMES
from skyroutes.sources.csv_tree import discover_csv, scan_csv
from skyroutes.sources.generator import random_integers
from skyroutes.streaming.csv_files import start_csv_load

FULL_HEADER = ",".join(MARKET_NAMES) + ","


def market_line(mkt_id: int, carrier: str = "UA", fare: str = "120.5", origin: str = '"ORD"') -> str:
    """One CSV line in full-header order; strings quoted, trailing comma."""
    values = {name: "" for name in MARKET_NAMES}
    values.update(
        ItinID=str(mkt_id // 10), MktID=str(mkt_id), MktCoupons="1", Year="2019", Quarter="2",
        OriginAirportID="13930", Origin=origin, DestAirportID="12892", Dest='"LAX"',
        OpCarrier=f'"{carrier}"', MktFare=fare, MktMilesFlown="1744.0",
    )
    return ",".join(values[n] for n in MARKET_NAMES) + ","


def write(path: str, text: str, newline: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))


# generator ----------------------------------------------------------------------


def test_generator_values_are_seeded_and_exact(spark):
    values = random_integers(spark, 1000, 100, 42)
    rows = values.orderBy("position").collect()
    assert len(rows) == 1000
    assert [r.position for r in rows] == list(range(1000))
    assert [r.value for r in rows[:5]] == [87, 20, 63, 93, 35]
    assert sum(r.value for r in rows) == 48105
    assert all(0 <= r.value <= 100 for r in rows)


def test_generator_ignores_partitioning(spark):
    one = random_integers(spark, 5000, 7, 3, num_partitions=1)
    many = random_integers(spark, 5000, 7, 3, num_partitions=13)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert {r.value for r in one.select("value").distinct().collect()} == set(range(8))


def test_generator_empty_and_single_value(spark):
    assert random_integers(spark, 0, 10, 1).count() == 0
    assert {r.value for r in random_integers(spark, 50, 0, 1).collect()} == {0}


# by-name scan -----------------------------------------------------------------------


@pytest.fixture()
def csv_tree():
    root = tempfile.mkdtemp(prefix="csv-tree-")
    write(f"{root}/2019/plain.csv", "\n".join([FULL_HEADER, market_line(11), market_line(12, carrier="NA")]) + "\n")
    # Columns reordered and an unknown column added; an empty fare and a bad fare.
    cols = ["MktFare", "DataVintage", "MktID", "ItinID", "OpCarrier", "Year", "Quarter"]
    write(
        f"{root}/2019/reordered.csv",
        "\n".join([",".join(cols) + ",", '99.0,"v2",21,2,"DL",2019,3,', ',"v2",22,2,"DL",2019,3,', 'abc,"v2",23,2,"DL",2019,3,'])
        + "\n",
    )
    # Unquoted with CRLF line endings.
    write(f"{root}/2018/crlf.csv", "\n".join([FULL_HEADER, market_line(31, origin="ORD")]) + "\n", newline="\r\n")
    # Header without ItinID: no rows.
    write(f"{root}/2018/no_itin.csv", "MktID,Year,\n41,2018,\n")
    # Not read: upper-case extension.
    write(f"{root}/2018/upper.CSV", "\n".join([FULL_HEADER, market_line(51)]) + "\n")
    return root


def test_discover_skips_other_names(spark, csv_tree):
    names = sorted(os.path.basename(r.path) for r in discover_csv(spark, csv_tree).collect())
    assert names == ["crlf.csv", "no_itin.csv", "plain.csv", "reordered.csv"]


def test_scan_binds_columns_by_header_name(spark, csv_tree):
    rows = {r.MktID: r for r in scan_csv(spark, csv_tree).collect()}
    assert sorted(k for k in rows if k is not None) == [11, 12, 21, 22, 23, 31]
    assert rows[12].OpCarrier == "NA"
    assert rows[11].Origin == "ORD" and rows[11].MktFare == 120.5 and rows[11].Year == 2019
    assert rows[21].MktFare == 99.0 and rows[21].OpCarrier == "DL" and rows[21].Quarter == 3
    assert rows[21].ItinID == 2 and rows[21].Origin is None
    assert rows[22].MktFare is None and not rows[22].bad_value
    assert rows[23].MktFare is None and rows[23].bad_value
    assert rows[31].Origin == "ORD" and rows[31].MktGeoType is None
    assert not any(rows[k].bad_value for k in (11, 12, 21, 22, 31))


# consume-once stream --------------------------------------------------------------


def test_csv_stream_loads_each_file_once(spark):
    work = tempfile.mkdtemp(prefix="csv-stream-")
    src, table, ckpt = f"{work}/in", f"{work}/table", f"{work}/checkpoint"
    write(f"{src}/2019/a.csv", "\n".join([FULL_HEADER, market_line(11), market_line(12)]) + "\n")

    def run():
        start_csv_load(spark, src, table, ckpt).awaitTermination()
        return spark.read.parquet(table)

    assert sorted(r.MktID for r in run().collect()) == [11, 12]
    assert run().count() == 2  # nothing new: nothing added
    write(f"{src}/2019/b.csv", "\n".join([FULL_HEADER, market_line(13), market_line(14, fare="x")]) + "\n")
    loaded = run()
    assert sorted(r.MktID for r in loaded.collect()) == [11, 12, 13]
    assert loaded.where(F.col("OpCarrier") != "UA").count() == 0
    rejected = spark.read.parquet(f"{table}_rejected")
    assert [r.MktID for r in rejected.collect()] == [14] and rejected.first().bad_value
    write(f"{src}/2019/c.csv", "MktID,ItinID,\n15,1,\n")
    with pytest.raises(Exception):
        run()


# archive member blocks --------------------------------------------------------------


def _survey_text(n: int, newline: str, final_newline: bool) -> bytes:
    """A made-up member: BOM, full header, quoted newlines and quotes, blank lines."""
    picks = ['"ORD"', '"A\nB"', "X", '""', '"q""uote"', ""]
    lines = []
    for i in range(n):
        values = [""] * len(MARKET_NAMES)
        values[0], values[1], values[6] = str(i), str(i * 10), picks[i % len(picks)]
        lines.append(",".join(values) + ",")
        if i % 37 == 5:
            lines.append("")
    text = "\ufeff" + FULL_HEADER + newline + newline.join(lines) + (newline if final_newline else "")
    return text.encode("utf-8")


@pytest.mark.parametrize("block_bytes", [7, 64, 5000])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize("final_newline", [True, False])
def test_member_blocks_parse_like_the_whole_member(block_bytes, newline, final_newline):
    import csv
    import io

    import pandas as pd

    from skyroutes.sources import archives

    raw = _survey_text(300, newline, final_newline)
    rows = list(archives._member_blocks(1, "m.csv", io.BytesIO(raw), block_bytes))
    lines = pd.concat(list(archives._tokenize_blocks(iter([pd.DataFrame(rows[1:])]))))
    whole = list(csv.reader(io.StringIO(raw.decode("utf-8-sig"), newline="")))
    first, data = whole[0], whole[1:]
    assert rows[0]["header"] == [n for n in first if n]
    assert list(lines["line_no"]) == list(range(1, len(data) + 1))
    position = {c: i for i, c in enumerate(first) if c}
    for (_, got), want in zip(lines.iterrows(), data):
        for j, name in enumerate(MARKET_NAMES):
            p = position[name]
            assert got[f"f{j}"] == ((want[p] or None) if p < len(want) else None)
