"""Refreshing from a site, streaming extracted files, and differences between deliveries, on archives made up here."""

from __future__ import annotations

import datetime
import io
import os
import zipfile
from collections import Counter

import pytest

from skyroutes.plans import ingest, refresh
from skyroutes.schemas import MARKET_COLUMNS, MARKET_NAMES
from skyroutes.sources.archives import requested_periods
from skyroutes.streaming.csv_files import read_loaded_rows, start_load_by_header

START = datetime.datetime(2020, 1, 1)


def market(key: int, year: int, quarter: int, **values) -> dict:
    return {"ItinID": key // 10, "MktID": key, "Year": year, "Quarter": quarter, "Origin": "AAA", "MktFare": 100.0} | values


def csv_text(rows: list[dict], header: list[str] = MARKET_NAMES) -> str:
    def field(value) -> str:
        return "" if value is None else f'"{value}"' if isinstance(value, str) else str(value)

    lines = [",".join(f'"{n}"' for n in header), *(",".join(field(r.get(n)) for n in header) for r in rows)]
    return "".join(line + ",\n" for line in lines)


def archive(rows: list[dict], header: list[str] = MARKET_NAMES) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("market.csv", csv_text(rows, header))
    return out.getvalue()


def deliveries(spark, rows: list[tuple]):
    """Deliveries from (drop_id, year, quarter, day of the fetch, status, payload)."""
    return spark.createDataFrame(
        [(i, f"{y}_{q}.zip", "", y, q, START + datetime.timedelta(days=day), code, data) for i, y, q, day, code, data in rows], refresh.STORE_SCHEMA
    )


def test_refresh_requests_only_what_is_missing(spark, tmp_path):
    site, store = tmp_path / "site", str(tmp_path / "store")
    site.mkdir()
    name = "Origin_and_Destination_Survey_DB1BMarket_2015_{}.zip"
    (site / name.format(1)).write_bytes(archive([market(11, 2015, 1, MktFare=999.0)]))  # newer than what is held
    (site / name.format(2)).write_bytes(archive([market(21, 2015, 2), market(31, 2015, 2)]))
    (site / name.format(3)).write_bytes(archive([market(41, 2015, 3)])[:-30])  # damaged
    held = [(1, 2015, 1, 0, 200, archive([market(11, 2015, 1)])), (2, 2015, 2, 0, 404, b"<html>")]
    deliveries(spark, held).write.parquet(store)
    args = (spark, f"file://{site}", store, str(tmp_path / "downloads"), str(tmp_path / "market"), requested_periods(spark, [2015]))
    first = refresh.refresh_market(*args)
    assert {(r.quarter, r.status) for r in first.downloads.collect()} == {(2, "fetched"), (3, "not_zip"), (4, "no_response")}
    expected = {(11, 100.0, 1), (21, 100.0, 20152), (31, 100.0, 20152)}
    assert {(r.MktID, r.MktFare, r.drop_id) for r in first.market.collect()} == expected
    assert sorted(os.listdir(tmp_path / "downloads" / "2015")) == [name.format(2)]
    again = refresh.refresh_market(*args)
    assert {(r.quarter, r.status) for r in again.downloads.collect()} == {(3, "not_zip"), (4, "no_response")}
    assert [(r.MktID, r.MktFare, r.drop_id) for r in again.market.orderBy("MktID").collect()] == sorted(expected)
    assert refresh.read_store(spark, store).count() == 3
    (site / name.format(3)).write_bytes(archive([market(41, 2015, 3)]))
    assert refresh.refresh_market(*args).market.count() == 4


def test_stream_binds_each_file_by_its_header(spark, tmp_path):
    root, table = tmp_path / "in", str(tmp_path / "market")
    root.mkdir()
    rows = [market(k, 2015, 1, Dest="NA", Origin=None) for k in (11, 11, 21)]
    (root / "a.csv").write_text(csv_text(rows))
    (root / "b.csv").write_text(csv_text(rows[:1], MARKET_NAMES[::-1]) + '"broken\n')
    (root / "extra.csv").write_text(csv_text(rows, [*MARKET_NAMES, "DataVintage"]))

    def load() -> list:
        start_load_by_header(spark, str(root), table, str(tmp_path / "checkpoint"), 1).awaitTermination()
        return [r.MktID for r in read_loaded_rows(spark, table).orderBy("MktID").collect()]

    assert load() == [11, 11, 11, 21]
    assert load() == [11, 11, 11, 21]
    (root / "short.csv").write_text(csv_text(rows, MARKET_NAMES[1:]))
    (root / "late.csv").write_text(csv_text([market(31, 2016, 1), market(41, 2016, 1, MktFare="x")]))
    assert load() == [11, 11, 11, 21, 31]
    assert {(r.Dest, r.Origin) for r in read_loaded_rows(spark, table).where("MktID < 31").collect()} == {("NA", None)}
    files = {os.path.basename(r.path): r.accepted for r in spark.read.parquet(f"{table}_files").collect()}
    assert files == {"a.csv": True, "b.csv": True, "extra.csv": False, "short.csv": False, "late.csv": True}
    assert sorted((os.path.basename(r.path), r.line_no, r.unclosed) for r in spark.read.parquet(f"{table}_rejected").collect()) == [
        ("b.csv", 2, True), ("late.csv", 2, False)
    ]


def plain_revisions(rows: list[tuple]) -> list[tuple]:
    """(newer, older, MktID, change, columns) from (drop_id, year, quarter, day, records)."""
    out = []
    for period in {r[1:3] for r in rows}:
        chain = sorted((r for r in rows if r[1:3] == period and r[4]), key=lambda r: (r[3], r[0]))
        for older, newer in zip(chain, chain[1:]):
            old, new = ({r["MktID"]: r for r in x[4]} for x in (older, newer))
            for key in old.keys() | new.keys():
                columns = [n for n in MARKET_NAMES if key in old and key in new and old[key].get(n) != new[key].get(n)]
                change = "added" if key not in old else "dropped" if key not in new else "changed"
                if change != "changed" or columns:
                    out.append((newer[0], older[0], key, change, columns))
    return sorted(out)


def test_revisions_equal_a_plain_comparison(spark, tmp_path):
    base = [market(k, 2015, 1, MktMilesFlown="NaN", Dest=None) for k in range(11, 60)]
    changed = [r | {"MktFare": 5.0, "Dest": "BBB"} if r["MktID"] % 7 == 0 else r for r in base[3:]] + [market(99, 2015, 1)]
    rows = [
        (5, 2015, 1, 0, base), (4, 2015, 1, 1, [*base[:1], *base]), (9, 2015, 1, 2, []), (3, 2015, 1, 3, changed), (8, 2015, 1, 3, base[:20]),
        (1, 2015, 2, 0, base[:2]), (2, 2016, 2, 0, base[:3]), (7, 2016, 2, 5, [r | {"Origin": None} for r in base[:3]]),
    ]
    frame = deliveries(spark, [(i, y, q, day, 200, archive(data, MARKET_NAMES[:: -1 if i % 2 else 1])) for i, y, q, day, data in rows])
    frame.write.parquet(str(tmp_path / "survey_archives.parquet"))
    found = ingest.archive_revisions(spark, str(tmp_path))
    assert found.columns == ["drop_id", "previous_drop_id", "MktID", "change", "changed_columns"]
    assert sorted((*r[:4], list(r[4])) for r in found.collect()) == plain_revisions(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_streamed_files_hold_the_extracted_lines(spark, data_root, name):
    """The stream over a whole table loads what a batch read of the same files gives, for files with every column once."""
    from skyroutes.session import new_work_folder
    from skyroutes.sources.csv_tree import discover_csv, parse_csv_files
    from skyroutes.sources.archives import member_headers, typed_lines

    streamed = ingest.extracted_csv_stream(spark, f"{data_root}/{name}")
    root = new_work_folder(spark, "extracted")
    ingest.extract_archives(spark, f"{data_root}/{name}", root)
    parsed = parse_csv_files(discover_csv(spark, root))
    whole = [r.member_name for r in member_headers(parsed).collect() if sorted(r.header) == sorted(MARKET_NAMES)]
    lines = typed_lines(parsed).where("not bad_value")
    expected = lines.where(lines.member_name.isin(whole)).select(*MARKET_NAMES)
    assert whole and len(MARKET_COLUMNS) == len(streamed.columns)
    assert Counter(map(str, streamed.collect())) == Counter(map(str, expected.collect()))
