"""Archive load jobs against a plain-Python model of the same rules.

The model reads every delivery's payload with ``zipfile`` and ``csv`` on the
test process, one archive at a time, and applies the load rules directly:
status, loadable members, fields bound by header name, casts, the winning copy
per market id and the rejection reasons.  The Spark jobs must agree with it
row for row, on the regular tables and on the odd ones.
"""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyroutes.plans import ingest
from skyroutes.schemas import MARKET_COLUMNS, MARKET_NAMES, SURVEY_QUARTERS, SURVEY_YEARS
from skyroutes.session import new_work_folder
from skyroutes.sources.tables import read_archives, read_table

FOLDERS = ["sf0.01", "odd"]
_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_FLOAT = re.compile(r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|NaN|Infinity)\s*$")


def _cast(text, kind):
    """(value, ok) for one field under the load's cast rules."""
    if text is None or kind == "string":
        return text, True
    if kind == "bigint":
        return (int(text), True) if _INT.match(text) else (None, False)
    return (float(text), True) if _FLOAT.match(text) else (None, False)


def _status(row) -> str:
    if row["http_status"] is None:
        return "no_response"
    if row["http_status"] != 200:
        return "http_error"
    if not row["payload"]:
        return "empty"
    try:
        with zipfile.ZipFile(io.BytesIO(row["payload"])) as archive:
            for info in archive.infolist():
                archive.read(info)
    except Exception:
        return "not_zip"
    return "ok"


def _safe(name: str) -> bool:
    return not name.startswith("/") and ".." not in name.split("/")


def _parse_member(data: bytes):
    """(header, [(line_no, values or None when a cast fails)]) of one CSV member."""
    reader = csv.reader(io.StringIO(data.decode("utf-8-sig", errors="replace"), newline=""))
    first = next(reader, [])
    header = [n for n in first if n != ""]
    if "ItinID" not in header:
        return header, []
    position = {}
    for i, name in enumerate(first):
        if name and name not in position:
            position[name] = i
    lines = []
    for line_no, fields in enumerate(reader, start=1):
        values, ok = {}, True
        for name, kind in MARKET_COLUMNS:
            p = position.get(name, -1)
            raw = fields[p] if 0 <= p < len(fields) and fields[p] != "" else None
            values[name], good = _cast(raw, kind)
            ok = ok and good
        lines.append((line_no, values if ok else None))
    return header, lines


class Model:
    """The load rules applied to the collected deliveries of one folder."""

    def __init__(self, spark, folder: str):
        rows = [r.asDict() for r in read_archives(spark, folder).collect()]
        requested = {(y, q) for y in SURVEY_YEARS for q in SURVEY_QUARTERS}
        self.deliveries = {r["drop_id"]: r for r in rows}
        self.status = {r["drop_id"]: _status(r) for r in rows}
        self.parsed = []  # (drop_id, member, line_no, values)
        self.rejected = set()
        self.members = {}  # (drop_id, member) -> (n_bytes, is_csv, is_safe)
        self.headers = {}  # (drop_id, member) -> header names of loadable members
        for r in rows:
            d = r["drop_id"]
            status = self.status[d]
            in_period = (r["Year"], r["Quarter"]) in requested
            if status != "ok":
                self.rejected.add((d, None, None, status))
                continue
            if not in_period:
                self.rejected.add((d, None, None, "out_of_period"))
            with zipfile.ZipFile(io.BytesIO(r["payload"])) as archive:
                for info in archive.infolist():
                    name = info.filename
                    self.members[(d, name)] = (info.file_size, name.endswith(".csv"), _safe(name))
                    if not name.endswith(".csv") or not _safe(name):
                        if in_period:
                            reason = "not_csv_name" if not name.endswith(".csv") else "unsafe_path"
                            self.rejected.add((d, name, None, reason))
                        continue
                    header, lines = _parse_member(archive.read(info))
                    self.headers[(d, name)] = header
                    if "ItinID" not in header and in_period:
                        self.rejected.add((d, name, None, "no_itinid_header"))
                    for line_no, values in lines:
                        if values is not None:
                            self.parsed.append((d, name, line_no, values))
                        if not in_period:
                            continue
                        if values is None:
                            self.rejected.add((d, name, line_no, "bad_value"))
                        elif values["MktID"] is None:
                            self.rejected.add((d, name, line_no, "no_mktid"))
        self.requested = requested

    def winners(self) -> dict[int, tuple]:
        best = {}
        for d, name, line_no, values in self.parsed:
            r = self.deliveries[d]
            if (r["Year"], r["Quarter"]) not in self.requested or values["MktID"] is None:
                continue
            rank = (r["fetched_at"], d, name, line_no)
            if values["MktID"] not in best or rank > best[values["MktID"]][0]:
                best[values["MktID"]] = (rank, tuple(values[n] for n in MARKET_NAMES) + (d,))
        return {k: v[1] for k, v in best.items()}


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, Model(spark, folder)


def _norm(values):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in values)


def test_fetch_status_matches_model(spark, case):
    folder, model = case
    got = {r.drop_id: r.status for r in ingest.archive_fetch_status(spark, folder).collect()}
    assert got == model.status


def test_parse_matches_model(spark, case):
    folder, model = case
    got = Counter(
        _norm((r.drop_id, r.member_name, r.line_no, *[r[n] for n in MARKET_NAMES]))
        for r in ingest.parse_market_csv(spark, folder).collect()
    )
    want = Counter(_norm((d, m, n, *[v[c] for c in MARKET_NAMES])) for d, m, n, v in model.parsed)
    assert got == want


def test_quarantine_matches_model(spark, case):
    folder, model = case
    got = {(r.drop_id, r.member_name, r.line_no, r.reason) for r in ingest.quarantine_market_rows(spark, folder).collect()}
    assert got == model.rejected


def test_ingest_keeps_latest_copy_and_reruns_add_nothing(spark, case):
    folder, model = case
    path = f"{new_work_folder(spark, 'test-ingest')}/landing"
    first = ingest.ingest_survey_archives(spark, folder, landing_path=path)
    rows = {r.MktID: _norm(tuple(r)) for r in first.collect()}
    assert rows == {k: _norm(v) for k, v in model.winners().items()}
    again = ingest.ingest_survey_archives(spark, folder, landing_path=path)
    assert sorted(map(_norm, map(tuple, again.collect())), key=repr) == sorted(rows.values(), key=repr)
    assert any(n.startswith("Year=") for n in os.listdir(path))
    rejected = [
        (r.drop_id, r.member_name, r.line_no, r.reason) for r in spark.read.parquet(f"{path}_rejections").collect()
    ]
    assert len(rejected) == len(set(rejected)) and set(rejected) == model.rejected


def test_extract_writes_winning_member_bytes(spark, case):
    folder, model = case
    root = f"{new_work_folder(spark, 'test-extract')}/data"
    written = {r.path: (r.drop_id, r.n_bytes) for r in ingest.extract_archives(spark, folder, root).collect()}
    want = {}
    for d, r in model.deliveries.items():
        if model.status[d] != "ok" or (r["Year"], r["Quarter"]) not in model.requested:
            continue
        with zipfile.ZipFile(io.BytesIO(r["payload"])) as archive:
            for info in archive.infolist():
                if info.filename.endswith(".csv") and _safe(info.filename):
                    path = f"{root}/{r['Year']}/{info.filename}"
                    rank = (r["fetched_at"], d)
                    if path not in want or rank > want[path][0]:
                        want[path] = (rank, d, archive.read(info))
    assert set(written) == set(want)
    for path, (_, d, data) in want.items():
        assert written[path] == (d, len(data))
        with open(path, "rb") as f:
            assert f.read() == data
    rerun = {r.path: (r.drop_id, r.n_bytes) for r in ingest.extract_archives(spark, folder, root).collect()}
    assert rerun == written


def test_extracted_files_scan_like_their_members(spark, case):
    folder, _ = case
    root = f"{new_work_folder(spark, 'test-scan')}/data"
    scanned = ingest.load_extracted_csv(spark, folder, root)
    extracted = ingest.extract_archives(spark, folder, root)
    parsed = ingest.parse_market_csv(spark, folder)
    source = extracted.select(
        F.concat(F.lit("file:"), "path").alias("path"),
        "drop_id",
        F.regexp_extract("path", r"^.*/\d+/(.*)$", 1).alias("member_name"),
    )
    expected = parsed.join(source, ["drop_id", "member_name"]).select("path", *MARKET_NAMES)
    got = scanned.where(~F.col("bad_value")).select("path", *MARKET_NAMES)
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_replace_periods_rewrites_only_batch_periods(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    market = read_table(spark, folder, "market_data").select(*MARKET_NAMES)
    batch = ingest.parse_market_csv(spark, folder).where(F.col("Year").between(2010, 2019)).select(*MARKET_NAMES)
    expected = market.join(batch.select("Year", "Quarter").distinct(), ["Year", "Quarter"], "left_anti").select(
        *MARKET_NAMES
    ).unionByName(batch)
    got = ingest.replace_period_partitions(spark, folder)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_members_match_model(spark, case):
    folder, model = case
    got = {
        (r.drop_id, r.member_name): (r.n_bytes, r.is_csv, r.is_safe)
        for r in ingest.archive_members(spark, folder).collect()
    }
    assert got == model.members
    assert all(r.loadable == (r.is_csv and r.is_safe) for r in ingest.archive_members(spark, folder).collect())


def test_header_drift_matches_model(spark, case):
    folder, model = case
    got = {(r.drop_id, r.member_name): r for r in ingest.csv_header_drift(spark, folder).collect()}
    assert set(got) == set(model.headers)
    for key, header in model.headers.items():
        r = got[key]
        assert list(r.header) == header
        assert list(r.missing) == [n for n in MARKET_NAMES if n not in header]
        assert list(r.extra) == [n for n in header if n not in MARKET_NAMES]
        present = [n for n in header if n in MARKET_NAMES]
        assert r.same_order == (list(dict.fromkeys(present)) == [n for n in MARKET_NAMES if n in header])
        assert r.has_itinid == ("ItinID" in header)


def test_pending_periods_match_model(spark, case):
    folder, model = case
    covered = {
        (r["Year"], r["Quarter"]) for d, r in model.deliveries.items() if model.status[d] == "ok"
    }
    want = {
        (y, q, f"Origin_and_Destination_Survey_DB1BMarket_{y}_{q}.zip")
        for y, q in model.requested
        if (y, q) not in covered
    }
    got = {(r.year, r.quarter, r.archive_name) for r in ingest.pending_periods(spark, folder).collect()}
    assert got == want


def test_archives_to_graphs_builds_on_the_loaded_rows(spark, case):
    from skyroutes.operators.routes import RouteGraphs
    from skyroutes.sources.tables import SurveyTables

    folder, _ = case
    loaded = ingest.ingest_survey_archives(spark, folder)
    expected = RouteGraphs.from_tables(SurveyTables.load(spark, folder).with_market(loaded)).edge_rows()
    got = ingest.archives_to_route_graphs(spark, folder)
    assert got.columns == ["year", "carrier", "source_index", "target_index", "weight"]
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
