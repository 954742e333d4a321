"""Copies of market rows are counted without grouping by every column."""

from __future__ import annotations

from skyroutes.operators.quality import market_exact_duplicates
from skyroutes.schemas import MARKET_SCHEMA


def test_copies_are_told_apart_by_all_columns_but_grouped_by_few(spark, capsys):
    def row(**values):
        return tuple(values.get(name) for name in MARKET_SCHEMA.fieldNames())

    nan = float("nan")
    rows = [row(MktID=1, MktFare=nan), row(MktID=1, MktFare=nan), row(MktID=1), row(MktID=2, Origin="A"), row(MktID=2, Dest="A"), row(), row()]
    found = market_exact_duplicates(spark.createDataFrame(rows, MARKET_SCHEMA))
    assert sorted(((r.MktID, r.n_copies) for r in found.collect()), key=str) == [(1, 2), (None, 2)]
    found.explain()
    exchange = next(line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line)
    assert "AirportGroup" not in exchange
