"""City pair fares and connecting airports against plain Python, on the tables and on odd rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from skyroutes.operators import passengers
from skyroutes.plans import analytics
from skyroutes.schemas import MARKET_SCHEMA
from tests.conftest import assert_same_rows


def usable(row, *numbers: str) -> bool:
    return row.OpCarrier is not None and all(row[n] is not None and not math.isnan(row[n]) for n in numbers) and row.Passengers > 0


def plain_fares(market: list, airports: list) -> list[tuple]:
    city = {r.airport_id: r.display_city_market_name_full for r in airports}
    sums: dict = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for r in {r.MktID: r for r in market if r.BulkFare == 0 and usable(r, "Passengers", "MktFare")}.values():
        a, b = city.get(r.OriginAirportID), city.get(r.DestAirportID)
        if a and b and a != b:
            total = sums[(r.Year, r.Quarter, *sorted((a, b), key=str.encode))][r.OpCarrier]
            total[0] += r.Passengers
            total[1] += r.Passengers * r.MktFare
    out = []
    for key, carriers in sums.items():
        n, paid = (sum(x[i] for x in carriers.values()) for i in (0, 1))
        top = min(carriers, key=lambda c: (-carriers[c][0], c))
        low = min(carriers, key=lambda c: (carriers[c][1] / carriers[c][0], c))
        out.append((*key, n, paid / n, top, carriers[top][0] / n, carriers[top][1] / carriers[top][0], low, carriers[low][1] / carriers[low][0]))
    return out


def plain_connections(market: list) -> list[tuple]:
    sums: dict = defaultdict(lambda: [0.0, 0.0])
    for r in {r.MktID: r for r in market if r.AirportGroup is not None and usable(r, "Passengers")}.values():
        stops = [s for s in r.AirportGroup.split(":") if s]
        for role, codes in enumerate((stops[1:-1], stops[:1] + stops[-1:])):
            for code in set(codes):
                sums[(r.Year, r.OpCarrier, code)][role] += r.Passengers
    return [(*key, c, n, c / (c + n)) for key, (c, n) in sums.items()]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, name):
    folder = f"{data_root}/{name}"
    market = spark.read.parquet(f"{folder}/market_data.parquet").collect()
    airports = spark.read.parquet(f"{folder}/airport_codes.parquet").collect()
    if len({r.airport_id for r in airports}) == len(airports):
        assert_same_rows(analytics.city_pair_fares(spark, folder).collect(), plain_fares(market, airports))
    assert_same_rows(analytics.connecting_airports(spark, folder).collect(), plain_connections(market))


def test_ties_and_odd_routes(spark):
    def row(key: int, **values) -> dict:
        base = {"MktID": key, "Year": 2015, "Quarter": 1, "OriginAirportID": 1, "DestAirportID": 2, "BulkFare": 0.0, "Passengers": 1.0, "MktFare": 10.0}
        return dict.fromkeys(MARKET_SCHEMA.fieldNames()) | base | values

    routes = ["A:B:C", "A::B:", "A:B:A", "A", "", ":", None, "a:A: A:A", ":".join(["Z", *["Q", "R"] * 40, "Y"]), "A:B:B:C"]
    rows = [row(i, OpCarrier="DL" if i % 2 else "AA", AirportGroup=r) for i, r in enumerate(routes)]
    rows += [rows[0], row(20, OpCarrier="UA", OriginAirportID=2, DestAirportID=1, MktFare=float("nan")), row(21, OpCarrier="UA", OriginAirportID=2, DestAirportID=1, Passengers=5.0)]
    rows += [row(22, OpCarrier="ZZ", BulkFare=1.0), row(23, OpCarrier="ZZ", Passengers=0.0), row(24, OpCarrier="ZZ", DestAirportID=3), row(25, OpCarrier="ZZ", DestAirportID=4)]
    market = spark.createDataFrame([tuple(r.values()) for r in rows], MARKET_SCHEMA)
    airports = spark.createDataFrame([(1, "Éa, XX"), (2, "Za, XX"), (3, None), (4, "Éa, XX")], "airport_id long, display_city_market_name_full string")
    fares = passengers.city_pair_fares(market, airports)
    assert_same_rows(fares.collect(), plain_fares(market.collect(), airports.collect()))
    assert [(r.top_carrier, r.low_carrier) for r in fares.collect()] == [("AA", "AA")]
    assert_same_rows(passengers.connecting_airports(market).collect(), plain_connections(market.collect()))
    assert passengers.city_pair_fares(market.limit(0), airports).collect() == passengers.connecting_airports(market.limit(0)).collect() == []
