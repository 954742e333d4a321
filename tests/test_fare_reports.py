"""Flown legs, carrier entries, the fare index and round trips against plain Python, on the tables and on odd rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from skyroutes.operators import fares, passengers
from skyroutes.schemas import MARKET_SCHEMA
from tests.conftest import assert_same_rows


def number(value) -> bool:
    return value is not None and not math.isnan(value)


def distinct(rows) -> list:
    return list({r.MktID: r for r in rows}.values())


def mean(pairs: list) -> float | None:
    """The mean of (value, weight) pairs."""
    weight = sum(w for _, w in pairs)
    return sum(v * w for v, w in pairs) / weight if weight else None


def plain_legs(market: list) -> list[tuple]:
    legs: dict = defaultdict(lambda: [0.0, 0.0, []])
    for r in distinct(market):
        if r.AirportGroup is None or r.OpCarrier is None or not number(r.Passengers) or r.Passengers <= 0:
            continue
        stops = [s for s in r.AirportGroup.split(":") if s]
        for leg in zip(stops, stops[1:]):
            total = legs[(r.Year, r.OpCarrier, *leg)]
            total[0] += r.Passengers
            if len(stops) == 2:
                total[1] += r.Passengers
                total[2] += [(r.MktMilesFlown, 1)] if number(r.MktMilesFlown) else []
    return [(*key, all_, local, mean(miles)) for key, (all_, local, miles) in legs.items()]


def plain_entries(market: list, airports: list) -> list[tuple]:
    city = {r.airport_id: r.display_city_market_name_full for r in airports}
    seen: dict = defaultdict(list)
    for r in distinct(market):
        a, b = city.get(r.OriginAirportID), city.get(r.DestAirportID)
        fine = r.BulkFare == 0 and r.OpCarrier is not None and number(r.MktFare) and number(r.Passengers) and r.Passengers > 0
        if fine and a is not None and b is not None and a != b and 1 <= r.Quarter <= 4:
            seen[tuple(sorted((a, b)))].append((4 * r.Year + r.Quarter, r.OpCarrier, r.MktFare, r.Passengers))
    periods = [x[0] for rows in seen.values() for x in rows]
    out = []
    for pair, rows in seen.items():
        held = {x[:2] for x in rows}
        for n, carrier in held:
            if any((n - k, carrier) in held for k in range(1, 5)) or min(periods) > n - 4 or max(periods) < n + 3:
                continue
            parts = ([x for x in rows if n - 4 <= x[0] < n],
                     [x for x in rows if n <= x[0] < n + 4 and x[1] == carrier],
                     [x for x in rows if n <= x[0] < n + 4 and x[1] != carrier])
            sums = [value for part in parts for value in (float(sum(x[3] for x in part)), mean([x[2:] for x in part]))]
            out.append((carrier, (n - 1) // 4, (n - 1) % 4 + 1, *pair, *sums))
    return out


def plain_index(market: list) -> list[tuple]:
    routes: dict = defaultdict(lambda: defaultdict(list))
    for r in distinct(market):
        if r.BulkFare == 0 and r.OpCarrier is not None and all(number(x) and 0 < x < math.inf for x in (r.MktFare, r.Passengers)):
            routes[(r.Year, r.Quarter, r.OpCarrier)][(r.OriginAirportID, r.DestAirportID)].append((r.MktFare, r.Passengers))
    out = []
    for (year, quarter, carrier), now in routes.items():
        before = routes.get((year - 1, quarter, carrier), {})
        both = [(mean(before[k]), sum(w for _, w in before[k]), mean(now[k]), sum(w for _, w in now[k])) for k in now if k in before]
        if both:
            early = sum(p1 * q0 for p0, q0, p1, q1 in both) / sum(p0 * q0 for p0, q0, p1, q1 in both)
            late = sum(p1 * q1 for p0, q0, p1, q1 in both) / sum(p0 * q1 for p0, q0, p1, q1 in both)
            means = [mean([x for rows in side.values() for x in rows]) for side in (now, before)]
            out.append((year, quarter, carrier, len(both), 100 * math.sqrt(early * late), 100 * means[0] / means[1]))
    return out


def plain_trips(market: list) -> list[tuple]:
    trips: dict = defaultdict(list)
    for r in sorted(distinct(market), key=lambda r: r.MktID):
        trips[r.ItinID].append(r)
    found: dict = defaultdict(lambda: ([], []))
    for rows in trips.values():
        ends = [(r.OriginAirportID, r.DestAirportID) for r in rows]
        if ends[0][0] == ends[0][1] or len(rows) > 2 or (len(rows) == 2 and ends[1] != ends[0][::-1]):
            continue
        if all(r.BulkFare == 0 and number(r.MktFare) for r in rows):
            found[(rows[0].Year, *sorted(ends[0]))][len(rows) - 1].append((sum(r.MktFare for r in rows), 1))
    out = []
    for key, (single, back) in found.items():
        one, two = mean(single), mean(back)
        out.append((*key, len(back), two, len(single), one, two / (2 * one) if one and two is not None else None))
    return out


def compare(market, airports) -> None:
    rows = market.collect()
    assert_same_rows(passengers.flown_leg_network(market).collect(), plain_legs(rows))
    assert_same_rows(passengers.carrier_entries(market, airports).collect(), plain_entries(rows, airports.collect()))
    assert_same_rows(fares.carrier_fare_index(market).collect(), plain_index(rows))
    assert_same_rows(fares.round_trip_fares(market).collect(), plain_trips(rows))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, name):
    airports = spark.read.parquet(f"{data_root}/{name}/airport_codes.parquet")
    compare(spark.read.parquet(f"{data_root}/{name}/market_data.parquet"), airports)


BASE = {"Year": 2015, "Quarter": 1, "OriginAirportID": 1, "DestAirportID": 2, "BulkFare": 0.0, "Passengers": 1.0, "MktFare": 10.0, "OpCarrier": "DL"}


def table(spark, rows: list[dict]):
    """Made-up market rows; MktID counts up and each row is an itinerary of its own unless given."""
    full = [dict.fromkeys(MARKET_SCHEMA.fieldNames()) | BASE | {"MktID": i, "ItinID": i} | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.values()) for r in full], MARKET_SCHEMA)


def test_odd_rows(spark):
    airports = spark.createDataFrame([(1, "Aa"), (2, "Bb"), (3, None)], "airport_id long, display_city_market_name_full string")
    nan, inf = float("nan"), float("inf")
    routes = ["A:B", "A::B:", "A:A", "A:B:A:B", "A", "", None, "a:B ", ":".join("XY" * 500)]
    rows = [{"AirportGroup": r, "MktMilesFlown": m} for r, m in zip(routes, [5.0, nan, None, 7.0, 1.0, 1.0, 1.0, None, 9.0])]
    rows += [{"Year": y, "Quarter": q, "OpCarrier": c} for y, q, c in [(2013, 1, "DL"), (2014, 4, "AA"), (2016, 1, "AA"), (2017, 1, "AA"), (2018, 4, "AA"), (2015, 5, "UA")]]
    rows += [{"MktFare": x, "Year": 2016} for x in (nan, inf, None, 0.0, -1.0)] + [{"Passengers": x} for x in (nan, None, 0.0)] + [{"BulkFare": x} for x in (nan, None, 1.0)]
    back = {"OriginAirportID": 2, "DestAirportID": 1}
    rows += [{"ItinID": 900}, {"ItinID": 900} | back, {"ItinID": 901}, {"ItinID": 901}, {"ItinID": 902} | back, {"ItinID": 902, "BulkFare": 1.0}]
    rows += [{"ItinID": 903}, {"ItinID": 903} | back, {"ItinID": 903}, {"DestAirportID": 1}, {"DestAirportID": 3, "MktFare": 0.0}]
    market = table(spark, rows)
    compare(market.where("MktFare is null or MktFare < double('inf') or isnan(MktFare)").unionByName(market.where("MktID % 2 = 0 and MktFare = 10")), airports)
    compare(market.limit(0), airports)


def test_doubled_fares_double_the_index(spark):
    early = [{"DestAirportID": d, "MktFare": 10.0 * d, "Passengers": float(d)} for d in (2, 3, 4)]
    late = [{"DestAirportID": d, "MktFare": 20.0 * d, "Passengers": 50.0 / d, "Year": 2016} for d in (2, 3, 4)]
    found = fares.carrier_fare_index(table(spark, early + late)).collect()
    assert [(r.year, r.n_routes, round(r.fare_index, 9)) for r in found] == [(2016, 3, 200.0)]
