"""Reference SQL (DuckDB dialect) for the validation jobs over market_data,
airport_codes and airlines registered under their own names."""

from __future__ import annotations

_MARKET_COLUMNS = (
    "ItinID, MktID, MktCoupons, Year, Quarter, OriginAirportID, Origin, OriginState, DestAirportID, "
    "Dest, DestState, AirportGroup, TkCarrierChange, TkCarrier, OpCarrierChange, RPCarrier, OpCarrier, "
    "BulkFare, Passengers, MktFare, MktDistance, MktMilesFlown, NonStopMiles, ItinGeoType, MktGeoType"
)

MARKET_EXACT_DUPLICATES_SQL = f"""
SELECT MktID, ItinID, Year, Quarter, count(*) AS n_copies
FROM market_data
GROUP BY {_MARKET_COLUMNS}
HAVING count(*) > 1
"""

MARKET_QUALITY_BY_PERIOD_SQL = f"""
WITH known_ap AS (SELECT DISTINCT airport_id FROM airport_codes WHERE airport IS NOT NULL),
known_c AS (SELECT DISTINCT Code FROM airlines WHERE Code IS NOT NULL),
distinct_rows AS (
  SELECT Year, Quarter, count(*) AS n FROM (SELECT DISTINCT {_MARKET_COLUMNS} FROM market_data)
  GROUP BY 1, 2)
SELECT f.Year, f.Quarter, count(*) AS n_rows,
       count(*) FILTER (WHERE f.MktMilesFlown IS NULL OR isnan(f.MktMilesFlown)) AS n_null_miles,
       count(*) FILTER (WHERE f.MktFare IS NULL OR isnan(f.MktFare)) AS n_null_fare,
       count(*) FILTER (WHERE f.OriginAirportID NOT IN (SELECT airport_id FROM known_ap)) AS n_unknown_origin,
       count(*) FILTER (WHERE f.DestAirportID NOT IN (SELECT airport_id FROM known_ap)) AS n_unknown_dest,
       count(*) FILTER (WHERE f.OpCarrier IS NULL OR f.OpCarrier NOT IN (SELECT Code FROM known_c))
         AS n_unknown_carrier,
       count(*) FILTER (WHERE f.OriginAirportID = f.DestAirportID) AS n_self_loops,
       count(*) - any_value(d.n) AS n_repeated
FROM market_data f JOIN distinct_rows d ON d.Year = f.Year AND d.Quarter = f.Quarter
GROUP BY 1, 2
"""

UNRESOLVED_AIRPORT_IDS_SQL = """
WITH known AS (SELECT airport_id FROM airport_codes WHERE airport IS NOT NULL),
used AS (
  SELECT OriginAirportID AS airport_id, 1 AS o, 0 AS d FROM market_data
  UNION ALL
  SELECT DestAirportID, 0, 1 FROM market_data)
SELECT airport_id, sum(o) AS n_origin, sum(d) AS n_dest
FROM used WHERE airport_id NOT IN (SELECT airport_id FROM known)
GROUP BY 1
"""

UNKNOWN_CARRIER_CODES_SQL = """
SELECT OpCarrier AS op_carrier, count(*) AS n_rows
FROM market_data
WHERE OpCarrier IS NULL OR OpCarrier NOT IN (SELECT Code FROM airlines WHERE Code IS NOT NULL)
GROUP BY 1
"""

AIRPORT_CODE_CONFLICTS_SQL = """
SELECT airport, list(airport_id ORDER BY airport_id) AS airport_ids, count(*) AS n_ids
FROM airport_codes
GROUP BY airport
HAVING count(*) > 1 OR airport IS NULL
"""

CARRIER_DESCRIPTION_CONFLICTS_SQL = """
SELECT Code, list(DISTINCT Description ORDER BY Description) FILTER (WHERE Description IS NOT NULL) AS descriptions,
       count(*) AS n_rows
FROM airlines
GROUP BY Code
HAVING count(*) > 1
"""
