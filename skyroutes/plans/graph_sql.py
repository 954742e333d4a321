"""Reference SQL (DuckDB dialect) stating what the route graph jobs return.

Each constant is a complete query over tables registered under their own names
(market_data, airport_codes, airlines).  Reverse removal is written as an
anti-join here, while the Spark jobs use a window, so the two check each other.
The default scope is year 2019 and carriers UA, WN, AA, DL, AS.
"""

from __future__ import annotations

# Shared definitions of the default graphs: records (m), active graphs (act),
# labels (lab), nodes (n), directed edges (e), kept links (k), counts (cnt).
GRAPH_BASE_SQL = """
WITH c AS (
  SELECT Code, Description FROM airlines WHERE Code IN ('UA', 'WN', 'AA', 'DL', 'AS')),
ap AS (
  SELECT airport_id, airport FROM airport_codes WHERE airport IS NOT NULL),
m AS (
  SELECT f.Year, f.OpCarrier, f.OriginAirportID, f.DestAirportID, c.Description,
         CASE WHEN isnan(f.MktMilesFlown) THEN NULL ELSE f.MktMilesFlown END AS miles,
         CASE WHEN isnan(f.MktFare) THEN NULL ELSE f.MktFare END AS fare
  FROM market_data f JOIN c ON f.OpCarrier = c.Code
  WHERE f.Year = 2019),
act AS (SELECT DISTINCT Year, OpCarrier FROM m),
lab AS (
  SELECT act.Year, act.OpCarrier, max(c.Description) AS airline
  FROM act JOIN c ON c.Code = act.OpCarrier GROUP BY 1, 2),
v AS (
  SELECT Year, OpCarrier, airport FROM m JOIN ap ON OriginAirportID = airport_id
  UNION
  SELECT Year, OpCarrier, airport FROM m JOIN ap ON DestAirportID = airport_id),
n AS (
  SELECT *, row_number() OVER (PARTITION BY Year, OpCarrier ORDER BY airport) - 1 AS idx FROM v),
e AS (
  SELECT Year, OpCarrier, Description, o.airport AS src, d.airport AS dst,
         avg(miles) AS miles, avg(fare) AS fare, count(*) AS n_records, count(miles) AS n_miles,
         count(CASE WHEN miles IS NOT NULL AND fare IS NOT NULL AND miles > 0 THEN 1 END) AS n_fpm,
         sum(CASE WHEN miles IS NOT NULL AND fare IS NOT NULL AND miles > 0 THEN fare END) AS fpm_fare,
         sum(CASE WHEN miles IS NOT NULL AND fare IS NOT NULL AND miles > 0 THEN miles END) AS fpm_miles
  FROM m JOIN ap o ON OriginAirportID = o.airport_id
         JOIN ap d ON DestAirportID = d.airport_id
  GROUP BY 1, 2, 3, 4, 5),
k AS (
  SELECT * FROM e WHERE NOT EXISTS (
    SELECT 1 FROM e r
    WHERE r.Year = e.Year AND r.OpCarrier = e.OpCarrier AND r.src = e.dst AND r.dst = e.src
      AND (r.src < e.src OR (r.src = e.src AND r.Description < e.Description)))),
ki AS (
  SELECT k.*, s.idx AS source_index, t.idx AS target_index
  FROM k JOIN n s ON s.Year = k.Year AND s.OpCarrier = k.OpCarrier AND s.airport = k.src
         JOIN n t ON t.Year = k.Year AND t.OpCarrier = k.OpCarrier AND t.airport = k.dst),
cnt AS (
  SELECT act.Year, act.OpCarrier,
         (SELECT count(*) FROM n WHERE n.Year = act.Year AND n.OpCarrier = act.OpCarrier) AS n_nodes,
         (SELECT count(*) FROM e WHERE e.Year = act.Year AND e.OpCarrier = act.OpCarrier) AS n_directed_edges,
         (SELECT count(*) FROM k WHERE k.Year = act.Year AND k.OpCarrier = act.OpCarrier) AS n_links
  FROM act),
attr AS (
  SELECT airport AS name, min(airport_id) AS node_id,
         arg_min(display_airport_name, airport_id) AS airport_name,
         arg_min(display_city_market_name_full, airport_id) AS city
  FROM airport_codes WHERE airport IS NOT NULL GROUP BY airport)
"""

ROUTE_GRAPH_EDGES_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, source_index, target_index,
       CAST(trunc(miles) AS BIGINT) AS weight
FROM ki
"""

GRAPH_NODES_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, airport AS name, idx AS index, 1 AS "group" FROM n
"""

ACTIVE_CARRIERS_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS operating_airline_code FROM act
"""

GRAPH_LABEL_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, airline FROM lab
"""

ENDPOINT_AIRPORTS_SQL = GRAPH_BASE_SQL + """
SELECT DISTINCT Year AS year, OpCarrier AS carrier, 'origin' AS role, airport
FROM m JOIN ap ON OriginAirportID = airport_id
UNION
SELECT DISTINCT Year, OpCarrier, 'destination', airport
FROM m JOIN ap ON DestAirportID = airport_id
"""

ROUTE_AVG_MILES_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, Description AS airline, src AS source, dst AS target,
       miles, n_records, n_miles
FROM e
"""

ROUTE_LINKS_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, Description AS airline, src AS source, dst AS target,
       miles AS value
FROM k
"""

ROUTE_FARE_LINKS_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, Description AS airline, src AS source, dst AS target,
       fare AS value
FROM k
"""

GRAPH_COUNTS_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, n_nodes, n_directed_edges, n_links FROM cnt
"""

EDGE_LINES_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, source_index, target_index,
       'edges.push_back(edge{' || source_index || ',' || target_index || ','
         || CAST(trunc(miles) AS BIGINT) || '});' AS line
FROM ki WHERE miles IS NOT NULL
"""

GRAPH_FILE_NAMES_SQL = GRAPH_BASE_SQL + """,
named AS (
  SELECT cnt.Year AS year, cnt.OpCarrier AS carrier,
         cnt.Year || '_' || translate(lab.airline, '/\\', '__') || '_' || n_nodes || '_'
           || n_directed_edges || '_miles.text' AS file_name
  FROM cnt JOIN lab ON lab.Year = cnt.Year AND lab.OpCarrier = cnt.OpCarrier)
SELECT year, carrier, file_name,
       count(*) OVER (PARTITION BY file_name) = 1 AS unique_name
FROM named
"""

ROUTE_GRAPHS_MILES_SQL = GRAPH_BASE_SQL + """,
body AS (
  SELECT Year, OpCarrier,
         string_agg('edges.push_back(edge{' || source_index || ',' || target_index || ','
                    || CAST(trunc(miles) AS BIGINT) || '});' || chr(10), ''
                    ORDER BY src, dst, Description) AS text
  FROM ki WHERE miles IS NOT NULL GROUP BY 1, 2)
SELECT cnt.Year AS year, cnt.OpCarrier AS carrier,
       cnt.Year || '_' || translate(lab.airline, '/\\', '__') || '_' || n_nodes || '_'
         || n_directed_edges || '_miles.text' AS file_name,
       chr(10) || coalesce(body.text, '') AS body
FROM cnt JOIN lab ON lab.Year = cnt.Year AND lab.OpCarrier = cnt.OpCarrier
LEFT JOIN body ON body.Year = cnt.Year AND body.OpCarrier = cnt.OpCarrier
"""

NODE_LABELS_SQL = GRAPH_BASE_SQL + """
SELECT n.Year AS year, n.OpCarrier AS carrier, n.airport AS name, n.idx AS index,
       coalesce(attr.airport_name, '') || '-' || coalesce(attr.city, '') AS label
FROM n LEFT JOIN attr ON attr.name = n.airport
"""

NODE_IDS_SQL = GRAPH_BASE_SQL + """
SELECT n.Year AS year, n.OpCarrier AS carrier, n.airport AS name, n.idx AS index, attr.node_id
FROM n LEFT JOIN attr ON attr.name = n.airport
"""

ENRICH_LINKS_SQL = GRAPH_BASE_SQL + """
SELECT k.Year AS year, k.OpCarrier AS carrier, k.Description AS airline, k.src AS source,
       k.dst AS target, k.miles AS value,
       s.node_id AS src_id, s.airport_name AS src_name, s.city AS src_city,
       t.node_id AS dst_id, t.airport_name AS dst_name, t.city AS dst_city
FROM k LEFT JOIN attr s ON s.name = k.src LEFT JOIN attr t ON t.name = k.dst
"""

FARE_PER_MILE_BY_ROUTE_SQL = GRAPH_BASE_SQL + """
SELECT Year AS year, OpCarrier AS carrier, Description AS airline, src AS source, dst AS target,
       n_fpm AS n_used, CASE WHEN n_fpm > 0 THEN fpm_fare / fpm_miles END AS fare_per_mile
FROM e
"""

AIRPORT_DEGREES_SQL = GRAPH_BASE_SQL + """,
ends AS (
  SELECT Year, OpCarrier, src AS name, 1 AS o, 0 AS i FROM k
  UNION ALL
  SELECT Year, OpCarrier, dst AS name, 0 AS o, 1 AS i FROM k),
d AS (SELECT Year, OpCarrier, name, sum(o) AS o, sum(i) AS i FROM ends GROUP BY 1, 2, 3)
SELECT n.Year AS year, n.OpCarrier AS carrier, n.airport AS name,
       coalesce(d.o, 0) AS out_degree, coalesce(d.i, 0) AS in_degree,
       coalesce(d.o, 0) + coalesce(d.i, 0) AS degree
FROM n LEFT JOIN d ON d.Year = n.Year AND d.OpCarrier = n.OpCarrier AND d.name = n.airport
"""

REACH_WITHIN_TWO_LINKS_SQL = GRAPH_BASE_SQL + """,
adj AS (
  SELECT DISTINCT Year, OpCarrier, src AS a, dst AS b FROM k WHERE src <> dst
  UNION
  SELECT DISTINCT Year, OpCarrier, dst, src FROM k WHERE src <> dst),
two AS (
  SELECT Year, OpCarrier, a, b FROM adj
  UNION
  SELECT x.Year, x.OpCarrier, x.a, y.b FROM adj x
  JOIN adj y ON y.Year = x.Year AND y.OpCarrier = x.OpCarrier AND y.a = x.b
  WHERE y.b <> x.a),
c1 AS (SELECT Year, OpCarrier, a, count(*) AS c FROM adj GROUP BY 1, 2, 3),
c2 AS (SELECT Year, OpCarrier, a, count(*) AS c FROM two GROUP BY 1, 2, 3)
SELECT n.Year AS year, n.OpCarrier AS carrier, n.airport AS name,
       coalesce(c1.c, 0) AS n_one, coalesce(c2.c, 0) AS n_two
FROM n
LEFT JOIN c1 ON c1.Year = n.Year AND c1.OpCarrier = n.OpCarrier AND c1.a = n.airport
LEFT JOIN c2 ON c2.Year = n.Year AND c2.OpCarrier = n.OpCarrier AND c2.a = n.airport
"""

CARRIER_ROUTE_OVERLAP_SQL = GRAPH_BASE_SQL + """,
pairs AS (SELECT DISTINCT Year, OpCarrier, least(src, dst) AS a, greatest(src, dst) AS b FROM k),
sizes AS (
  SELECT act.Year, act.OpCarrier, count(pairs.a) AS n
  FROM act LEFT JOIN pairs ON pairs.Year = act.Year AND pairs.OpCarrier = act.OpCarrier
  GROUP BY 1, 2),
shared AS (
  SELECT x.Year, x.OpCarrier AS ca, y.OpCarrier AS cb, count(*) AS n
  FROM pairs x JOIN pairs y ON x.Year = y.Year AND x.a = y.a AND x.b = y.b AND x.OpCarrier < y.OpCarrier
  GROUP BY 1, 2, 3)
SELECT sa.Year AS year, sa.OpCarrier AS carrier_a, sb.OpCarrier AS carrier_b, sa.n AS n_a, sb.n AS n_b,
       coalesce(shared.n, 0) AS n_shared,
       CASE WHEN sa.n + sb.n - coalesce(shared.n, 0) <> 0
            THEN coalesce(shared.n, 0) / (sa.n + sb.n - coalesce(shared.n, 0)) END AS jaccard
FROM sizes sa JOIN sizes sb ON sa.Year = sb.Year AND sa.OpCarrier < sb.OpCarrier
LEFT JOIN shared ON shared.Year = sa.Year AND shared.ca = sa.OpCarrier AND shared.cb = sb.OpCarrier
"""

TOP_HUB_AIRPORTS_SQL = AIRPORT_DEGREES_SQL.replace(
    "SELECT n.Year AS year, n.OpCarrier AS carrier, n.airport AS name,\n       coalesce(d.o, 0) AS out_degree",
    "SELECT * FROM (SELECT year, carrier, name, degree,\n"
    "       rank() OVER (PARTITION BY year, carrier ORDER BY degree DESC) AS rank FROM (\n"
    "SELECT n.Year AS year, n.OpCarrier AS carrier, n.airport AS name,\n       coalesce(d.o, 0) AS out_degree",
) + ")) WHERE rank <= 10\n"

MARKET_STAR_ROWS_SQL = """
SELECT f.MktID, f.Year AS year, f.Quarter AS quarter, f.OpCarrier AS carrier, a.Description AS airline,
       o.airport AS source, d.airport AS target,
       CASE WHEN isnan(f.MktMilesFlown) THEN NULL ELSE f.MktMilesFlown END AS miles,
       CASE WHEN isnan(f.MktFare) THEN NULL ELSE f.MktFare END AS fare
FROM market_data f
JOIN airlines a ON f.OpCarrier = a.Code
JOIN airport_codes o ON f.OriginAirportID = o.airport_id AND o.airport IS NOT NULL
JOIN airport_codes d ON f.DestAirportID = d.airport_id AND d.airport IS NOT NULL
"""


def _scoped(sql: str, years: str, carriers: str) -> str:
    return sql.replace("WHERE Code IN ('UA', 'WN', 'AA', 'DL', 'AS')", carriers).replace(
        "WHERE f.Year = 2019", years
    )


# Every survey year and every carrier code of the dimension.
ROUTE_GRAPHS_EVERY_YEAR_AND_CARRIER_SQL = _scoped(ROUTE_GRAPH_EDGES_SQL, "", "WHERE Code IS NOT NULL")

CARRIER_NETWORK_SUMMARY_SQL = _scoped(GRAPH_BASE_SQL, "", "WHERE Code IS NOT NULL") + """
SELECT cnt.Year AS year, cnt.OpCarrier AS carrier, cnt.n_nodes, cnt.n_links,
       (SELECT count(*) FROM k WHERE k.Year = cnt.Year AND k.OpCarrier = cnt.OpCarrier AND k.src = k.dst)
         AS n_self_loops,
       coalesce((SELECT sum(CAST(trunc(miles) AS BIGINT)) FROM k
                 WHERE k.Year = cnt.Year AND k.OpCarrier = cnt.OpCarrier), 0) AS total_weight,
       (SELECT max(CAST(trunc(miles) AS BIGINT)) FROM k
        WHERE k.Year = cnt.Year AND k.OpCarrier = cnt.OpCarrier) AS max_weight
FROM cnt
"""

ROUTE_CHANGES_YEAR_OVER_YEAR_SQL = _scoped(GRAPH_BASE_SQL, "", "WHERE Code IN ('UA', 'WN', 'AA', 'DL', 'AS')") + """,
years AS (SELECT DISTINCT Year FROM market_data),
pairs AS (SELECT DISTINCT Year, OpCarrier, least(src, dst) AS a, greatest(src, dst) AS b FROM k),
cand AS (
  SELECT DISTINCT x.OpCarrier, x.Year FROM (
    SELECT OpCarrier, Year FROM act UNION SELECT OpCarrier, Year + 1 FROM act) x
  WHERE x.Year IN (SELECT Year FROM years) AND x.Year - 1 IN (SELECT Year FROM years))
SELECT cand.OpCarrier AS carrier, cand.Year AS year,
  (SELECT count(*) FROM pairs p WHERE p.OpCarrier = cand.OpCarrier AND p.Year = cand.Year
     AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.OpCarrier = p.OpCarrier AND q.Year = p.Year - 1
                     AND q.a = p.a AND q.b = p.b)) AS n_added,
  (SELECT count(*) FROM pairs p WHERE p.OpCarrier = cand.OpCarrier AND p.Year = cand.Year - 1
     AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.OpCarrier = p.OpCarrier AND q.Year = p.Year + 1
                     AND q.a = p.a AND q.b = p.b)) AS n_dropped,
  (SELECT count(*) FROM pairs p WHERE p.OpCarrier = cand.OpCarrier AND p.Year = cand.Year
     AND EXISTS (SELECT 1 FROM pairs q WHERE q.OpCarrier = p.OpCarrier AND q.Year = p.Year - 1
                 AND q.a = p.a AND q.b = p.b)) AS n_kept
FROM cand
"""

# Quarterly graphs: the graph key gains Quarter, with quarters 1-4 of 2019.
QUARTERLY_ROUTE_GRAPHS_SQL = (
    ROUTE_GRAPH_EDGES_SQL.replace("f.Year, f.OpCarrier,", "f.Year, f.Quarter, f.OpCarrier,")
    .replace("WHERE f.Year = 2019", "WHERE f.Year = 2019 AND f.Quarter IN (1, 2, 3, 4)")
    .replace("SELECT DISTINCT Year, OpCarrier FROM m", "SELECT DISTINCT Year, Quarter, OpCarrier FROM m")
    .replace("SELECT Year, OpCarrier, airport FROM m", "SELECT Year, Quarter, OpCarrier, airport FROM m")
    .replace("PARTITION BY Year, OpCarrier ORDER BY airport", "PARTITION BY Year, Quarter, OpCarrier ORDER BY airport")
    .replace("SELECT Year, OpCarrier, Description, o.airport", "SELECT Year, Quarter, OpCarrier, Description, o.airport")
    .replace("GROUP BY 1, 2, 3, 4, 5)", "GROUP BY 1, 2, 3, 4, 5, 6)")
    .replace("WHERE r.Year = e.Year AND", "WHERE r.Year = e.Year AND r.Quarter = e.Quarter AND")
    .replace("s.Year = k.Year AND", "s.Year = k.Year AND s.Quarter = k.Quarter AND")
    .replace("t.Year = k.Year AND", "t.Year = k.Year AND t.Quarter = k.Quarter AND")
    .replace(
        "SELECT Year AS year, OpCarrier AS carrier, source_index",
        "SELECT Year AS year, Quarter AS quarter, OpCarrier AS carrier, source_index",
    )
)
