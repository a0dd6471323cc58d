"""DuckDB statements stating the air-network results; the test oracle for network jobs."""

PROPERTY_GRAPH_SQL = "SELECT * FROM routes"

DEGREES_SQL = """SELECT id, count(*) AS degree FROM (SELECT src AS id FROM routes UNION ALL SELECT dst FROM routes)
GROUP BY id"""

IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM routes GROUP BY dst"

OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM routes GROUP BY src"

IN_OUT_DEGREES_SQL = """SELECT i.id, i.in_degree, o.out_degree
FROM (SELECT dst AS id, count(*) AS in_degree FROM routes GROUP BY dst) i
JOIN (SELECT src AS id, count(*) AS out_degree FROM routes GROUP BY src) o ON i.id = o.id"""

TRANSFER_RATIOS_SQL = f"""SELECT id, in_degree, out_degree, in_degree / out_degree AS ratio,
       abs(in_degree / out_degree - 1) AS dist FROM ({IN_OUT_DEGREES_SQL})"""

GRAPH_SIZE_SQL = "SELECT (SELECT count(*) FROM airports) AS n_vertices, (SELECT count(*) FROM routes) AS n_edges"

SIMPLE_EDGES_CTE = """
e AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM routes
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    AND src IN (SELECT id FROM airports) AND dst IN (SELECT id FROM airports)
), tri AS (
  SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
  JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b
), tc AS (
  SELECT id, count(*) AS c FROM (SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY id
), deg AS (
  SELECT id, count(*) AS d FROM (SELECT a AS id FROM e UNION ALL SELECT b FROM e) GROUP BY id
)
"""

TRIANGLE_COUNTS_SQL = f"""WITH {SIMPLE_EDGES_CTE}
SELECT v.id, coalesce(tc.c, 0) AS count FROM (SELECT DISTINCT id FROM airports) v LEFT JOIN tc USING (id)"""

GLOBAL_TRIANGLE_COUNT_SQL = f"""WITH {SIMPLE_EDGES_CTE}
SELECT (SELECT count(*) FROM tri) AS n_triangles, (SELECT count(*) FROM e) AS n_edges"""

CLUSTERING_COEFFICIENT_SQL = f"""WITH {SIMPLE_EDGES_CTE}
SELECT v.id, coalesce(deg.d, 0) AS neighbours, coalesce(tc.c, 0) AS triangles,
       CASE WHEN coalesce(deg.d, 0) >= 2 THEN coalesce(tc.c, 0) / (deg.d * (deg.d - 1) / 2.0) END AS coefficient
FROM (SELECT DISTINCT id FROM airports) v LEFT JOIN deg USING (id) LEFT JOIN tc USING (id)"""

DEGREE_DISTRIBUTION_SQL = """WITH d AS (SELECT id, count(*) AS degree FROM
  (SELECT src AS id FROM routes UNION ALL SELECT dst FROM routes) WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(d.degree, 0) AS degree, count(*) AS n_airports FROM airports a LEFT JOIN d ON a.id = d.id GROUP BY 1"""

AIRLINE_NETWORK_SUMMARY_SQL = """SELECT airline, count(*) AS n_routes,
  (SELECT count(DISTINCT id) FROM (SELECT src AS id FROM routes r2 WHERE r2.airline = r.airline
                                   UNION ALL SELECT dst FROM routes r3 WHERE r3.airline = r.airline)) AS n_airports,
  count(DISTINCT CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN (src, dst) END) AS n_pairs,
  count(*) FILTER (WHERE codeshare = 'Y') AS n_codeshare
FROM routes r GROUP BY airline"""

RECIPROCAL_ROUTES_SQL = """WITH p AS (SELECT src, dst, count(*) AS n FROM routes
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY ALL)
SELECT p.src, p.dst, p.n AS n_forward, coalesce(q.n, 0) AS n_reverse, coalesce(q.n, 0) > 0 AS reciprocated
FROM p LEFT JOIN p q ON q.src = p.dst AND q.dst = p.src"""

ROUTE_DEDUP_SQL = "SELECT *, count(*) AS n_copies FROM routes GROUP BY ALL"

ROUTE_QUALITY_REPORT_SQL = """SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE src IS NULL) AS n_null_src, count(*) FILTER (WHERE dst IS NULL) AS n_null_dst,
  count(*) FILTER (WHERE src IS NOT NULL AND src NOT IN (SELECT id FROM airports)) AS n_dangling_src,
  count(*) FILTER (WHERE dst IS NOT NULL AND dst NOT IN (SELECT id FROM airports)) AS n_dangling_dst,
  count(*) FILTER (WHERE src = dst) AS n_self_loops,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)) AS n_repeated
FROM routes"""

DUPLICATE_AIRPORT_CODES_SQL = """SELECT iata, count(*) AS n_airports, list_sort(list(id)) AS ids
FROM airports WHERE iata IS NOT NULL GROUP BY iata HAVING count(*) >= 2"""

ROUTE_NETWORK_REPORT_SQL = f"""WITH {SIMPLE_EDGES_CTE}
, i AS (SELECT dst AS id, count(*) AS n FROM routes GROUP BY dst)
, o AS (SELECT src AS id, count(*) AS n FROM routes GROUP BY src)
SELECT a.id, coalesce(i.n, 0) + coalesce(o.n, 0) AS degree, coalesce(i.n, 0) AS in_degree,
       coalesce(o.n, 0) AS out_degree,
       CASE WHEN i.n >= 1 AND o.n >= 1 THEN i.n / o.n END AS ratio,
       CASE WHEN i.n >= 1 AND o.n >= 1 THEN abs(i.n / o.n - 1) END AS dist,
       coalesce(tc.c, 0) AS triangles
FROM airports a LEFT JOIN i ON a.id = i.id LEFT JOIN o ON a.id = o.id LEFT JOIN tc ON a.id = tc.id"""
