"""DuckDB statements stating the flight-delay results; the test oracle for flight jobs."""

CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) AS rn FROM flights) WHERE rn = 1
)
"""

DEPARTURES_BY_DELAY_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur WHERE source = 'VQX'"

DELAYED_DEPARTURES_SQL = f"""WITH {CURRENT_CTE}
SELECT flight_id, source, dest, dep_delay FROM cur WHERE source = 'KZD' AND dep_delay > 10"""

ITINERARY_LEGS_SQL = f"""WITH {CURRENT_CTE}
SELECT * FROM cur WHERE (source = 'VQX' AND dest = 'JRB') OR (source = 'JRB' AND dest = 'KZD')"""

EARLY_LEGS_SQL = f"""WITH {CURRENT_CTE}
SELECT * FROM cur WHERE ((source = 'VQX' AND dest = 'JRB') OR (source = 'JRB' AND dest = 'KZD')) AND dep_delay < -5"""

DESTINATIONS_SQL = "SELECT DISTINCT dest FROM flights WHERE source = 'VQX'"

TWO_HOP_PATHS_SQL = f"""WITH {CURRENT_CTE}
SELECT a.flight_id AS first_flight_id, b.flight_id AS second_flight_id, a.dep_delay AS first_delay,
       b.dep_delay AS second_delay, a.dep_time AS first_dep_time, b.dep_time AS second_dep_time
FROM cur a JOIN cur b ON a.dest = b.source
WHERE a.source = 'VQX' AND a.dest = 'JRB' AND b.source = 'JRB' AND b.dest = 'KZD'"""

FEASIBLE_CONNECTIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT 'VQX' AS origin, a.dest AS via, 'KZD' AS destination, a.flight_id AS first_flight_id,
       b.flight_id AS second_flight_id,
       CAST(floor((epoch_us(b.dep_time) - epoch_us(a.dep_time)) / 60000000.0) AS BIGINT) AS wait_minutes
FROM cur a JOIN cur b ON a.dest = b.source AND a.carrier = b.carrier
WHERE a.source = 'VQX' AND b.dest = 'KZD'
  AND epoch_us(b.dep_time) - epoch_us(a.dep_time) BETWEEN 2700000000::BIGINT AND 10800000000::BIGINT"""

DELAY_STATS_BY_ORIGIN_SQL = f"""WITH {CURRENT_CTE}
SELECT source, count(*) AS n_flights, count(dep_delay) AS n_with_delay, avg(dep_delay) AS avg_delay,
       max(dep_delay) AS max_delay, avg(dep_del15) AS share_del15
FROM cur GROUP BY source"""

ON_TIME_BY_CARRIER_MONTH_SQL = f"""WITH {CURRENT_CTE}
SELECT carrier, CAST(date_trunc('month', dep_time AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_flights,
       count(dep_delay) AS n_known,
       avg(CASE WHEN dep_delay IS NULL THEN NULL WHEN dep_delay < 15 THEN 1.0 ELSE 0.0 END) AS on_time_share
FROM cur GROUP BY ALL"""

BUSIEST_AIRPORT_PAIRS_SQL = f"""WITH {CURRENT_CTE}
, c AS (SELECT source, dest, count(*) AS n_flights FROM cur GROUP BY ALL)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, source, dest) AS INT) AS rank,
                      source, dest, n_flights FROM c) WHERE rank <= 20"""

WORST_DELAYS_PER_ORIGIN_DAY_SQL = f"""WITH {CURRENT_CTE}
, d AS (SELECT source, CAST(dep_time AT TIME ZONE 'UTC' AS DATE) AS day, flight_id, dep_delay
        FROM cur WHERE dep_delay IS NOT NULL)
SELECT * FROM (SELECT source, day,
                      CAST(row_number() OVER (PARTITION BY source, day ORDER BY dep_delay DESC, flight_id) AS INT) AS rank,
                      flight_id, dep_delay FROM d) WHERE rank <= 3"""

UNKNOWN_FLIGHT_CODES_SQL = """WITH known AS (SELECT iata AS code FROM airports WHERE iata IS NOT NULL
                                UNION SELECT icao FROM airports WHERE icao IS NOT NULL),
ends AS (SELECT source AS code, 1 AS s, 0 AS d FROM flights UNION ALL SELECT dest, 0, 1 FROM flights)
SELECT code, sum(s)::BIGINT AS n_as_source, sum(d)::BIGINT AS n_as_dest FROM ends
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM known) GROUP BY code"""

FLIGHT_DELAY_REPORT_SQL = f"""WITH {CURRENT_CTE}
SELECT 'departures' AS query, flight_id, source, dest, dep_delay FROM cur WHERE source = 'VQX'
UNION ALL SELECT 'delayed', flight_id, source, dest, dep_delay FROM cur WHERE source = 'KZD' AND dep_delay > 10
UNION ALL SELECT 'legs', flight_id, source, dest, dep_delay FROM cur
  WHERE (source = 'VQX' AND dest = 'JRB') OR (source = 'JRB' AND dest = 'KZD')
UNION ALL SELECT 'early_legs', flight_id, source, dest, dep_delay FROM cur
  WHERE ((source = 'VQX' AND dest = 'JRB') OR (source = 'JRB' AND dest = 'KZD')) AND dep_delay < -5
UNION ALL SELECT DISTINCT 'destinations', NULL, NULL, dest, NULL FROM flights WHERE source = 'VQX'"""

FLIGHTS_CURRENT_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"

CARRIER_DELAY_SUMMARY_SQL = f"""WITH {CURRENT_CTE}
, s AS (SELECT carrier, count(*) AS n_flights, count(dep_del15) AS n_known, avg(dep_del15) AS share_del15,
               avg(dep_delay) AS avg_delay FROM cur GROUP BY carrier)
SELECT *, CAST(row_number() OVER (ORDER BY share_del15 ASC NULLS LAST, carrier) AS INT) AS punctuality_rank FROM s"""

NEXT_ONWARD_FLIGHT_SQL = f"""WITH {CURRENT_CTE}
, pairs AS (
  SELECT a.flight_id AS first_flight_id, a.dep_time AS first_dep_time, b.flight_id AS onward_flight_id, b.dep_time AS onward_dep_time,
         row_number() OVER (PARTITION BY a.flight_id ORDER BY b.dep_time, b.flight_id) AS rn
  FROM (SELECT * FROM cur WHERE source = 'VQX' AND dest = 'JRB') a
  LEFT JOIN (SELECT * FROM cur WHERE source = 'JRB' AND dest = 'KZD') b ON b.dep_time >= a.dep_time + INTERVAL 45 MINUTE)
SELECT first_flight_id, first_dep_time, onward_flight_id, onward_dep_time,
       CAST(floor((epoch_us(onward_dep_time) - epoch_us(first_dep_time)) / 60000000.0) AS BIGINT) AS wait_minutes
FROM pairs WHERE rn = 1"""

DEPARTURES_BY_CARRIER_HOUR_SQL = f"""WITH {CURRENT_CTE}
, s AS (SELECT carrier, CAST(hour(dep_time AT TIME ZONE 'UTC') AS INT) AS hour, count(*) AS n_flights, count(dep_del15) AS n_known,
               avg(CASE WHEN dep_del15 = 1 THEN 1.0 WHEN dep_del15 IS NOT NULL THEN 0.0 END) AS delayed_share
        FROM cur GROUP BY ALL)
SELECT *, CASE WHEN delayed_share IS NOT NULL THEN
            (SELECT count(*) + 1 FROM s o WHERE o.hour = s.hour AND o.delayed_share < s.delayed_share) END AS punctuality_rank,
       (SELECT sum(n_flights) FROM s o WHERE o.hour = s.hour) AS hour_flights FROM s"""

DELAY_AGAINST_TREND_SQL = f"""WITH {CURRENT_CTE}
, f AS (SELECT source, CAST(dep_time AT TIME ZONE 'UTC' AS DATE) AS day, dep_delay FROM cur WHERE dep_delay IS NOT NULL)
, d AS (SELECT source, day, count(*) AS n_flights, avg(dep_delay) AS avg_delay FROM f GROUP BY ALL)
SELECT d.source, d.day, any_value(d.n_flights), any_value(d.avg_delay), count(f.dep_delay) AS n_trend, avg(f.dep_delay) AS trend_delay,
       any_value(d.avg_delay) - avg(f.dep_delay) AS excess_delay
FROM d LEFT JOIN f ON f.source = d.source AND f.day BETWEEN d.day - 28 AND d.day - 1 GROUP BY d.source, d.day"""

AIRPORT_SCORECARD_SQL = f"""WITH {CURRENT_CTE}
, a AS (SELECT id, coalesce(iata, icao) AS code FROM airports)
SELECT id, code, code IS NOT NULL AND (SELECT count(*) FROM a o WHERE o.code = a.code) > 1 AS shared_code,
       (SELECT count(*) FROM routes WHERE src = a.id) AS out_degree, (SELECT count(*) FROM routes WHERE dst = a.id) AS in_degree,
       (SELECT count(*) FROM cur WHERE source = a.code) AS n_departures, (SELECT count(*) FROM cur WHERE dest = a.code) AS n_arrivals,
       (SELECT avg(dep_delay) FROM cur WHERE source = a.code) AS avg_dep_delay,
       (SELECT avg(dep_del15) FROM cur WHERE source = a.code) AS share_del15 FROM a"""

SCHEDULE_RECONCILIATION_SQL = f"""WITH {CURRENT_CTE}
, r AS (SELECT airline, source_airport AS source, destination_airport AS dest,
               count(*) FILTER (codeshare IS DISTINCT FROM 'Y') = 0 AS codeshare_only FROM routes GROUP BY ALL)
, f AS (SELECT carrier AS airline, source, dest, count(*) AS n FROM cur GROUP BY ALL)
SELECT airline, source, dest, CASE WHEN n IS NULL THEN 'not_flown' WHEN codeshare_only IS NULL THEN 'not_listed' ELSE 'flown' END AS status,
       coalesce(n, 0) AS n_flights, codeshare_only FROM r FULL JOIN f USING (airline, source, dest)"""

FLIGHT_HISTORY_SQL = """WITH d AS (SELECT DISTINCT * FROM flights)
, v AS (SELECT *, lag(loaded_at) OVER w IS NULL OR
               lag(struct_pack(carrier, src, source, dst, dest, dep_delay, dep_delay_new, dep_del15, dep_time)) OVER w
               IS DISTINCT FROM struct_pack(carrier, src, source, dst, dest, dep_delay, dep_delay_new, dep_del15, dep_time) AS is_new
        FROM d WINDOW w AS (PARTITION BY flight_id ORDER BY loaded_at))
SELECT flight_id, CAST(row_number() OVER w AS INT) AS version, carrier, src, source, dst, dest, dep_delay, dep_delay_new, dep_del15,
       dep_time, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM v WHERE is_new WINDOW w AS (PARTITION BY flight_id ORDER BY loaded_at)"""

ALTERNATE_AIRPORTS_SQL = """WITH a AS (SELECT id, radians(latitude) AS lat, radians(longitude) AS lon FROM airports
  WHERE type = 'airport' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
, p AS (SELECT a.id, b.id AS alternate_id, 2 * 6371.0 * asin(sqrt(least(1.0, sin((b.lat - a.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km FROM a JOIN a b ON a.id <> b.id)
, r AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_km, alternate_id) AS INT) AS rank, alternate_id, distance_km FROM p)
SELECT * FROM r WHERE rank <= 3"""
