-- Running position by a plain band join: each car's greatest distance within one second.
WITH s AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime,
         CASE WHEN lower(CAST(X AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE X END AS X,
         CASE WHEN lower(CAST(Y AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Y END AS Y,
         CASE WHEN lower(CAST(Z AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Z END AS Z
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn
        FROM car_telemetry WHERE SessionTime IS NOT NULL)
  WHERE rn = 1
), steps AS (
  SELECT *, CAST(round(1e9 * sqrt(coalesce(X - lag(X) OVER w, 0) ^ 2 + coalesce(Y - lag(Y) OVER w, 0) ^ 2
                 + coalesce(Z - lag(Z) OVER w, 0) ^ 2)) AS BIGINT) AS step
  FROM s
  WINDOW w AS (PARTITION BY race_year, race_location, session_type, driver_code ORDER BY SessionTime, seq)
), d AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime,
         1e-9 * sum(step) OVER (PARTITION BY race_year, race_location, session_type, driver_code
                         ORDER BY SessionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS relative_distance
  FROM steps
), band AS (
  SELECT a.seq, b.driver_code AS other, max(b.relative_distance) AS best
  FROM d a JOIN d b
    ON a.race_year = b.race_year AND a.race_location = b.race_location
   AND a.session_type = b.session_type
   AND b.SessionTime >= a.SessionTime - 1000000 AND b.SessionTime <= a.SessionTime + 1000000
  GROUP BY a.seq, b.driver_code
)
SELECT d.seq, d.race_year, d.race_location, d.session_type, d.driver_code,
       d.SessionTime AS session_time, d.relative_distance,
       CAST(1 + count(*) FILTER (WHERE band.best > d.relative_distance) AS INTEGER) AS position
FROM d JOIN band ON band.seq = d.seq
GROUP BY ALL
