-- Bronze samples: renamed columns, running distance per car, and position by a plain band join.
WITH s AS (
  SELECT *, CASE WHEN lower(CAST(X AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE X END AS x_, CASE WHEN lower(CAST(Y AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Y END AS y_,
         CASE WHEN lower(CAST(Z AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Z END AS z_
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM car_telemetry WHERE SessionTime IS NOT NULL)
  WHERE rn = 1
), steps AS (
  SELECT *, CAST(round(1e9 * sqrt(coalesce(x_ - lag(x_) OVER w, 0) ^ 2 + coalesce(y_ - lag(y_) OVER w, 0) ^ 2
                 + coalesce(z_ - lag(z_) OVER w, 0) ^ 2)) AS BIGINT) AS step
  FROM s
  WINDOW w AS (PARTITION BY race_year, race_location, session_type, driver_code ORDER BY SessionTime, seq)
), d AS (
  SELECT *, 1e-9 * sum(step) OVER (PARTITION BY race_year, race_location, session_type, driver_code
                            ORDER BY SessionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS relative_distance
  FROM steps
), band AS (
  SELECT a.seq, b.driver_code AS other, max(b.relative_distance) AS best
  FROM d a JOIN d b
    ON a.race_year = b.race_year AND a.race_location = b.race_location AND a.session_type = b.session_type
   AND b.SessionTime BETWEEN a.SessionTime - 1000000 AND a.SessionTime + 1000000
  GROUP BY a.seq, b.driver_code
)
SELECT d.race_year, d.race_location, d.session_type, d.driver_code, d.seq, d.SessionTime AS session_time,
       d.x_ AS x, d.y_ AS y, d.z_ AS z, CASE WHEN lower(CAST(d.Speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE d.Speed END AS speed,
       CASE WHEN lower(CAST(d.RPM AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE d.RPM END AS rpm, d.nGear AS gear, d.DRS AS drs, d.Brake AS brake,
       d.relative_distance,
       CAST(1 + (SELECT count(*) FROM band WHERE band.seq = d.seq AND band.best > d.relative_distance) AS INTEGER)
         AS position
FROM d
