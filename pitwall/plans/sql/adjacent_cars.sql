-- Over silver rebuilt in SQL: band-join positions, ASOF laps, complete series, first instant trimmed.
WITH s AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime,
         CASE WHEN lower(CAST(X AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE X END AS x, CASE WHEN lower(CAST(Y AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Y END AS y,
         CASE WHEN lower(CAST(Z AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Z END AS z, CASE WHEN lower(CAST(Speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Speed END AS speed,
         nGear, Brake AS brake
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM car_telemetry
        WHERE SessionTime IS NOT NULL AND race_year IN (2024, 2025) AND session_type = 'R')
  WHERE rn = 1
), steps AS (
  SELECT *, CAST(round(1e9 * sqrt(coalesce(x - lag(x) OVER w, 0) ^ 2 + coalesce(y - lag(y) OVER w, 0) ^ 2
                 + coalesce(z - lag(z) OVER w, 0) ^ 2)) AS BIGINT) AS step,
         CASE WHEN nGear BETWEEN 0 AND 8 THEN nGear END AS ok_gear
  FROM s WINDOW w AS (PARTITION BY race_year, race_location, session_type, driver_code ORDER BY SessionTime, seq)
), d AS (
  SELECT *,
         1e-9 * sum(step) OVER (PARTITION BY race_year, race_location, session_type, driver_code
                         ORDER BY SessionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS relative_distance,
         CAST(coalesce(
           last_value(ok_gear IGNORE NULLS) OVER (PARTITION BY race_year, race_location, session_type, driver_code
               ORDER BY SessionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(ok_gear IGNORE NULLS) OVER (PARTITION BY race_year, race_location, session_type, driver_code
               ORDER BY SessionTime, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS INTEGER) AS gear
  FROM steps
), band AS (
  SELECT a.seq, b.driver_code AS other, max(b.relative_distance) AS best
  FROM d a JOIN d b
    ON a.race_year = b.race_year AND a.race_location = b.race_location AND a.session_type = b.session_type
   AND b.SessionTime BETWEEN a.SessionTime - 1000000 AND a.SessionTime + 1000000
  GROUP BY a.seq, b.driver_code
), bronze AS (
  SELECT d.*, CAST(1 + (SELECT count(*) FROM band WHERE band.seq = d.seq AND band.best > d.relative_distance)
                   AS INTEGER) AS position
  FROM d
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY race_year, race_location, session_type, Driver, LapNumber
                                 ORDER BY received_seq DESC) AS rn
    FROM lap_times WHERE LapNumber IS NOT NULL AND LapStartTime IS NOT NULL)
  WHERE rn = 1
), laps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY race_year, race_location, session_type, Driver, LapStartTime
                                 ORDER BY LapNumber DESC) AS rn2
    FROM latest)
  WHERE rn2 = 1
), kept AS (
  SELECT * FROM bronze b
  WHERE EXISTS (SELECT 1 FROM laps l WHERE l.race_year = b.race_year AND l.race_location = b.race_location
                  AND l.session_type = b.session_type AND l.Driver = b.driver_code)
    AND EXISTS (SELECT 1 FROM weather_samples w WHERE w.Time IS NOT NULL AND w.race_year = b.race_year
                  AND w.race_location = b.race_location AND w.session_type = b.session_type)
), aligned AS (
  SELECT k.*, l.LapNumber, l.Driver AS lap_driver, CASE WHEN lower(CAST(l.TyreLife AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE l.TyreLife END AS TyreLife,
         l.Compound, l.Team, l.TrackStatus
  FROM kept k ASOF LEFT JOIN laps l
    ON k.race_year = l.race_year AND k.race_location = l.race_location AND k.session_type = l.session_type
   AND k.driver_code = l.Driver AND k.SessionTime >= l.LapStartTime
), silver AS (
  SELECT a.*, a.SessionTime / 1e6 AS session_time
  FROM aligned a
  WHERE a.SessionTime > (SELECT min(a2.SessionTime) FROM aligned a2 WHERE a2.race_year = a.race_year
                           AND a2.race_location = a.race_location AND a2.session_type = a.session_type)
)
SELECT t.seq, t.driver_code, t.position, a.seq AS ahead_seq, a.driver_code AS ahead_driver,
  a.relative_distance AS ahead_distance, b.seq AS behind_seq, b.driver_code AS behind_driver,
  b.relative_distance AS behind_distance
FROM silver t
LEFT JOIN silver a ON a.race_year = t.race_year AND a.race_location = t.race_location AND a.session_type = t.session_type AND a.session_time = t.session_time AND a.position = t.position - 1
LEFT JOIN silver b ON b.race_year = t.race_year AND b.race_location = t.race_location AND b.session_type = t.session_type AND b.session_time = t.session_time AND b.position = t.position + 1
