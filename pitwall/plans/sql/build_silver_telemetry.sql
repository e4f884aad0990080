-- Silver rebuilt in SQL: band-join positions, ASOF laps, nearest weather (ties: earlier, then least values).
WITH s AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime,
         CASE WHEN lower(CAST(X AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE X END AS x, CASE WHEN lower(CAST(Y AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Y END AS y,
         CASE WHEN lower(CAST(Z AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Z END AS z, CASE WHEN lower(CAST(Speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Speed END AS speed,
         nGear, Brake AS brake, CASE WHEN lower(CAST(RPM AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE RPM END AS rpm, DRS AS drs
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
         l.Compound, l.Team, l.TrackStatus, l.DriverNumber
  FROM kept k ASOF LEFT JOIN laps l
    ON k.race_year = l.race_year AND k.race_location = l.race_location AND k.session_type = l.session_type
   AND k.driver_code = l.Driver AND k.SessionTime >= l.LapStartTime
), silver AS (
  SELECT a.*, a.SessionTime / 1e6 AS session_time
  FROM aligned a
  WHERE a.SessionTime > (SELECT min(a2.SessionTime) FROM aligned a2 WHERE a2.race_year = a.race_year
                           AND a2.race_location = a.race_location AND a2.session_type = a.session_type)
), wx AS (
  SELECT race_year, race_location, session_type, Time,
         CASE WHEN lower(CAST(AirTemp AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE AirTemp END AS AirTemp,
         CASE WHEN lower(CAST(Humidity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Humidity END AS Humidity,
         CASE WHEN lower(CAST(Pressure AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Pressure END AS Pressure,
         CASE WHEN lower(CAST(TrackTemp AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE TrackTemp END AS TrackTemp,
         CASE WHEN lower(CAST(WindSpeed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE WindSpeed END AS WindSpeed,
         WindDirection, Rainfall
  FROM weather_samples WHERE Time IS NOT NULL
), one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_year, race_location, session_type, Time
      ORDER BY AirTemp NULLS FIRST, Humidity NULLS FIRST, Pressure NULLS FIRST, TrackTemp NULLS FIRST,
               WindSpeed NULLS FIRST, WindDirection NULLS FIRST, Rainfall NULLS FIRST) AS rn
    FROM wx)
  WHERE rn = 1
), wb AS (
  SELECT s.seq, w.Time AS t_before FROM silver s ASOF LEFT JOIN one w
    ON s.race_year = w.race_year AND s.race_location = w.race_location
   AND s.session_type = w.session_type AND s.SessionTime >= w.Time
), wa AS (
  SELECT s.seq, w.Time AS t_after FROM silver s ASOF LEFT JOIN one w
    ON s.race_year = w.race_year AND s.race_location = w.race_location
   AND s.session_type = w.session_type AND s.SessionTime <= w.Time
), races AS (
  SELECT race_year, race_location, session_type,
         CAST(row_number() OVER (ORDER BY race_year, race_location, session_type) - 1 AS INTEGER) AS race_id
  FROM (SELECT DISTINCT race_year, race_location, session_type FROM kept)
), full_silver AS (
  SELECT s.*,
    CASE WHEN b.t_before IS NOT NULL AND s.SessionTime - b.t_before <= 60000000
              AND (a.t_after IS NULL OR s.SessionTime - b.t_before <= a.t_after - s.SessionTime) THEN b.t_before
         WHEN a.t_after IS NOT NULL AND a.t_after - s.SessionTime <= 60000000 THEN a.t_after END AS weather_time
  FROM silver s JOIN wb b USING (seq) JOIN wa a USING (seq)
), gold_silver AS (
  SELECT f.*, o.AirTemp, o.Humidity, o.Pressure, o.TrackTemp, o.WindSpeed, o.WindDirection, o.Rainfall,
         r.race_id, c.race_date
  FROM full_silver f
  LEFT JOIN one o ON o.race_year = f.race_year AND o.race_location = f.race_location
   AND o.session_type = f.session_type AND o.Time = f.weather_time
  JOIN races r ON r.race_year = f.race_year AND r.race_location = f.race_location AND r.session_type = f.session_type
  LEFT JOIN (SELECT DISTINCT race_year, race_location, race_date FROM race_calendar) c
    ON c.race_year = f.race_year AND c.race_location = f.race_location
)
SELECT race_year, race_location, session_type, driver_code, seq, session_time, x, y, z, speed, rpm,
  gear, drs, brake, relative_distance, position, LapNumber, DriverNumber, TyreLife, Compound, Team, TrackStatus,
  AirTemp, Humidity, Pressure, TrackTemp, WindSpeed, WindDirection, Rainfall, race_id, race_date
FROM gold_silver
