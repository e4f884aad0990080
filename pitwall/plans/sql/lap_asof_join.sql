-- Latest lap started at or before each sample, by DuckDB's ASOF join.
WITH s AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn
        FROM car_telemetry WHERE SessionTime IS NOT NULL)
  WHERE rn = 1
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
)
SELECT s.seq, s.race_year, s.race_location, s.session_type, s.driver_code,
       s.SessionTime AS session_time, l.LapNumber, l.DriverNumber,
       CASE WHEN lower(CAST(l.TyreLife AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE l.TyreLife END AS TyreLife,
       l.Compound, l.Team, l.TrackStatus
FROM s ASOF LEFT JOIN laps l
  ON s.race_year = l.race_year AND s.race_location = l.race_location
 AND s.session_type = l.session_type AND s.driver_code = l.Driver
 AND s.SessionTime >= l.LapStartTime
