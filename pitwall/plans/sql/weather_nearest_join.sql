-- Nearest weather reading within 60 s: the closer of the ASOF readings before and after;
-- equal gaps take the earlier one.  Among readings sharing a time, the least by value order.
WITH s AS (
  SELECT seq, race_year, race_location, session_type, SessionTime
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn
        FROM car_telemetry WHERE SessionTime IS NOT NULL)
  WHERE rn = 1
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
), before AS (
  SELECT s.seq, w.Time AS t_before
  FROM s ASOF LEFT JOIN one w
    ON s.race_year = w.race_year AND s.race_location = w.race_location
   AND s.session_type = w.session_type AND s.SessionTime >= w.Time
), after AS (
  SELECT s.seq, w.Time AS t_after
  FROM s ASOF LEFT JOIN one w
    ON s.race_year = w.race_year AND s.race_location = w.race_location
   AND s.session_type = w.session_type AND s.SessionTime <= w.Time
), pick AS (
  SELECT s.*,
    CASE
      WHEN b.t_before IS NOT NULL AND s.SessionTime - b.t_before <= 60000000
           AND (a.t_after IS NULL OR s.SessionTime - b.t_before <= a.t_after - s.SessionTime) THEN b.t_before
      WHEN a.t_after IS NOT NULL AND a.t_after - s.SessionTime <= 60000000 THEN a.t_after
    END AS weather_time
  FROM s JOIN before b USING (seq) JOIN after a USING (seq)
)
SELECT p.seq, p.race_year, p.race_location, p.session_type, p.SessionTime AS session_time,
       p.weather_time, o.AirTemp, o.Humidity, o.Pressure, o.TrackTemp, o.WindSpeed,
       o.WindDirection, o.Rainfall
FROM pick p LEFT JOIN one o
  ON o.race_year = p.race_year AND o.race_location = p.race_location
 AND o.session_type = p.session_type AND o.Time = p.weather_time
