-- Samples after their race's earliest instant.
WITH s AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn
        FROM car_telemetry WHERE SessionTime IS NOT NULL)
  WHERE rn = 1
)
SELECT * FROM s
WHERE SessionTime > (SELECT min(SessionTime) FROM s m
                     WHERE m.race_year = s.race_year AND m.race_location = s.race_location
                       AND m.session_type = s.session_type)
