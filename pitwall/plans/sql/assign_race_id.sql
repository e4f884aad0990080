-- Races of the default scope with timed samples, numbered from 0 by year, then location, then session.
SELECT race_year, race_location, session_type,
       CAST(row_number() OVER (ORDER BY race_year, race_location, session_type) - 1 AS INTEGER) AS race_id
FROM (SELECT DISTINCT race_year, race_location, session_type FROM car_telemetry
      WHERE SessionTime IS NOT NULL AND race_year IN (2024, 2025) AND session_type = 'R')
