-- Races of the default scope that silver leaves out: no usable weather first, else no usable laps.
SELECT * FROM (
  SELECT r.race_year, r.race_location, r.session_type,
         CASE WHEN NOT EXISTS (SELECT 1 FROM weather_samples w WHERE w.Time IS NOT NULL AND w.race_year = r.race_year
                                 AND w.race_location = r.race_location AND w.session_type = r.session_type)
              THEN 'no usable weather'
              WHEN NOT EXISTS (SELECT 1 FROM lap_times l WHERE l.LapNumber IS NOT NULL AND l.LapStartTime IS NOT NULL
                                 AND l.race_year = r.race_year AND l.race_location = r.race_location
                                 AND l.session_type = r.session_type)
              THEN 'no usable laps' END AS reason
  FROM (SELECT DISTINCT race_year, race_location, session_type FROM car_telemetry
        WHERE SessionTime IS NOT NULL AND race_year IN (2024, 2025) AND session_type = 'R') r
) WHERE reason IS NOT NULL
