-- Calendar date of each race present in the telemetry.
SELECT r.race_year, r.race_location, r.session_type, c.race_date
FROM (SELECT DISTINCT race_year, race_location, session_type FROM car_telemetry) r
LEFT JOIN (SELECT DISTINCT race_year, race_location, race_date FROM race_calendar) c
  USING (race_year, race_location)
