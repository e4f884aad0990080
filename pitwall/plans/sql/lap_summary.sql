-- Per race: distinct (driver, lap) pairs, distinct drivers and the last lap number.
SELECT race_year, race_location, session_type,
       count(DISTINCT (Driver, LapNumber)) AS laps, count(DISTINCT Driver) AS drivers,
       max(LapNumber) AS last_lap
FROM lap_times WHERE LapNumber IS NOT NULL
GROUP BY race_year, race_location, session_type
