-- Each lap into the pits, with the values of the laps around it looked up one by one.
WITH laps AS (
  SELECT * EXCLUDE (n, Position), CASE WHEN CAST(Position AS VARCHAR) <> 'nan' THEN Position END AS Position FROM (
    SELECT *, row_number() OVER (
      PARTITION BY race_year, race_location, session_type, Driver, LapNumber ORDER BY received_seq DESC) AS n
    FROM season_laps WHERE LapNumber IS NOT NULL AND CAST(LapNumber AS VARCHAR) <> 'nan')
  WHERE n = 1
), normal AS (
  SELECT race_year, race_location, session_type, Driver, median(LapTime / 1e6) AS seconds
  FROM laps WHERE IsAccurate AND Deleted IS NOT TRUE AND LapTime IS NOT NULL GROUP BY ALL
)
SELECT l.race_year, l.race_location, l.session_type, l.Driver, l.LapNumber, n.seconds AS normal_lap_seconds,
       l.LapTime / 1e6 + a.LapTime / 1e6 - 2 * n.seconds AS seconds_lost, a.Position - b.Position AS places_lost,
       l.Compound AS compound_before, a.Compound AS compound_after
FROM laps l
LEFT JOIN normal n ON (n.race_year, n.race_location, n.session_type, n.Driver)
                    = (l.race_year, l.race_location, l.session_type, l.Driver)
LEFT JOIN laps a ON (a.race_year, a.race_location, a.session_type, a.Driver, a.LapNumber)
                  = (l.race_year, l.race_location, l.session_type, l.Driver, l.LapNumber + 1)
LEFT JOIN laps b ON (b.race_year, b.race_location, b.session_type, b.Driver, b.LapNumber)
                  = (l.race_year, l.race_location, l.session_type, l.Driver, l.LapNumber - 1)
WHERE l.PitInTime IS NOT NULL
