-- Pairs of drivers whose order on a lap is the reverse of that on the lap before.
WITH laps AS (
  SELECT DISTINCT race_year, race_location, session_type, Driver, LapNumber, Position,
         PitInTime IS NOT NULL OR PitOutTime IS NOT NULL AS pits
  FROM season_laps l
  WHERE LapNumber IS NOT NULL AND received_seq = (
    SELECT max(received_seq) FROM season_laps m
    WHERE (m.race_year, m.race_location, m.session_type, m.Driver, m.LapNumber)
        = (l.race_year, l.race_location, l.session_type, l.Driver, l.LapNumber))
), placed AS (
  SELECT * FROM laps WHERE Position IS NOT NULL AND CAST(Position AS VARCHAR) <> 'nan'
)
SELECT race_year, race_location, session_type, a.LapNumber, a.Driver AS driver, b.Driver AS overtaken,
       a.pits OR b.pits OR a0.pits OR b0.pits AS in_pits
FROM placed a
JOIN placed b USING (race_year, race_location, session_type)
JOIN placed a0 USING (race_year, race_location, session_type)
JOIN placed b0 USING (race_year, race_location, session_type)
WHERE b.LapNumber = a.LapNumber AND a0.LapNumber = a.LapNumber - 1 AND b0.LapNumber = a.LapNumber - 1
  AND a0.Driver = a.Driver AND b0.Driver = b.Driver AND a0.Position > b0.Position AND a.Position < b.Position
