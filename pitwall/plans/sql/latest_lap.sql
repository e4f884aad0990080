-- Each driver's row with the greatest lap number, then the greatest delivery sequence.
SELECT race_year, race_location, session_type, Driver, LapNumber, received_seq,
       CASE WHEN lower(CAST(Position AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Position END AS Position, Compound, LapTime, Deleted
FROM (
  SELECT *, row_number() OVER (PARTITION BY race_year, race_location, session_type, Driver
                               ORDER BY LapNumber DESC, received_seq DESC) AS rn
  FROM lap_times WHERE LapNumber IS NOT NULL
) WHERE rn = 1
