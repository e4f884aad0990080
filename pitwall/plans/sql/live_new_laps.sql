-- Each driver's lap from its first delivery (smallest delivery sequence); rows without a lap number are dropped.
SELECT race_year, race_location, session_type, Driver, LapNumber,
       min(received_seq) AS received_seq,
       arg_min(LapTime / 1e6, received_seq) AS lap_time_seconds,
       arg_min(Deleted, received_seq) AS deleted,
       arg_min(CASE WHEN lower(CAST(Position AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Position END, received_seq) AS position
FROM lap_times WHERE LapNumber IS NOT NULL
GROUP BY race_year, race_location, session_type, Driver, LapNumber
