-- Current lap record per driver: greatest lap number, then the latest delivery.
SELECT race_year, race_location, session_type, Driver, LapNumber AS lap_number, received_seq,
       CASE WHEN lower(CAST(Position AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Position END AS position, Compound AS compound,
       LapTime / 1e6 AS lap_time_seconds, Deleted AS deleted
FROM (SELECT *, row_number() OVER (PARTITION BY race_year, race_location, session_type, Driver
                                   ORDER BY LapNumber DESC, received_seq DESC) AS rn
      FROM lap_times WHERE LapNumber IS NOT NULL)
WHERE rn = 1
