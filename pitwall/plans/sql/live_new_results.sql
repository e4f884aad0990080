-- Each car's session result from its first delivery; later corrections are not sent.
SELECT race_year, race_location, session_type, DriverNumber, received_seq, Abbreviation AS driver_code,
       ClassifiedPosition AS classified_position, CASE WHEN lower(CAST(Position AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Position END AS position,
       Time / 1e6 AS time_seconds, Status AS status, CASE WHEN lower(CAST(Points AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Points END AS points
FROM (SELECT *, row_number() OVER (PARTITION BY race_year, race_location, session_type, DriverNumber
                                   ORDER BY received_seq) AS rn FROM session_results)
WHERE rn = 1
