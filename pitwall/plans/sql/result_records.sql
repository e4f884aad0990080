-- Outgoing classification records, times in seconds.
SELECT received_seq, race_location AS grand_prix, session_type, DriverNumber AS driver_number,
       Abbreviation AS driver_code, FullName AS full_name, TeamName AS team_name,
       CASE WHEN lower(CAST(GridPosition AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE GridPosition END AS grid_position, ClassifiedPosition AS classified_position,
       CASE WHEN lower(CAST(Position AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Position END AS position, Q1 / 1e6 AS q1_time_seconds, Q2 / 1e6 AS q2_time_seconds,
       Q3 / 1e6 AS q3_time_seconds, Time / 1e6 AS time_seconds, Status AS status,
       CASE WHEN lower(CAST(Points AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Points END AS points
FROM session_results
