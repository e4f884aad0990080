-- A place is one more than the number of those who are strictly better.
WITH final AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY race_year, race_location, session_type, Abbreviation ORDER BY received_seq DESC) AS n
    FROM session_results)
  WHERE n = 1
), named AS (
  SELECT *, 'driver' AS competition, Abbreviation AS name FROM final
  UNION ALL SELECT *, 'team', TeamName FROM final WHERE TeamName IS NOT NULL
), totals AS (
  SELECT race_year, competition, name,
         round(sum(CASE WHEN CAST(Points AS VARCHAR) = 'nan' THEN 0 ELSE coalesce(Points, 0) END), 2) AS points,
         count(*) FILTER (WHERE session_type = 'R' AND ClassifiedPosition = '1') AS wins,
         count(*) FILTER (WHERE session_type = 'R' AND ClassifiedPosition = '2') AS seconds,
         count(*) FILTER (WHERE session_type = 'R' AND ClassifiedPosition = '3') AS thirds,
         count(*) AS results
  FROM named GROUP BY race_year, competition, name
)
SELECT race_year, competition, name,
       (SELECT count(*) + 1 FROM totals b WHERE b.race_year = t.race_year AND b.competition = t.competition
          AND (b.points, b.wins, b.seconds, b.thirds) > (t.points, t.wins, t.seconds, t.thirds)) AS place,
       points, wins, seconds, thirds, results
FROM totals t
