-- Distance travelled per sample: running sum of 3-D steps, NULL axis differences as 0.
WITH s AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime,
         CASE WHEN lower(CAST(X AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE X END AS X,
         CASE WHEN lower(CAST(Y AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Y END AS Y,
         CASE WHEN lower(CAST(Z AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Z END AS Z
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn
        FROM car_telemetry WHERE SessionTime IS NOT NULL)
  WHERE rn = 1
), steps AS (
  SELECT *, CAST(round(1e9 * sqrt(coalesce(X - lag(X) OVER w, 0) ^ 2 + coalesce(Y - lag(Y) OVER w, 0) ^ 2
                 + coalesce(Z - lag(Z) OVER w, 0) ^ 2)) AS BIGINT) AS step
  FROM s
  WINDOW w AS (PARTITION BY race_year, race_location, session_type, driver_code ORDER BY SessionTime, seq)
)
SELECT seq, race_year, race_location, session_type, driver_code,
       1e-9 * sum(step) OVER (PARTITION BY race_year, race_location, session_type, driver_code
                       ORDER BY SessionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS relative_distance
FROM steps
