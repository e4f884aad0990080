WITH samples AS (
  SELECT DISTINCT ON (seq) race_year, race_location, session_type, driver_code, Speed,
         CAST(floor(X / 50) AS BIGINT) AS cell_x, CAST(floor(Y / 50) AS BIGINT) AS cell_y
  FROM car_telemetry WHERE isfinite(X) AND isfinite(Y) AND isfinite(Speed)
), means AS (
  SELECT race_year, race_location, session_type, cell_x, cell_y, driver_code,
         count(*) AS samples, avg(Speed) AS mean_speed
  FROM samples GROUP BY ALL
)
SELECT m.*, (SELECT max(mean_speed) FROM means b
             WHERE (b.race_year, b.race_location, b.session_type, b.cell_x, b.cell_y)
                 = (m.race_year, m.race_location, m.session_type, m.cell_x, m.cell_y)) AS best_speed
FROM means m
