-- For each lap 1..N of a race, each started driver's greatest lap number so far.
WITH final AS (
  SELECT race_year, race_location, session_type, Driver, LapNumber,
         arg_max(CASE WHEN lower(CAST(Position AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Position END, received_seq) AS Position
  FROM lap_times WHERE LapNumber IS NOT NULL
  GROUP BY race_year, race_location, session_type, Driver, LapNumber
), races AS (
  SELECT race_year, race_location, session_type, max(LapNumber) AS n FROM final GROUP BY ALL
), grid AS (
  SELECT r.race_year, r.race_location, r.session_type, CAST(g.lap AS INTEGER) AS lap, d.Driver
  FROM races r, range(1, CAST(floor(r.n) AS BIGINT) + 1) g(lap),
       (SELECT DISTINCT race_year, race_location, session_type, Driver FROM final) d
  WHERE d.race_year = r.race_year AND d.race_location = r.race_location AND d.session_type = r.session_type
)
SELECT g.race_year, g.race_location, g.session_type, g.lap, g.Driver,
       f.LapNumber AS driver_lap, f.Position
FROM grid g
JOIN final f ON f.race_year = g.race_year AND f.race_location = g.race_location
            AND f.session_type = g.session_type AND f.Driver = g.Driver
            AND f.LapNumber = (SELECT max(f2.LapNumber) FROM final f2
                               WHERE f2.race_year = g.race_year AND f2.race_location = g.race_location
                                 AND f2.session_type = g.session_type AND f2.Driver = g.Driver
                                 AND f2.LapNumber <= g.lap)
