WITH numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY race_year, race_location, session_type, Driver, LapNumber ORDER BY received_seq DESC) AS n
  FROM lap_times
  WHERE LapNumber IS NOT NULL AND CAST(LapNumber AS VARCHAR) <> 'nan'
), laps AS (
  SELECT *, CASE WHEN IsAccurate AND Deleted IS NOT TRUE AND CAST(TyreLife AS VARCHAR) <> 'nan'
                 THEN LapTime / 1e6 END AS seconds
  FROM numbered
  WHERE n = 1 AND Stint IS NOT NULL AND CAST(Stint AS VARCHAR) <> 'nan'
)
SELECT race_year, race_location, session_type, Driver, Stint,
  min(LapNumber) AS first_lap, max(LapNumber) AS last_lap, count(*) AS laps,
  CASE WHEN count(DISTINCT Compound) = 1 THEN any_value(Compound) END AS compound,
  count(seconds) AS clean_laps, avg(seconds) AS mean_lap_seconds,
  CASE WHEN count(DISTINCT TyreLife) FILTER (WHERE seconds IS NOT NULL) > 1
       THEN regr_slope(seconds, TyreLife) END AS loss_per_lap
FROM laps
GROUP BY race_year, race_location, session_type, Driver, Stint
