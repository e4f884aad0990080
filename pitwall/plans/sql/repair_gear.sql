-- Gear repair: own valid gear (0..8), else last valid before, else first valid after.
WITH s AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime, nGear
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn
        FROM car_telemetry WHERE SessionTime IS NOT NULL)
  WHERE rn = 1
), v AS (
  SELECT *, CASE WHEN nGear BETWEEN 0 AND 8 THEN nGear END AS ok FROM s
)
SELECT seq, race_year, race_location, session_type, driver_code, nGear AS raw_gear,
       CAST(coalesce(
         last_value(ok IGNORE NULLS) OVER (PARTITION BY race_year, race_location, session_type, driver_code
             ORDER BY SessionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         first_value(ok IGNORE NULLS) OVER (PARTITION BY race_year, race_location, session_type, driver_code
             ORDER BY SessionTime, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS INTEGER) AS gear
FROM v
