-- Outgoing lap records: renamed columns, durations in seconds, NaN as null.
SELECT received_seq, race_year AS year, race_location AS grand_prix, session_type, Driver AS driver_code,
       DriverNumber AS driver_number, Team AS team,
       LapTime / 1e6 AS lap_time_seconds, Sector1Time / 1e6 AS sector1_time_seconds,
       Sector2Time / 1e6 AS sector2_time_seconds, Sector3Time / 1e6 AS sector3_time_seconds,
       CASE WHEN lower(CAST(Position AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Position END AS position, CASE WHEN lower(CAST(LapNumber AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE LapNumber END AS lap_number,
       CASE WHEN lower(CAST(Stint AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Stint END AS stint, Compound AS compound, CASE WHEN lower(CAST(TyreLife AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE TyreLife END AS tyre_life,
       FreshTyre AS fresh_tyre, CASE WHEN lower(CAST(SpeedI1 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE SpeedI1 END AS speed_i1, CASE WHEN lower(CAST(SpeedI2 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE SpeedI2 END AS speed_i2,
       CASE WHEN lower(CAST(SpeedFL AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE SpeedFL END AS speed_fl, CASE WHEN lower(CAST(SpeedST AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE SpeedST END AS speed_st,
       IsPersonalBest AS is_personal_best, Deleted AS deleted, DeletedReason AS deleted_reason,
       IsAccurate AS is_accurate, PitOutTime / 1e6 AS pit_out_time, PitInTime / 1e6 AS pit_in_time,
       Sector1SessionTime / 1e6 AS sector1_session_time, Sector2SessionTime / 1e6 AS sector2_session_time,
       Sector3SessionTime / 1e6 AS sector3_session_time, LapStartTime / 1e6 AS lap_start_time,
       LapStartDate AS lap_start_date
FROM lap_times
