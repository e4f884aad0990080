-- Timing lines decoded in SQL by the feed's envelopes: Lines at the top, in M[*].A[*], or in R.TimingData text.
WITH raw AS (
  SELECT feed_file, line_no, race_year, race_location, session_type,
         CASE WHEN strpos(line, '{') > 0 THEN substr(line, strpos(line, '{')) END AS body
  FROM timing_feed
), docs AS (
  SELECT *, CAST(body AS JSON) AS doc FROM raw WHERE body IS NOT NULL AND json_valid(body)
), found AS (
  SELECT *, coalesce(
      CASE WHEN json_type(doc, '$.Lines') = 'OBJECT' THEN json_extract(doc, '$.Lines') END,
      list_filter(CAST(json_extract(doc, '$.M[*].A[*].Lines') AS JSON[]), lambda x: json_type(x) = 'OBJECT')[1],
      CASE WHEN json_valid(json_extract_string(doc, '$.R.TimingData'))
                AND json_type(CAST(json_extract_string(doc, '$.R.TimingData') AS JSON), '$.Lines') = 'OBJECT'
           THEN json_extract(CAST(json_extract_string(doc, '$.R.TimingData') AS JSON), '$.Lines') END) AS lines
  FROM docs
), cars AS (
  SELECT feed_file, line_no, race_year, race_location, session_type, k.car_key AS driver_number,
         json_extract(lines, '$."' || k.car_key || '"') AS car
  FROM found, unnest(json_keys(lines)) AS k(car_key)
  WHERE lines IS NOT NULL
), deltas AS (
  SELECT feed_file, line_no, race_year, race_location, session_type, driver_number,
         CASE WHEN json_extract(car, '$.LastLapTime') IS NULL THEN NULL WHEN json_type(json_extract(car, '$.LastLapTime')) = 'OBJECT' THEN (CASE WHEN json_type(json_extract(car, '$.LastLapTime'), '$.Value') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(json_extract(car, '$.LastLapTime'), '$.Value') END) WHEN json_type(json_extract(car, '$.LastLapTime')) = 'ARRAY' THEN NULL ELSE json_extract_string(json_extract(car, '$.LastLapTime'), '$') END AS lap_time_raw,
         CASE WHEN json_extract(car, '$.Position') IS NULL THEN NULL WHEN json_type(json_extract(car, '$.Position')) = 'OBJECT' THEN (CASE WHEN json_type(json_extract(car, '$.Position'), '$.Value') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(json_extract(car, '$.Position'), '$.Value') END) WHEN json_type(json_extract(car, '$.Position')) = 'ARRAY' THEN NULL ELSE json_extract_string(json_extract(car, '$.Position'), '$') END AS position_raw,
         CASE WHEN json_extract(car, '$.GapToLeader') IS NULL THEN NULL WHEN json_type(json_extract(car, '$.GapToLeader')) = 'OBJECT' THEN (CASE WHEN json_type(json_extract(car, '$.GapToLeader'), '$.Value') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(json_extract(car, '$.GapToLeader'), '$.Value') END) WHEN json_type(json_extract(car, '$.GapToLeader')) = 'ARRAY' THEN NULL ELSE json_extract_string(json_extract(car, '$.GapToLeader'), '$') END AS gap_raw,
         CASE WHEN json_type(car, '$.Sectors') = 'ARRAY' THEN CASE WHEN json_extract(car, '$.Sectors[0]') IS NULL THEN NULL WHEN json_type(json_extract(car, '$.Sectors[0]')) = 'OBJECT' THEN (CASE WHEN json_type(json_extract(car, '$.Sectors[0]'), '$.Value') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(json_extract(car, '$.Sectors[0]'), '$.Value') END) WHEN json_type(json_extract(car, '$.Sectors[0]')) = 'ARRAY' THEN NULL ELSE json_extract_string(json_extract(car, '$.Sectors[0]'), '$') END END AS sector1_raw,
         CASE WHEN json_type(car, '$.Sectors') = 'ARRAY' THEN CASE WHEN json_extract(car, '$.Sectors[1]') IS NULL THEN NULL WHEN json_type(json_extract(car, '$.Sectors[1]')) = 'OBJECT' THEN (CASE WHEN json_type(json_extract(car, '$.Sectors[1]'), '$.Value') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(json_extract(car, '$.Sectors[1]'), '$.Value') END) WHEN json_type(json_extract(car, '$.Sectors[1]')) = 'ARRAY' THEN NULL ELSE json_extract_string(json_extract(car, '$.Sectors[1]'), '$') END END AS sector2_raw,
         CASE WHEN json_type(car, '$.Sectors') = 'ARRAY' THEN CASE WHEN json_extract(car, '$.Sectors[2]') IS NULL THEN NULL WHEN json_type(json_extract(car, '$.Sectors[2]')) = 'OBJECT' THEN (CASE WHEN json_type(json_extract(car, '$.Sectors[2]'), '$.Value') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(json_extract(car, '$.Sectors[2]'), '$.Value') END) WHEN json_type(json_extract(car, '$.Sectors[2]')) = 'ARRAY' THEN NULL ELSE json_extract_string(json_extract(car, '$.Sectors[2]'), '$') END END AS sector3_raw
  FROM cars
)
SELECT race_year, race_location, session_type, driver_number,
  arg_max(position_raw, (feed_file, line_no)) FILTER (WHERE coalesce(position_raw, '') <> '') AS position,
  arg_max(gap_raw, (feed_file, line_no)) FILTER (WHERE coalesce(gap_raw, '') <> '') AS gap_to_leader,
  CASE WHEN regexp_matches(arg_max(lap_time_raw, (feed_file, line_no)) FILTER (WHERE coalesce(lap_time_raw, '') <> ''), '^[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN 60 * CAST(split_part(arg_max(lap_time_raw, (feed_file, line_no)) FILTER (WHERE coalesce(lap_time_raw, '') <> ''), ':', 1) AS DOUBLE) + CAST(split_part(arg_max(lap_time_raw, (feed_file, line_no)) FILTER (WHERE coalesce(lap_time_raw, '') <> ''), ':', 2) AS DOUBLE) WHEN regexp_matches(arg_max(lap_time_raw, (feed_file, line_no)) FILTER (WHERE coalesce(lap_time_raw, '') <> ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(arg_max(lap_time_raw, (feed_file, line_no)) FILTER (WHERE coalesce(lap_time_raw, '') <> '') AS DOUBLE) END AS lap_time_seconds,
  CASE WHEN regexp_matches(arg_max(sector1_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector1_raw, '') <> ''), '^[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN 60 * CAST(split_part(arg_max(sector1_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector1_raw, '') <> ''), ':', 1) AS DOUBLE) + CAST(split_part(arg_max(sector1_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector1_raw, '') <> ''), ':', 2) AS DOUBLE) WHEN regexp_matches(arg_max(sector1_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector1_raw, '') <> ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(arg_max(sector1_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector1_raw, '') <> '') AS DOUBLE) END AS sector1_time_seconds,
  CASE WHEN regexp_matches(arg_max(sector2_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector2_raw, '') <> ''), '^[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN 60 * CAST(split_part(arg_max(sector2_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector2_raw, '') <> ''), ':', 1) AS DOUBLE) + CAST(split_part(arg_max(sector2_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector2_raw, '') <> ''), ':', 2) AS DOUBLE) WHEN regexp_matches(arg_max(sector2_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector2_raw, '') <> ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(arg_max(sector2_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector2_raw, '') <> '') AS DOUBLE) END AS sector2_time_seconds,
  CASE WHEN regexp_matches(arg_max(sector3_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector3_raw, '') <> ''), '^[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN 60 * CAST(split_part(arg_max(sector3_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector3_raw, '') <> ''), ':', 1) AS DOUBLE) + CAST(split_part(arg_max(sector3_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector3_raw, '') <> ''), ':', 2) AS DOUBLE) WHEN regexp_matches(arg_max(sector3_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector3_raw, '') <> ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(arg_max(sector3_raw, (feed_file, line_no)) FILTER (WHERE coalesce(sector3_raw, '') <> '') AS DOUBLE) END AS sector3_time_seconds
FROM deltas GROUP BY race_year, race_location, session_type, driver_number
