-- Silver series enriched from social scores and radio means, all rebuilt in SQL.
WITH s AS (
  SELECT seq, race_year, race_location, session_type, driver_code, SessionTime,
         CASE WHEN lower(CAST(X AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE X END AS x, CASE WHEN lower(CAST(Y AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Y END AS y,
         CASE WHEN lower(CAST(Z AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Z END AS z, CASE WHEN lower(CAST(Speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE Speed END AS speed,
         nGear, Brake AS brake
  FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM car_telemetry
        WHERE SessionTime IS NOT NULL AND race_year IN (2024, 2025) AND session_type = 'R')
  WHERE rn = 1
), steps AS (
  SELECT *, CAST(round(1e9 * sqrt(coalesce(x - lag(x) OVER w, 0) ^ 2 + coalesce(y - lag(y) OVER w, 0) ^ 2
                 + coalesce(z - lag(z) OVER w, 0) ^ 2)) AS BIGINT) AS step,
         CASE WHEN nGear BETWEEN 0 AND 8 THEN nGear END AS ok_gear
  FROM s WINDOW w AS (PARTITION BY race_year, race_location, session_type, driver_code ORDER BY SessionTime, seq)
), d AS (
  SELECT *,
         1e-9 * sum(step) OVER (PARTITION BY race_year, race_location, session_type, driver_code
                         ORDER BY SessionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS relative_distance,
         CAST(coalesce(
           last_value(ok_gear IGNORE NULLS) OVER (PARTITION BY race_year, race_location, session_type, driver_code
               ORDER BY SessionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(ok_gear IGNORE NULLS) OVER (PARTITION BY race_year, race_location, session_type, driver_code
               ORDER BY SessionTime, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS INTEGER) AS gear
  FROM steps
), band AS (
  SELECT a.seq, b.driver_code AS other, max(b.relative_distance) AS best
  FROM d a JOIN d b
    ON a.race_year = b.race_year AND a.race_location = b.race_location AND a.session_type = b.session_type
   AND b.SessionTime BETWEEN a.SessionTime - 1000000 AND a.SessionTime + 1000000
  GROUP BY a.seq, b.driver_code
), bronze AS (
  SELECT d.*, CAST(1 + (SELECT count(*) FROM band WHERE band.seq = d.seq AND band.best > d.relative_distance)
                   AS INTEGER) AS position
  FROM d
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY race_year, race_location, session_type, Driver, LapNumber
                                 ORDER BY received_seq DESC) AS rn
    FROM lap_times WHERE LapNumber IS NOT NULL AND LapStartTime IS NOT NULL)
  WHERE rn = 1
), laps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY race_year, race_location, session_type, Driver, LapStartTime
                                 ORDER BY LapNumber DESC) AS rn2
    FROM latest)
  WHERE rn2 = 1
), kept AS (
  SELECT * FROM bronze b
  WHERE EXISTS (SELECT 1 FROM laps l WHERE l.race_year = b.race_year AND l.race_location = b.race_location
                  AND l.session_type = b.session_type AND l.Driver = b.driver_code)
    AND EXISTS (SELECT 1 FROM weather_samples w WHERE w.Time IS NOT NULL AND w.race_year = b.race_year
                  AND w.race_location = b.race_location AND w.session_type = b.session_type)
), aligned AS (
  SELECT k.*, l.LapNumber, l.Driver AS lap_driver, CASE WHEN lower(CAST(l.TyreLife AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE l.TyreLife END AS TyreLife,
         l.Compound, l.Team, l.TrackStatus
  FROM kept k ASOF LEFT JOIN laps l
    ON k.race_year = l.race_year AND k.race_location = l.race_location AND k.session_type = l.session_type
   AND k.driver_code = l.Driver AND k.SessionTime >= l.LapStartTime
), silver AS (
  SELECT a.*, a.SessionTime / 1e6 AS session_time
  FROM aligned a
  WHERE a.SessionTime > (SELECT min(a2.SessionTime) FROM aligned a2 WHERE a2.race_year = a.race_year
                           AND a2.race_location = a.race_location AND a2.session_type = a.session_type)
),
series AS (
  SELECT DISTINCT s.race_year, s.race_location, s.session_type, s.driver_code, c.race_date
  FROM silver s LEFT JOIN (SELECT DISTINCT race_year, race_location, race_date FROM race_calendar) c
    ON c.race_year = s.race_year AND c.race_location = s.race_location
),
base AS (
  SELECT *, regexp_replace(coalesce(transcript, ''), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS t
  FROM radio_messages
), flagged AS (
  SELECT *,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(box|pit|pitting|pit[\s\p{Z}\x{85}\x{0B}]*stop|pit[\s\p{Z}\x{85}\x{0B}]*lane|pit[\s\p{Z}\x{85}\x{0B}]*wall|pit[\s\p{Z}\x{85}\x{0B}]*now|box[\s\p{Z}\x{85}\x{0B}]*box)($|[^\p{L}\p{N}\p{M}_])') AS pit,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(tyre|tire|soft|medium|hard|inter|wet|compound|graining|degradation|deg|blistering|wear)($|[^\p{L}\p{N}\p{M}_])') AS tire,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(yellow|safety[\s\p{Z}\x{85}\x{0B}]*car|vsc|virtual|red[\s\p{Z}\x{85}\x{0B}]*flag|caution|incident|crash|off|barrier|debris)($|[^\p{L}\p{N}\p{M}_])') AS safety,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(push|pushing|attack|lift|coast|lift[\s\p{Z}\x{85}\x{0B}]*and[\s\p{Z}\x{85}\x{0B}]*coast|delta|target|pace|manage|conserve|save)($|[^\p{L}\p{N}\p{M}_])') AS pace,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(damage|wing|floor|puncture|broken|loose|endplate)($|[^\p{L}\p{N}\p{M}_])') AS damage,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(engine|power[\s\p{Z}\x{85}\x{0B}]*unit|gearbox|brake|battery|ers|mgu|overheating|temperature|cooling|hydraulic|steering)($|[^\p{L}\p{N}\p{M}_])') AS mech,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(rain|wet|dry|drizzle|shower|spray|standing[\s\p{Z}\x{85}\x{0B}]*water)($|[^\p{L}\p{N}\p{M}_])') AS weather,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(overtake|pass|passing|move|sent[\s\p{Z}\x{85}\x{0B}]*it|inside|outside|late[\s\p{Z}\x{85}\x{0B}]*brake)($|[^\p{L}\p{N}\p{M}_])') AS overtake,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(defend|defending|cover|position|hold|protect)($|[^\p{L}\p{N}\p{M}_])') AS defend,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(drs|detection|activation)($|[^\p{L}\p{N}\p{M}_])') AS drs,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(traffic|blue[\s\p{Z}\x{85}\x{0B}]*flag|backmarker|lapped)($|[^\p{L}\p{N}\p{M}_])') AS traffic,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(gap|interval|behind|ahead|margin|undercut|overcut)($|[^\p{L}\p{N}\p{M}_])') AS gap,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(well[\s\p{Z}\x{85}\x{0B}]*done|great|nice|perfect|brilliant|fantastic|good[\s\p{Z}\x{85}\x{0B}]*job|p1|p2|p3|win|winner|podium|congratulations)($|[^\p{L}\p{N}\p{M}_])') AS positive
  FROM base WHERE length(t) > 0
), labelled AS (
  SELECT *,
         CASE WHEN pit THEN 'pit_call' WHEN damage THEN 'damage_issue' WHEN mech THEN 'mechanical_issue'
              WHEN safety THEN 'safety' WHEN weather THEN 'weather' WHEN tire THEN 'tire_strategy'
              WHEN pace THEN 'pace_management' WHEN overtake THEN 'overtaking' WHEN defend THEN 'defending'
              WHEN traffic THEN 'traffic' WHEN positive THEN 'celebration' ELSE 'information_only' END AS prim,
         len(regexp_extract_all(t, '[^\s\p{Z}\x{85}\x{0B}]+')) AS words,
         (tire::INT + pit::INT + safety::INT + pace::INT + damage::INT + mech::INT + weather::INT + overtake::INT
          + defend::INT + drs::INT + traffic::INT + gap::INT + positive::INT) AS hits,
         lower(t) AS low
  FROM flagged
), classified AS (
  SELECT *,
         list_filter([CASE WHEN tire THEN 'tire_strategy' END, CASE WHEN pit THEN 'pit_call' END,
                      CASE WHEN safety THEN 'safety' END, CASE WHEN pace THEN 'pace_management' END,
                      CASE WHEN damage THEN 'damage_issue' END, CASE WHEN mech THEN 'mechanical_issue' END,
                      CASE WHEN overtake THEN 'overtaking' END, CASE WHEN defend THEN 'defending' END,
                      CASE WHEN traffic THEN 'traffic' END, CASE WHEN positive THEN 'celebration' END],
                     lambda x: x IS NOT NULL AND x <> prim) AS secondary,
         CASE WHEN prim = 'pit_call' AND contains(low, 'box') THEN 'pit_now'
              WHEN prim = 'pit_call' THEN 'pit_soon'
              WHEN contains(low, 'stay out') THEN 'stay_out'
              WHEN contains(low, 'push') OR contains(low, 'attack') THEN 'push'
              WHEN contains(low, 'conserve') OR contains(low, 'save') OR contains(low, 'lift and coast') THEN 'conserve'
              WHEN tire AND (contains(low, 'manage') OR contains(low, 'look after')) THEN 'manage_tires'
              WHEN defend THEN 'defend' WHEN overtake THEN 'overtake'
              WHEN damage OR mech THEN 'report_issue'
              WHEN prim IN ('information_only', 'celebration', 'safety') THEN 'acknowledge_info'
              ELSE 'unknown' END AS action,
         CASE WHEN prim IN ('pit_call', 'damage_issue', 'safety') OR contains(low, 'now') THEN 'high'
              WHEN prim IN ('mechanical_issue', 'pace_management', 'tire_strategy', 'defending') THEN 'medium'
              ELSE 'low' END AS urgency,
         CASE WHEN words < 3 THEN 'low' WHEN words < 8 THEN 'medium' ELSE 'high' END AS quality,
         CASE WHEN damage THEN CASE WHEN contains(low, 'wing') THEN 'wing_damage'
                                    WHEN contains(low, 'floor') THEN 'floor_damage' ELSE 'unknown' END
              WHEN mech THEN CASE WHEN contains(low, 'engine') OR contains(low, 'power unit') THEN 'engine'
                                  WHEN contains(low, 'brake') THEN 'brakes' WHEN contains(low, 'gearbox') THEN 'gearbox'
                                  WHEN contains(low, 'battery') OR contains(low, 'ers') THEN 'battery'
                                  WHEN contains(low, 'overheat') OR contains(low, 'temperature') THEN 'overheating'
                                  WHEN contains(low, 'steering') THEN 'steering' ELSE 'unknown' END
              ELSE 'none' END AS issue_type,
         CASE WHEN damage THEN 'moderate' WHEN mech THEN 'minor' ELSE 'none' END AS severity,
         contains(low, 'fuel') OR contains(low, 'lift and coast') AS fuel_saving
  FROM labelled
), scored AS (
  SELECT *,
         CASE WHEN hits >= 2 AND quality = 'high' THEN 0.85 WHEN hits >= 1 AND quality <> 'low' THEN 0.7
              WHEN hits >= 1 THEN 0.5 ELSE 0.35 END AS conf,
         action NOT IN ('acknowledge_info', 'unknown') AS needs_action
  FROM classified
),
events AS (
  SELECT s.*, timezone('UTC', i.instant) AS recording_time, CAST(year(timezone('UTC', i.instant)) AS INTEGER) AS ryear,
         coalesce((SELECT min(r.driver_code) FROM driver_roster r WHERE r.driver_number = s.driver_number), 'UNK')
           AS driver_abb,
         CASE WHEN regexp_matches(s.recording_url, '/[0-9]{4}/[0-9]{4}-[0-9]{2}-[0-9]{2}_[^/]+/')
              THEN replace(regexp_extract(s.recording_url, '/[0-9]{4}/[0-9]{4}-[0-9]{2}-[0-9]{2}_([^/]+)/', 1), '_', ' ')
              ELSE 'Unknown GP' END AS grand_prix_name
  FROM scored s,
       (SELECT CASE WHEN regexp_matches(s.date, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN try_cast(s.date AS TIMESTAMPTZ) END AS instant) i
  WHERE i.instant IS NOT NULL AND year(timezone('UTC', i.instant)) IN (2024, 2025)
),
means AS (
  SELECT driver_abb, ryear AS year, grand_prix_name,
         CAST(round_even(avg(CAST(conf AS DECIMAL(18,6))), 4) AS DOUBLE) AS radio_confidence, count(*) AS radio_event_count
  FROM events GROUP BY driver_abb, ryear, grand_prix_name
)
SELECT se.race_year, se.race_location, se.session_type, se.driver_code, r.radio_confidence,
  r.radio_event_count, CAST(r.driver_abb IS NOT NULL AS INTEGER) AS radio_data_available
FROM series se LEFT JOIN means r ON r.driver_abb = upper(se.driver_code) AND r.year = se.race_year AND r.grand_prix_name = se.race_location
