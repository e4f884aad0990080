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
posts AS (
  SELECT fullName, post.timestamp AS timestamp, coalesce(post.caption, '') AS caption,
         CAST(coalesce(post.likesCount, 0) AS BIGINT) AS likes
  FROM (SELECT fullName, unnest(latestPosts) AS post FROM social_profiles)
  WHERE post.timestamp IS NOT NULL AND post.timestamp <> ''
), captions AS (
  SELECT DISTINCT caption FROM posts
), tokens AS (
  SELECT caption, t.tok, t.pos
  FROM captions,
       unnest(regexp_extract_all(lower(regexp_replace(caption, '[^\x{00}-\x{7F}]', '', 'g')), '[a-z]+'))
         WITH ORDINALITY AS t(tok, pos)
), tagged AS (
  SELECT tokens.caption, tokens.pos, l.kind, l.weight,
         lag(l.kind, 1) OVER w AS k1, lag(l.weight, 1) OVER w AS w1, lag(l.kind, 2) OVER w AS k2
  FROM tokens LEFT JOIN sentiment_lexicon l ON l.token = tokens.tok
  WINDOW w AS (PARTITION BY tokens.caption ORDER BY tokens.pos)
), caption_scores AS (
  SELECT caption,
         avg((CASE WHEN k1 = 'intensifier' THEN weight * w1 ELSE weight END)
             * (CASE WHEN k1 = 'negator' OR (k1 = 'intensifier' AND k2 = 'negator') THEN -0.5 ELSE 1 END)) AS m
  FROM tagged WHERE kind = 'word' GROUP BY caption
)
, pol AS (
  SELECT posts.*, CASE WHEN caption_scores.m IS NULL THEN 0.0 ELSE greatest(-1.0, least(1.0, caption_scores.m)) END AS polarity
  FROM posts LEFT JOIN caption_scores ON caption_scores.caption = posts.caption
), life AS (
  SELECT *, round_even(0.7 * ((polarity + 1) / 2 * 10)
                    + 0.3 * least(10.0, greatest(1.0, ln(1 + likes) / 2)), 1) AS life_score
  FROM pol
), aliases AS (
  SELECT alias, min(driver_code) AS driver_abb
  FROM (SELECT driver_code, unnest(aliases) AS alias FROM driver_roster) GROUP BY alias
),
monthly AS (
  SELECT CAST(substr(timestamp, 1, 4) AS INTEGER) AS year, CAST(substr(timestamp, 6, 2) AS INTEGER) AS month,
         a.driver_abb, CAST(round_even(avg(CAST(life_score AS DECIMAL(18, 6))), 1) AS DOUBLE) AS life_score
  FROM life JOIN aliases a ON lower(life.fullName) = a.alias
  WHERE regexp_matches(timestamp, '(Z|[+-][0-9]{2}:?[0-9]{2})$') AND try_cast(timestamp AS TIMESTAMPTZ) IS NOT NULL
  GROUP BY ALL
)
SELECT se.race_year, se.race_location, se.session_type, se.driver_code, se.race_date,
  m.life_score AS social_life_score
FROM series se LEFT JOIN monthly m ON m.year = year(se.race_date) AND m.month = month(se.race_date) AND m.driver_abb = upper(se.driver_code)
