-- Monthly scores per driver with the number of posts averaged.
WITH posts AS (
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
), scored AS (
  SELECT caption,
         avg((CASE WHEN k1 = 'intensifier' THEN weight * w1 ELSE weight END)
             * (CASE WHEN k1 = 'negator' OR (k1 = 'intensifier' AND k2 = 'negator') THEN -0.5 ELSE 1 END)) AS m
  FROM tagged WHERE kind = 'word' GROUP BY caption
)
, pol AS (
  SELECT posts.*, CASE WHEN scored.m IS NULL THEN 0.0 ELSE greatest(-1.0, least(1.0, scored.m)) END AS polarity
  FROM posts LEFT JOIN scored ON scored.caption = posts.caption
), life AS (
  SELECT *, round_even(0.7 * ((polarity + 1) / 2 * 10)
                    + 0.3 * least(10.0, greatest(1.0, ln(1 + likes) / 2)), 1) AS life_score
  FROM pol
), aliases AS (
  SELECT alias, min(driver_code) AS driver_abb
  FROM (SELECT driver_code, unnest(aliases) AS alias FROM driver_roster) GROUP BY alias
)
SELECT CAST(substr(timestamp, 1, 4) AS INTEGER) AS year, CAST(substr(timestamp, 6, 2) AS INTEGER) AS month,
       a.driver_abb,
       CAST(round_even(avg(CAST(life_score AS DECIMAL(18, 6))), 1) AS DOUBLE) AS life_score,
       count(*) AS posts
FROM life JOIN aliases a ON lower(life.fullName) = a.alias
WHERE regexp_matches(timestamp, '(Z|[+-][0-9]{2}:?[0-9]{2})$') AND try_cast(timestamp AS TIMESTAMPTZ) IS NOT NULL
GROUP BY ALL
