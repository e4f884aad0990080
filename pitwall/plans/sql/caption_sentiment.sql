-- Caption polarity: lexicon words weighted by a preceding intensifier and negated by a
-- preceding negator (directly, or before that intensifier); mean clipped to [-1, 1].
WITH posts AS (
  SELECT fullName, post.timestamp AS timestamp, coalesce(post.caption, '') AS caption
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
SELECT posts.fullName, posts.timestamp, posts.caption,
       CASE WHEN scored.m IS NULL THEN 0.0 ELSE greatest(-1.0, least(1.0, scored.m)) END AS polarity
FROM posts LEFT JOIN scored ON scored.caption = posts.caption
