-- One row per post that has a timestamp; caption defaults to empty text, likes to 0.
SELECT fullName, post.timestamp AS timestamp, coalesce(post.caption, '') AS caption,
       CAST(coalesce(post.likesCount, 0) AS BIGINT) AS likes
FROM (SELECT fullName, unnest(latestPosts) AS post FROM social_profiles)
WHERE post.timestamp IS NOT NULL AND post.timestamp <> ''
