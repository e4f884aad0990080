-- Captions of the kept posts with every character above U+007F removed.
SELECT fullName, post.timestamp AS timestamp, coalesce(post.caption, '') AS caption,
       regexp_replace(coalesce(post.caption, ''), '[^\x{00}-\x{7F}]', '', 'g') AS clean_caption
FROM (SELECT fullName, unnest(latestPosts) AS post FROM social_profiles)
WHERE post.timestamp IS NOT NULL AND post.timestamp <> ''
