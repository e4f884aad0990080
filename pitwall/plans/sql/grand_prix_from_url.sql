-- Race name from the first dated folder of each distinct URL, underscores as spaces.
SELECT recording_url,
       CASE WHEN regexp_matches(recording_url, '/[0-9]{4}/[0-9]{4}-[0-9]{2}-[0-9]{2}_[^/]+/')
            THEN replace(regexp_extract(recording_url, '/[0-9]{4}/[0-9]{4}-[0-9]{2}-[0-9]{2}_([^/]+)/', 1), '_', ' ')
            ELSE 'Unknown GP' END AS grand_prix_name
FROM (SELECT DISTINCT recording_url FROM radio_messages)
