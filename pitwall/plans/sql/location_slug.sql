-- Slug of each distinct location: runs of non-word characters (any script) to one underscore, outer ones trimmed.
SELECT race_location,
       regexp_replace(regexp_replace(race_location, '[^\p{L}\p{N}\p{M}_]+', '_', 'g'), '^_+|_+$', '', 'g') AS slug
FROM (SELECT DISTINCT race_location FROM car_telemetry)
