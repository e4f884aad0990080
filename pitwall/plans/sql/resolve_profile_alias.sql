-- Profiles whose lower-cased name is exactly one of a roster driver's aliases.
SELECT p.fullName, a.driver_abb
FROM social_profiles p
JOIN (SELECT alias, min(driver_code) AS driver_abb
      FROM (SELECT driver_code, unnest(aliases) AS alias FROM driver_roster) GROUP BY alias) a
  ON lower(p.fullName) = a.alias
