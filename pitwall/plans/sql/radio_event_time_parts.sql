-- Instants that carry a zone (Z or a numeric offset), in UTC, with the UTC year and month.
WITH parsed AS (
  SELECT recording_url, date,
         CASE WHEN regexp_matches(date, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
              THEN try_cast(date AS TIMESTAMPTZ) END AS instant
  FROM radio_messages
)
SELECT recording_url, date, timezone('UTC', instant) AS recording_time,
       CAST(year(timezone('UTC', instant)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', instant)) AS INTEGER) AS month
FROM parsed WHERE instant IS NOT NULL
