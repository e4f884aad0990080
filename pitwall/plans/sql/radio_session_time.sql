-- Seconds from the race session's start to each zoned recording instant, half to even, 1 decimal.
WITH rec AS (
  SELECT recording_url, session_key,
         CASE WHEN regexp_matches(date, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
              THEN try_cast(date AS TIMESTAMPTZ) END AS instant
  FROM radio_messages
), starts AS (
  SELECT session_key,
         min(CASE WHEN regexp_matches(date_start, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
                  THEN try_cast(date_start AS TIMESTAMPTZ) END) AS started
  FROM radio_sessions WHERE session_type = 'Race' GROUP BY session_key
)
SELECT rec.recording_url, rec.session_key, timezone('UTC', rec.instant) AS recording_time,
       round_even((epoch_us(rec.instant) - epoch_us(starts.started)) / 1e6, 1) AS radio_session_time
FROM rec LEFT JOIN starts ON starts.session_key = rec.session_key
WHERE rec.instant IS NOT NULL
