-- Recordings whose session is of type Race.
SELECT session_key, meeting_key, driver_number, date, recording_url, transcript
FROM radio_messages
WHERE session_key IN (SELECT session_key FROM radio_sessions WHERE session_type = 'Race')
