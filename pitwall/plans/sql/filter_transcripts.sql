-- Transcripts stripped of outer Unicode whitespace; blank and null ones left out.
WITH s AS (
  SELECT session_key, meeting_key, driver_number, date, recording_url,
         regexp_replace(coalesce(transcript, ''),
                        '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS transcript_cleaned
  FROM radio_messages
)
SELECT * FROM s WHERE length(transcript_cleaned) > 0
