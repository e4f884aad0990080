-- Driver code of each recording's car number; UNK when the roster has no such number.
SELECT m.recording_url, m.driver_number,
       coalesce((SELECT min(r.driver_code) FROM driver_roster r WHERE r.driver_number = m.driver_number), 'UNK')
         AS driver_abb
FROM radio_messages m
