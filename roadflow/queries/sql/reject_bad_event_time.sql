SELECT message_id,
       CASE WHEN NOT is_object THEN 'not_json_object' WHEN event_time IS NULL THEN 'no_event_time'
            ELSE 'bad_event_time' END AS reason,
       value
FROM payloads
WHERE message_id IS NOT NULL AND event_ts IS NULL
