-- The topic's messages that are JSON objects with a valid time.
SELECT * FROM payloads WHERE message_id IS NOT NULL AND event_ts IS NOT NULL
