-- Archived readings with a valid time.
SELECT *, CAST(event_ts AS DATE) AS event_day, CAST(hour(event_ts) AS INT) AS hour_of_day,
       date_trunc('hour', event_ts) AS hour_start
FROM archive
WHERE event_ts IS NOT NULL
