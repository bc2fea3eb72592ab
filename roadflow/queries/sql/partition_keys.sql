SELECT CAST(event_time[:10] AS DATE) AS date, coalesce(nullif(zone, ''), 'unknown') AS zone,
       replace(replace(value, chr(13), ' '), chr(10), ' ') AS value
FROM live
