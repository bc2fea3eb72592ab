-- Archived readings, unchanged, with event_ts in UTC.
SELECT *,
       CASE WHEN event_time NOT LIKE '0000%' AND regexp_full_match(event_time,
                 '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
                 || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
            THEN try_cast(regexp_extract(event_time, '^.{10}(.[\d:.]+)?') AS TIMESTAMP) - to_minutes(
                 CASE WHEN regexp_matches(event_time, '[+-]\d\d:\d\d$')
                      THEN try_cast(event_time[-6:-4] AS INT) * 60
                           + try_cast(event_time[-6] || event_time[-2:] AS INT)
                      ELSE 0 END)
       END AS event_ts
FROM sensor_readings
