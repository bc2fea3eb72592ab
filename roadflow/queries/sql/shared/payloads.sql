-- The topic's messages and the lake's lines, decoded. Only lines have a file_name.
WITH texts AS (
    SELECT message_id, timezone('UTC', broker_time) AS broker_time, value FROM traffic_messages
    UNION ALL BY NAME
    SELECT file_name, folder_date, folder_zone, timezone('UTC', landed_at) AS landed_at, line AS value
    FROM lake_lines
), objects AS (
    SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS body FROM texts
), fields AS (
    SELECT *, body IS NOT NULL AS is_object, regexp_full_match(value, '\s*') AS is_blank,
           body ->> 'sensor_id' AS sensor_id, body ->> 'road_id' AS road_id,
           body ->> 'road_type' AS road_type, body ->> 'zone' AS zone, body ->> 'event_time' AS event_time,
           CASE WHEN json_type(body, 'vehicle_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 'vehicle_count' AS INT) END AS vehicle_count,
           CASE WHEN json_type(body, 'average_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> 'average_speed' AS DOUBLE) END AS average_speed,
           CASE WHEN json_type(body, 'occupancy_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> 'occupancy_rate' AS DOUBLE) END AS occupancy_rate
    FROM objects
)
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
FROM fields
