-- The JSON objects in the snapshots' data files, decoded.
WITH objects AS (
    SELECT capture_id, folder, CASE WHEN json_valid(line) THEN line END AS body, body ->> 'processing_time' AS stamp
    FROM snapshot_lines
    WHERE file_name LIKE 'part-%.json' AND json_valid(line) AND regexp_matches(line, '^\s*\{')
)
SELECT capture_id, folder,
       body ->> 'zone' AS zone, body ->> 'road_id' AS road_id, body ->> 'road_type' AS road_type,
       CASE WHEN json_type(body, 'avg_vehicle_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'avg_vehicle_count' AS DOUBLE) END AS avg_vehicle_count,
       CASE WHEN json_type(body, 'avg_occupancy_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'avg_occupancy_rate' AS DOUBLE) END AS avg_occupancy_rate,
       CASE WHEN json_type(body, 'avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'avg_speed' AS DOUBLE) END AS avg_speed,
       CASE WHEN json_type(body, 'congestion_events') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'congestion_events' AS BIGINT) END AS congestion_events,
       CASE WHEN stamp NOT LIKE '0000%' AND regexp_full_match(stamp,
                 '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
                 || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
            THEN try_cast(regexp_extract(stamp, '^.{10}(.[\d:.]+)?') AS TIMESTAMP) - to_minutes(
                 CASE WHEN regexp_matches(stamp, '[+-]\d\d:\d\d$')
                      THEN try_cast(stamp[-6:-4] AS INT) * 60
                           + try_cast(stamp[-6] || stamp[-2:] AS INT)
                      ELSE 0 END)
       END AS processing_time
FROM objects
