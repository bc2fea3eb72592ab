WITH fields AS (
    SELECT m.sensor_id, m.broker_time, f.key AS field_name, f.type AS kind, CAST(f.value AS VARCHAR) AS text
    FROM payloads m, json_each(m.body) f
    WHERE m.message_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.message_id, f.key ORDER BY f.id DESC) = 1
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
            WHEN kind = 'DOUBLE' THEN 'float' ELSE lower(kind) END AS json_type,
       field_name IN ('sensor_id', 'road_id', 'road_type', 'zone',
                      'vehicle_count', 'average_speed', 'occupancy_rate', 'event_time') AS in_schema,
       count(*) AS n_messages, count(DISTINCT sensor_id) AS n_sensors,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM fields
GROUP BY ALL
