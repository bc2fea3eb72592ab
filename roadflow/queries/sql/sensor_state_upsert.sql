WITH candidates AS (
    SELECT sensor_id, event_ts, road_id, zone, vehicle_count, average_speed, occupancy_rate, true AS archived
    FROM timed
    UNION ALL
    SELECT sensor_id, event_ts, road_id, zone, vehicle_count, average_speed, occupancy_rate, false FROM live
)
SELECT * EXCLUDE (archived),
       CASE WHEN archived THEN 'kept' WHEN bool_or(archived) OVER (PARTITION BY sensor_id) THEN 'updated'
            ELSE 'inserted' END AS status
FROM candidates
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY event_ts DESC, archived DESC, vehicle_count DESC NULLS LAST, average_speed DESC NULLS LAST,
             occupancy_rate DESC NULLS LAST, road_id DESC NULLS LAST, zone DESC NULLS LAST) = 1
