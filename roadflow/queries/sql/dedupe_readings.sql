SELECT sensor_id, event_ts, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate,
       count(*) OVER copies AS n_copies,
       count(DISTINCT (road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate)) OVER copies > 1
           AS has_conflict
FROM timed
WHERE sensor_id IS NOT NULL
WINDOW copies AS (PARTITION BY sensor_id, event_ts)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_ts
    ORDER BY vehicle_count DESC NULLS LAST, average_speed DESC NULLS LAST, occupancy_rate DESC NULLS LAST,
             road_id DESC NULLS LAST, road_type DESC NULLS LAST, zone DESC NULLS LAST) = 1
