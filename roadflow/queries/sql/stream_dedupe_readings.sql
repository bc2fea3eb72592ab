SELECT sensor_id, event_ts, message_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate
FROM live
WHERE sensor_id IS NOT NULL AND broker_time <= event_ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY broker_time, message_id) = 1
