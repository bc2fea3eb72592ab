SELECT CAST(event_time[:10] AS DATE) AS lake_date, coalesce(nullif(zone, ''), 'unknown') AS lake_zone,
       sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time,
       CAST(list_unique(json_keys(body)) AS INT) AS n_fields
FROM live
