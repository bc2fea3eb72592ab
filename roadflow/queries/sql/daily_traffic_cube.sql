SELECT grouping(event_day, zone, road_type)::INT AS rolled_up, event_day, zone, road_type,
       count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       sum(vehicle_count)::BIGINT AS total_vehicles, avg(average_speed) AS avg_speed,
       count(*) FILTER (occupancy_rate > 20) AS congestion_events
FROM timed
GROUP BY CUBE (event_day, zone, road_type)
HAVING count(*) > 0
