SELECT zone, count(file_name) AS n_lake, count(message_id) AS n_live,
       avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate,
       count(*) FILTER (occupancy_rate > 20) AS congestion_events
FROM payloads
WHERE (event_ts < '2024-01-27') = (file_name IS NOT NULL)
GROUP BY zone
