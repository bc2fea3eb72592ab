SELECT *, CASE n_before WHEN 0 THEN 'inserted' WHEN n_readings THEN 'unchanged' ELSE 'restated' END AS status
FROM (SELECT CAST(event_ts AS DATE) AS event_day, zone, count(*) FILTER (landed_at < '2024-01-26') AS n_before,
             count(*) AS n_readings, avg(vehicle_count) AS avg_vehicle_count,
             count(*) FILTER (occupancy_rate > 20) AS congestion_events
      FROM landed WHERE event_ts IS NOT NULL GROUP BY ALL)
