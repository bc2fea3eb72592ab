SELECT zone, hour_start, count(DISTINCT processing_time) AS n_runs,
       min(avg_vehicle_count) AS min_vehicle_count, max(avg_vehicle_count) AS max_vehicle_count,
       max(processing_time) AS last_time,
       max(avg_vehicle_count) FILTER (is_last) AS last_vehicle_count,
       max(avg_occupancy_rate) FILTER (is_last) AS last_occupancy_rate
FROM (SELECT *, date_trunc('hour', processing_time) AS hour_start,
             processing_time = max(processing_time) OVER (PARTITION BY zone, hour_start) AS is_last
      FROM zone_history)
GROUP BY ALL
