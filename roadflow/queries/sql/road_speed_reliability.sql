SELECT road_id, road_type, count(*) AS n_readings, quantile_cont(average_speed, 0.15) AS p15_speed,
       quantile_cont(average_speed, 0.5) AS median_speed, quantile_cont(average_speed, 0.85) AS p85_speed,
       p85_speed / p15_speed AS spread_ratio
FROM archive
WHERE average_speed > 0
GROUP BY road_id, road_type
