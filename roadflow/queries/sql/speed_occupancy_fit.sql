SELECT road_id, road_type, count(*) AS n_readings,
       regr_intercept(average_speed, occupancy_rate) AS free_flow_speed,
       regr_slope(average_speed, occupancy_rate) AS slope,
       CASE WHEN count(DISTINCT average_speed) > 1 THEN regr_r2(average_speed, occupancy_rate) END AS r_squared
FROM sensor_readings
WHERE average_speed BETWEEN 0 AND 200 AND occupancy_rate BETWEEN 0 AND 100
GROUP BY ALL
HAVING count(DISTINCT occupancy_rate) > 1
