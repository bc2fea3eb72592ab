SELECT road_type, hour_of_day, count(DISTINCT [road_id]) AS n_roads,
       sum(average_speed / road_readings) / n_roads AS mean_of_road_means, avg(average_speed) AS avg_speed,
       sum(average_speed * vehicle_count) FILTER (vehicle_count > 0)
           / sum(vehicle_count) FILTER (vehicle_count > 0) AS weighted_speed
FROM (SELECT *, count(*) OVER (PARTITION BY road_type, hour_of_day, road_id) AS road_readings
      FROM timed WHERE average_speed IS NOT NULL)
GROUP BY road_type, hour_of_day
