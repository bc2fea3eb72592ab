SELECT zone, road_type, count(*) FILTER (rush) AS rush_readings, count(*) FILTER (NOT rush) AS offpeak_readings,
       avg(vehicle_count) FILTER (rush) AS rush_vehicles, avg(vehicle_count) FILTER (NOT rush) AS offpeak_vehicles,
       avg(average_speed) FILTER (rush) AS rush_speed, avg(average_speed) FILTER (NOT rush) AS offpeak_speed,
       rush_speed / nullif(offpeak_speed, 0) AS speed_ratio
FROM (SELECT *, hour_of_day IN (7, 8, 9, 17, 18, 19) AS rush FROM timed)
GROUP BY zone, road_type
