WITH hours AS (
    SELECT sensor_id, road_id, road_type, hour_start, avg(average_speed) AS speed
    FROM timed WHERE average_speed BETWEEN 0 AND 200 GROUP BY ALL
)
SELECT sensor_id, count(*) AS n_hours, avg(difference) AS bias, stddev_pop(difference) AS bias_deviation
FROM (SELECT a.sensor_id, avg(a.speed - b.speed) AS difference
      FROM hours a JOIN hours b USING (road_id, road_type, hour_start)
      WHERE a.sensor_id <> b.sensor_id
      GROUP BY a.sensor_id, road_id, road_type, hour_start)
GROUP BY sensor_id
