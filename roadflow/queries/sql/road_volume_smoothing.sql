WITH RECURSIVE hours AS MATERIALIZED (
    SELECT road_id, hour_start, avg(vehicle_count) AS avg_vehicle_count,
           row_number() OVER (PARTITION BY road_id ORDER BY hour_start) AS step
    FROM timed WHERE road_id IS NOT NULL AND vehicle_count >= 0 GROUP BY road_id, hour_start
), walk AS (
    SELECT *, avg_vehicle_count AS smoothed FROM hours WHERE step = 1
    UNION ALL
    SELECT h.*, h.avg_vehicle_count
                + pow(0.7, date_diff('hour', w.hour_start, h.hour_start)) * (w.smoothed - h.avg_vehicle_count)
    FROM walk w JOIN hours h ON h.road_id = w.road_id AND h.step = w.step + 1
)
SELECT road_id, hour_start, avg_vehicle_count, smoothed FROM walk
