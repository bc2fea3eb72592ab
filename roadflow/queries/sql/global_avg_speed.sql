SELECT capture_id, coalesce(avg(avg_speed), 0) AS global_avg_speed
FROM records
WHERE folder = 'road_stats'
GROUP BY capture_id
