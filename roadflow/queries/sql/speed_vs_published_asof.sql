SELECT r.road_id, r.road_type, event_day, count(*) AS n_readings, avg(average_speed) AS avg_speed,
       count(p.avg_speed) AS n_matched, count(*) FILTER (average_speed < p.avg_speed) AS n_slower,
       avg(p.avg_speed) AS avg_published_speed
FROM timed r
ASOF LEFT JOIN (SELECT * FROM road_points WHERE avg_speed IS NOT NULL) p
    ON r.road_id = p.road_id AND r.road_type = p.road_type AND r.event_ts >= p.processing_time
WHERE r.road_id IS NOT NULL AND r.road_type IS NOT NULL AND average_speed IS NOT NULL
GROUP BY ALL
