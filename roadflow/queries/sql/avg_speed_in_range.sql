SELECT avg(avg_speed) FILTER (isfinite(avg_speed)) AS avg_speed
FROM road_metrics
WHERE processing_time BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00+00' AND TIMESTAMPTZ '2024-01-14 00:00:00+00'
