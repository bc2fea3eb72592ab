-- The greatest finite speed published per road and UTC stamp; null if there is none.
SELECT road_id, road_type, timezone('UTC', processing_time) AS processing_time,
       max(avg_speed) FILTER (isfinite(avg_speed)) AS avg_speed
FROM road_metrics
GROUP BY ALL
