-- The zone history in UTC, with finite means.
SELECT zone, timezone('UTC', processing_time) AS processing_time,
       CASE WHEN isfinite(avg_vehicle_count) THEN avg_vehicle_count END AS avg_vehicle_count,
       CASE WHEN isfinite(avg_occupancy_rate) THEN avg_occupancy_rate END AS avg_occupancy_rate
FROM zone_metrics
