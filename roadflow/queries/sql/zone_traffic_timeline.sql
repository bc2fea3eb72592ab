SELECT timezone('UTC', processing_time) AS time, avg_vehicle_count, zone,
       row_number() OVER (PARTITION BY zone ORDER BY processing_time,
           if(isfinite(avg_vehicle_count), avg_vehicle_count, NULL) NULLS LAST, avg_vehicle_count NULLS LAST)
           AS point_no
FROM zone_metrics
WHERE processing_time BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00+00' AND TIMESTAMPTZ '2024-01-14 00:00:00+00'
