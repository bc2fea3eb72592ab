SELECT row_number() OVER (ORDER BY processing_time DESC, zone NULLS LAST,
           if(isfinite(avg_vehicle_count), avg_vehicle_count, NULL) NULLS LAST, avg_vehicle_count NULLS LAST) AS row_no,
       timezone('UTC', processing_time) AS time, zone, avg_vehicle_count
FROM zone_metrics
WHERE processing_time BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00+00' AND TIMESTAMPTZ '2024-01-14 00:00:00+00'
