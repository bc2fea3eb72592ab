SELECT road_id, road_type, count(*) AS n_points,
       arg_min(avg_speed, processing_time) AS first_speed, arg_max(avg_speed, processing_time) AS last_speed,
       CASE WHEN count(*) > 1
            THEN regr_slope(avg_speed, epoch(processing_time - TIMESTAMP '2024-01-01') / 86400) END AS slope_per_day
FROM road_points
WHERE avg_speed IS NOT NULL
GROUP BY ALL
