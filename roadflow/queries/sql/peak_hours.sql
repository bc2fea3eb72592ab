SELECT zone, hour_of_day, avg(vehicle_count) AS avg_vehicle_count,
       row_number() OVER (PARTITION BY zone ORDER BY avg_vehicle_count DESC, hour_of_day)::INT AS peak_rank
FROM timed
WHERE vehicle_count IS NOT NULL
GROUP BY zone, hour_of_day
QUALIFY peak_rank <= 3
