SELECT CAST(event_time[:10] AS DATE) AS lake_date, coalesce(nullif(zone, ''), 'unknown') AS lake_zone,
       count(*) AS n_rows, count(*) - count(zone) AS n_null_zone, sum(vehicle_count)::BIGINT AS total_vehicles
FROM timed
GROUP BY ALL
