SELECT capture_id, coalesce(trunc(sum(avg_vehicle_count)), 0)::BIGINT AS traffic_intensity_index
FROM records
WHERE folder = 'zone_stats'
GROUP BY capture_id
