SELECT capture_id,
       coalesce(trunc(sum(avg_vehicle_count) FILTER (folder = 'zone_stats')), 0)::BIGINT AS traffic_intensity_index,
       coalesce(avg(avg_speed) FILTER (folder = 'road_stats'), 0) AS global_avg_speed,
       count(*) FILTER (folder = 'zone_stats') AS active_zones
FROM (SELECT DISTINCT capture_id FROM snapshot_lines)
LEFT JOIN records USING (capture_id)
GROUP BY capture_id
