SELECT capture_id, count(*) AS active_zones FROM records WHERE folder = 'zone_stats' GROUP BY capture_id
