WITH found AS (
    SELECT capture_id, count(*) AS n_lines,
           count(*) FILTER (file_name LIKE 'part-%.json'
                            AND folder IN ('zone_stats', 'road_stats', 'congestion_stats')) AS n_data
    FROM snapshot_lines GROUP BY capture_id
)
SELECT f.capture_id, count(folder) AS n_records, n_data - n_records AS n_unreadable, n_lines - n_data AS n_foreign,
       (3 - count(DISTINCT folder))::INT AS missing_snapshots,
       epoch(max(processing_time) - min(processing_time)) AS stamp_spread
FROM found f
LEFT JOIN records r ON r.capture_id = f.capture_id AND folder IN ('zone_stats', 'road_stats', 'congestion_stats')
GROUP BY f.capture_id, n_lines, n_data
