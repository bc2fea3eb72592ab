WITH runs AS (
    SELECT stamp AS processing_time, count(file_name) AS lake_rows,
           count(DISTINCT [zone]) FILTER (file_name IS NOT NULL) AS zone_metrics,
           count(DISTINCT [road_id, road_type]) FILTER (file_name IS NOT NULL) AS road_metrics,
           count(DISTINCT [zone]) FILTER (occupancy_rate > 20) AS congestion_alerts
    FROM (VALUES (TIMESTAMP '2024-01-31 00:00:00', TIMESTAMP '-infinity'),
                 (TIMESTAMP '2024-01-31 00:05:00', TIMESTAMP '2024-01-26 00:00:00'),
                 (TIMESTAMP '2024-01-31 00:10:00', TIMESTAMP 'infinity')) r (stamp, landed_before)
    LEFT JOIN landed ON landed_at < landed_before
    GROUP BY stamp
), given AS (
    SELECT 'zone_metrics' AS history_table, count(*) AS n FROM zone_metrics
    UNION ALL SELECT 'road_metrics', count(*) FROM road_metrics
    UNION ALL SELECT 'congestion_alerts', count(*) FROM congestion_alerts
)
SELECT processing_time, history_table, lake_rows,
       (n + sum(added) OVER (PARTITION BY history_table ORDER BY processing_time))::BIGINT AS n_rows,
       added AS n_rows_this_run
FROM (UNPIVOT runs ON zone_metrics, road_metrics, congestion_alerts INTO NAME history_table VALUE added)
JOIN given USING (history_table)
