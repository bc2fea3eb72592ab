WITH written AS (
    SELECT 'zone' AS source, processing_time, [zone] AS key FROM zone_metrics
    UNION ALL SELECT 'road', processing_time, [road_id, road_type] FROM road_metrics
    UNION ALL SELECT 'alert', processing_time, [zone] FROM congestion_alerts
), slots AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', processing_time)) AS slot_start,
           count(DISTINCT processing_time) FILTER (source = 'zone') AS zone_runs,
           count(DISTINCT processing_time) FILTER (source = 'road') AS road_runs,
           count(DISTINCT processing_time) FILTER (source = 'alert') AS alert_runs,
           count(*) - count(DISTINCT (source, processing_time, key)) AS surplus_rows
    FROM written GROUP BY ALL
)
SELECT slot_start, zone_runs, road_runs, alert_runs,
       zone_runs = road_runs AND road_runs = alert_runs AS is_complete, surplus_rows,
       coalesce(date_diff('minute', lag(slot_start) OVER (ORDER BY slot_start), slot_start) // 5 - 1, 0)
           AS missed_before
FROM slots
