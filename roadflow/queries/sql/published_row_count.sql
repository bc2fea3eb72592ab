SELECT 'zone_metrics' AS history_table, count(*) AS n_rows,
       count(*) FILTER (processing_time = (SELECT max(processing_time) FROM zone_metrics)) AS n_rows_this_run
FROM zone_metrics
UNION ALL
SELECT 'road_metrics' AS history_table, count(*) AS n_rows,
       count(*) FILTER (processing_time = (SELECT max(processing_time) FROM road_metrics)) AS n_rows_this_run
FROM road_metrics
UNION ALL
SELECT 'congestion_alerts' AS history_table, count(*) AS n_rows,
       count(*) FILTER (processing_time = (SELECT max(processing_time) FROM congestion_alerts)) AS n_rows_this_run
FROM congestion_alerts
