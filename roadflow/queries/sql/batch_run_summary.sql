SELECT TIMESTAMP '2024-01-31 00:00:00' AS processing_time, history_table,
       (SELECT count(*) FROM landed) AS lake_rows, count(s.snapshot) AS n_rows, count(s.snapshot) AS n_rows_this_run
FROM (VALUES ('zone_stats', 'zone_metrics'), ('road_stats', 'road_metrics'),
             ('congestion_stats', 'congestion_alerts')) t (snapshot, history_table)
LEFT JOIN lake_snapshots s ON s.snapshot = t.snapshot
GROUP BY history_table
