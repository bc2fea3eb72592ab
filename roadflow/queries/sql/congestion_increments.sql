SELECT zone, timezone('UTC', processing_time) AS processing_time, n AS congestion_events,
       if(n < earlier, n, n - earlier) AS new_events, coalesce(n < earlier, false) AS is_reset
FROM (SELECT zone, processing_time, max(congestion_events) AS n,
             lag(n) OVER (PARTITION BY zone ORDER BY processing_time) AS earlier
      FROM congestion_alerts GROUP BY zone, processing_time)
