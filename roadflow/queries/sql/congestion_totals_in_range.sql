SELECT zone, sum(congestion_events)::BIGINT AS congestion_events
FROM congestion_alerts
WHERE processing_time BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00+00' AND TIMESTAMPTZ '2024-01-14 00:00:00+00'
GROUP BY zone
