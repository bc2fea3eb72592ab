SELECT * REPLACE (timezone('UTC', processing_time) AS processing_time) FROM congestion_alerts
