SELECT sensor_id, broker_time AS last_heard,
       lead(broker_time) OVER (PARTITION BY sensor_id ORDER BY broker_time) AS resumed_at
FROM (SELECT DISTINCT sensor_id, broker_time FROM live WHERE sensor_id IS NOT NULL)
QUALIFY coalesce(resumed_at, max(broker_time) OVER ()) > last_heard + INTERVAL 30 MINUTE
