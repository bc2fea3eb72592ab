WITH congested AS (
    SELECT message_id, road_id, sensor_id, event_ts
    FROM live
    WHERE occupancy_rate > 20 AND broker_time BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
)
SELECT a.*, min(b.event_ts) AS witness_ts
FROM congested a
JOIN congested b ON a.road_id = b.road_id AND a.sensor_id <> b.sensor_id
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 5 MINUTE AND a.event_ts + INTERVAL 5 MINUTE
GROUP BY ALL
