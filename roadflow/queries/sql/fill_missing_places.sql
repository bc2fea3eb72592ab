WITH parts AS (
    SELECT sensor_id, event_ts, nullif(road_id, '') AS road_id, nullif(road_type, '') AS road_type,
           nullif(zone, '') AS zone
    FROM timed
), known AS (
    SELECT * FROM parts
    WHERE road_id || road_type || zone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY road_id, road_type, zone) = 1
)
SELECT r.sensor_id, r.event_ts, k.road_id, k.road_type, k.zone, k.event_ts AS given_at, count(*) AS n_readings
FROM parts r
ASOF JOIN known k ON r.sensor_id = k.sensor_id AND r.event_ts >= k.event_ts
WHERE r.road_id || r.road_type || r.zone IS NULL AND coalesce(r.road_id, k.road_id) = k.road_id
  AND coalesce(r.road_type, k.road_type) = k.road_type AND coalesce(r.zone, k.zone) = k.zone
GROUP BY ALL
